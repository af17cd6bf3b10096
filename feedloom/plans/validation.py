"""Migration checks: profile tables, and compare source and target metric snapshots.

Metric snapshots are CSV text per table, side ('source' or 'target') and day. All comparisons are
exact text comparisons ('True' differs from 'true'). The comparison is a join of the two sides on
table_name followed by column expressions, so it runs as one distributed job however many tables
are checked, and nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import stored
from feedloom.sources.publish import exchange_folder, new_run_id, published_root, subfolders
from feedloom.sources.tables import read_table

METRIC_FIELDS = ["has_nulls", "has_empty", "row_count", "column_count", "col_data_type_lists"]

# Source column types that need a particular target type: (source types, required target type).
# The mismatch label is the source types joined by '/'.
TYPE_RULES = [
    (["int"], "int"),
    (["decimal"], "decimal"),
    (["char", "varchar", "nvarchar", "uniqueidentifier"], "string"),
    (["datetime"], "timestamp"),
    (["tinyint", "smallint"], "smallint"),
    (["bit"], "boolean"),
]


def bare_type_name(data_type) -> str:
    """A Spark type's name without parameters: decimal(10,2) -> decimal, array<int> -> array.

    Timestamps with and without a time zone are both named 'timestamp'.
    """
    name = re.split(r"[(<]", data_type.simpleString(), maxsplit=1)[0]
    return "timestamp" if name == "timestamp_ntz" else name


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One metrics row for a table, from a single aggregation pass over it.

    has_nulls / has_empty are 'True' or 'False'; counts are decimal text; the type list holds the
    bare type names of the columns in order, comma-joined.
    """
    cols = df.columns
    strings = [f.name for f in df.schema.fields if bare_type_name(f.dataType) == "string"]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    any_empty = F.lit(False)
    for c in strings:
        any_empty = any_empty | F.coalesce(F.col(c) == F.lit(""), F.lit(False))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.bool_or(any_null).alias("nulls"),
                   F.bool_or(any_empty).alias("empty"))
    type_list = ",".join(bare_type_name(f.dataType) for f in df.schema.fields)

    def flag(c: Column) -> Column:
        return F.when(F.coalesce(c, F.lit(False)), F.lit("True")).otherwise(F.lit("False"))

    return stats.select(
        F.lit(table_name).alias("table_name"),
        flag(F.col("nulls")).alias("has_nulls"),
        flag(F.col("empty")).alias("has_empty"),
        F.col("n").cast("string").alias("row_count"),
        F.lit(str(len(cols))).alias("column_count"),
        F.lit(type_list).alias("col_data_type_lists"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Metrics rows of several tables, one per table."""
    frames = [profile(df, name) for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def least_rows(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse repeated metric rows: per key, the least row with all fields compared as text."""
    ordered = F.struct(*[F.col(c).cast("string").alias(c) for c in METRIC_FIELDS])
    return (metrics.groupBy(*keys).agg(F.min(ordered).alias("m"))
            .select(*keys, *[F.col("m")[c].alias(c) for c in METRIC_FIELDS]))


def _source_types(c: Column) -> Column:
    return F.split(c, ",")


def _target_types(c: Column) -> Column:
    return F.split(F.translate(c, "[]' ", ""), ",")


def type_mismatch_label(src_list: Column, tgt_list: Column) -> Column:
    """Label of the last source position whose target type is not the required one, else NULL.

    Source types not in TYPE_RULES pass; a listed source type beyond the end of the target list
    fails; extra target positions are ignored.
    """
    tgt = _target_types(tgt_list)

    def check(s: Column, i: Column) -> Column:
        result = F.lit(None).cast("string")
        for sources, required in reversed(TYPE_RULES):
            failed = ~F.get(tgt, i).eqNullSafe(F.lit(required))
            result = F.when(s.isin(*sources), F.when(failed, F.lit("/".join(sources)))).otherwise(result)
        return result

    labels = F.transform(_source_types(src_list), check)
    return F.try_element_at(F.array_compact(labels), F.lit(-1))


def _sides(metrics: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    src = least_rows(metrics.filter(F.col("side") == "source"), keys)
    tgt = least_rows(metrics.filter(F.col("side") == "target"), keys)
    rename = {c: c for c in METRIC_FIELDS}
    src = src.select(*keys, *[F.col(c).alias("s_" + c) for c in rename])
    tgt = tgt.select(*keys, *[F.col(c).alias("t_" + c) for c in rename])
    return src, tgt


# SQL list expression of the labels of failing listed source types, for type lists {src} and {tgt}.
_FAILED_TYPES_SQL = """list_filter(list_transform(string_split({src}, ','), lambda x, i: CASE
             WHEN x = 'int' AND {tgt}[i] IS DISTINCT FROM 'int' THEN 'int'
             WHEN x = 'decimal' AND {tgt}[i] IS DISTINCT FROM 'decimal' THEN 'decimal'
             WHEN x IN ('char', 'varchar', 'nvarchar', 'uniqueidentifier') AND {tgt}[i] IS DISTINCT FROM 'string'
               THEN 'char/varchar/nvarchar/uniqueidentifier'
             WHEN x = 'datetime' AND {tgt}[i] IS DISTINCT FROM 'timestamp' THEN 'datetime'
             WHEN x IN ('tinyint', 'smallint') AND {tgt}[i] IS DISTINCT FROM 'smallint' THEN 'tinyint/smallint'
             WHEN x = 'bit' AND {tgt}[i] IS DISTINCT FROM 'boolean' THEN 'bit'
           END), lambda y: y IS NOT NULL)"""

_TARGET_TYPES_SQL = "string_split(replace(replace(replace(replace({lst}, '[', ''), ']', ''), chr(39), ''), ' ', ''), ',')"

# The column type check in SQL over metric_snapshots (used as a check of the Spark job): the least
# row per side, both type lists split, and the label of the last failing listed source type.
COLUMN_TYPE_CHECK_SQL = f"""
WITH sides AS (
  SELECT side, snapshot_date, table_name,
         min([has_nulls, has_empty, row_count, column_count, col_data_type_lists]) AS least
  FROM metric_snapshots GROUP BY side, snapshot_date, table_name
), labels AS (
  SELECT s.snapshot_date, s.table_name,
         {_FAILED_TYPES_SQL.format(src="s.least[5]", tgt="t_types")} AS failed
  FROM sides s JOIN sides t
    ON s.side = 'source' AND t.side = 'target'
   AND s.snapshot_date = t.snapshot_date AND s.table_name = t.table_name,
  LATERAL (SELECT {_TARGET_TYPES_SQL.format(lst="t.least[5]")} AS t_types)
)
SELECT snapshot_date, table_name, len(failed) = 0 AS col_type_check,
       CASE WHEN len(failed) > 0 THEN failed[-1] END AS mismatch_label
FROM labels
"""

# The validation report of the latest snapshot day in SQL (used as a check of the Spark job).
VALIDATE_LATEST_DAY_SQL = f"""
WITH d AS (SELECT max(snapshot_date) AS day FROM metric_snapshots),
day_rows AS (SELECT m.* FROM metric_snapshots m JOIN d ON m.snapshot_date = d.day),
sides AS (
  SELECT side, table_name, min([has_nulls, has_empty, row_count, column_count, col_data_type_lists]) AS l
  FROM day_rows GROUP BY side, table_name
),
joined AS (
  SELECT n.table_name, s.l AS s, t.l AS t
  FROM (SELECT DISTINCT table_name FROM day_rows) n
  LEFT JOIN sides s ON s.side = 'source' AND s.table_name = n.table_name
  LEFT JOIN sides t ON t.side = 'target' AND t.table_name = n.table_name
),
checked AS (
  SELECT table_name, s, t,
         CASE WHEN s IS NOT NULL AND t IS NOT NULL THEN
           {_FAILED_TYPES_SQL.format(src="s[5]", tgt=_TARGET_TYPES_SQL.format(lst="t[5]"))} END AS failed
  FROM joined
)
SELECT table_name, strftime(d.day, '%Y-%m-%d') AS date,
       coalesce(s[1] = t[1], false) AS null_check,
       coalesce(s[2] = t[2], false) AS empty_check,
       coalesce(s[3] = t[3], false) AS row_count_check,
       coalesce(s[4] = t[4], false) AS column_count_check,
       coalesce(len(failed) = 0, false) AS col_type_check,
       CASE WHEN s IS NULL AND t IS NULL THEN 'table missing in both'
            WHEN s IS NULL THEN 'table missing in src'
            WHEN t IS NULL THEN 'table missing in tgt'
            WHEN len(failed) > 0 THEN 'col type mismatch between ' || failed[-1] || ' |'
            ELSE (CASE WHEN s[1] <> t[1] THEN 'src has nulls is ' || s[1] || ' and tgt has nulls is ' || t[1] || ' | ' ELSE '' END)
              || (CASE WHEN s[2] <> t[2] THEN 'src has empty strings is ' || s[2] || ' and tgt has empty strings is ' || t[2] || ' | ' ELSE '' END)
              || (CASE WHEN s[3] <> t[3] THEN 'src row count is ' || s[3] || ' and tgt row count is ' || t[3] || ' | ' ELSE '' END)
              || (CASE WHEN s[4] <> t[4] THEN 'src column count is ' || s[4] || ' and tgt column count is ' || t[4] ELSE '' END)
       END AS information
FROM checked, d
"""


def column_type_check(metrics: DataFrame) -> DataFrame:
    """Per (snapshot_date, table_name) on both sides: are target column types compatible by position?"""
    keys = ["snapshot_date", "table_name"]
    src, tgt = _sides(metrics, keys)
    both = src.join(tgt, keys, "inner")
    label = type_mismatch_label(F.col("s_col_data_type_lists"), F.col("t_col_data_type_lists"))
    return both.select(*keys, label.isNull().alias("col_type_check"), label.alias("mismatch_label"))


def validate(metrics: DataFrame, day: dt.date, tables: Sequence[str] | None = None) -> DataFrame:
    """One report row per table for one snapshot day.

    ``tables`` defaults to every table named on either side that day. A table missing on a side
    fails every check with 'table missing in src', 'tgt' or 'both'. Otherwise each failed metric
    check adds its message to ``information``; a column type mismatch replaces those messages.
    """
    day_rows = metrics.filter(F.col("snapshot_date") == F.lit(day))
    src, tgt = _sides(day_rows, ["table_name"])
    if tables is None:
        names = day_rows.select("table_name").distinct()
    else:
        spark = metrics.sparkSession
        names = spark.createDataFrame([(t,) for t in tables], "table_name string").distinct()
    return _checked(names.join(src, "table_name", "left").join(tgt, "table_name", "left"), F.lit(day))


def validate_all_days(metrics: DataFrame) -> DataFrame:
    """The report rows of every snapshot day, each with the tables named on either side that day."""
    keys = ["snapshot_date", "table_name"]
    src, tgt = _sides(metrics, keys)
    return _checked(metrics.select(*keys).distinct().join(src, keys, "left").join(tgt, keys, "left"), F.col("snapshot_date"))


def _checked(rows: DataFrame, day: Column) -> DataFrame:
    """Report rows from both sides' metrics of a table, with NULLs where a side doesn't have it."""
    has_s = F.col("s_row_count").isNotNull() | F.col("s_has_nulls").isNotNull()
    has_t = F.col("t_row_count").isNotNull() | F.col("t_has_nulls").isNotNull()
    present = has_s & has_t

    def same(field: str) -> Column:
        return F.col("s_" + field).eqNullSafe(F.col("t_" + field))

    def msg(field: str, text: str, tail: str) -> Column:
        return F.when(~same(field), F.concat(F.lit(f"src {text} is "), F.coalesce(F.col("s_" + field), F.lit("None")),
                                             F.lit(f" and tgt {text} is "), F.coalesce(F.col("t_" + field), F.lit("None")),
                                             F.lit(tail))).otherwise(F.lit(""))

    label = type_mismatch_label(F.col("s_col_data_type_lists"), F.col("t_col_data_type_lists"))
    messages = F.concat(msg("has_nulls", "has nulls", " | "), msg("has_empty", "has empty strings", " | "),
                        msg("row_count", "row count", " | "), msg("column_count", "column count", ""))
    information = (F.when(~has_s & ~has_t, F.lit("table missing in both"))
                   .when(~has_s, F.lit("table missing in src"))
                   .when(~has_t, F.lit("table missing in tgt"))
                   .when(label.isNotNull(), F.concat(F.lit("col type mismatch between "), label, F.lit(" |")))
                   .otherwise(messages))

    def check(c: Column) -> Column:
        return F.when(present, c).otherwise(F.lit(False))

    return rows.select(
        "table_name",
        F.date_format(day, "yyyy-MM-dd").alias("date"),
        check(same("has_nulls")).alias("null_check"),
        check(same("has_empty")).alias("empty_check"),
        check(same("row_count")).alias("row_count_check"),
        check(same("column_count")).alias("column_count_check"),
        check(label.isNull()).alias("col_type_check"),
        information.alias("information"),
    )


def report_folder(root: str, day: dt.date) -> str:
    """The folder of a day's report, which holds one CSV file."""
    return f"{root.rstrip('/')}/validation/{day:%Y/%m/%d}"


def write_reports(reports: DataFrame, root: str, days: Sequence[dt.date]) -> None:
    """Write the rows of each day as one CSV file with a header to the day's folder, in place of its earlier report.

    All files are written first, in one job. Then each day's earlier folder moves to ``replaced/<run id>`` and the new one takes
    its place, so a failed job leaves all reports as they were. Nothing is deleted.
    """
    spark, run = reports.sparkSession, new_run_id()
    staged = f"{root.rstrip('/')}/staged/{run}"
    # A day has one row for each table, so one task holds it easily; a day without rows gets a file with the header alone.
    reports.repartition("date").withColumn("day", F.col("date")).write.partitionBy("day").options(**REPORT_FORMAT).csv(f"{staged}/days")
    written = set(subfolders(spark, f"{staged}/days"))
    for day in days:
        new = f"{staged}/days/day={day:%Y-%m-%d}"
        if f"day={day:%Y-%m-%d}" not in written:
            new = f"{staged}/empty-{day:%Y-%m-%d}"
            spark.createDataFrame([], REPORT_SCHEMA).coalesce(1).write.options(**REPORT_FORMAT).csv(new)
        exchange_folder(spark, new, report_folder(root, day), f"{root.rstrip('/')}/replaced/{run}/{day:%Y-%m-%d}")


def day_report(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """A day's report, as written by ``write_reports``."""
    # No message is missing, so an empty one is read as text.
    return spark.read.options(**REPORT_FORMAT, nullValue="\\N").schema(REPORT_SCHEMA).csv(report_folder(root, day))


def readiness(reports: DataFrame) -> DataFrame:
    """Per table: on how many days it was found and failed, the last failure, and since when it has been clean."""
    passed = F.col("null_check") & F.col("empty_check") & F.col("row_count_check") & F.col("column_count_check") & F.col("col_type_check")
    rows = reports.select("table_name", F.to_date("date").alias("day"), F.when(~passed, F.to_date("date")).alias("failed"), "information")
    tables = rows.groupBy("table_name").agg(
        F.count("*").alias("days"), F.count("failed").alias("failed_days"), F.max("failed").alias("last_failed"),
        F.max(F.when(F.col("failed").isNotNull(), F.struct("failed", "information")))["information"].alias("last_information"))
    clean = (rows.join(tables.select("table_name", "last_failed"), "table_name")
             .filter(F.col("last_failed").isNull() | (F.col("day") > F.col("last_failed")))
             .groupBy("table_name").agg(F.min("day").alias("ready_since")))
    return tables.join(clean, "table_name", "left")


# Messages keep the spaces at their ends.
REPORT_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


REPORT_SCHEMA = ("table_name string, date string, null_check boolean, empty_check boolean, row_count_check boolean, "
                 "column_count_check boolean, col_type_check boolean, information string")


def read_snapshot(spark: SparkSession, root: str, side: str, day: dt.date) -> DataFrame:
    """One side's metric files of one day: every CSV under ``<root>/<side>/YYYY/MM/DD`` (with header).

    All metric fields stay text; ``side`` and ``snapshot_date`` are added.
    """
    path = f"{root.rstrip('/')}/{side}/{day:%Y/%m/%d}"
    fields = ", ".join(f"{c} string" for c in ["table_name"] + METRIC_FIELDS)
    rows = (spark.read.schema(fields).option("header", True).option("escape", '"')
            .option("recursiveFileLookup", True).csv(path))
    return rows.select(F.lit(side).alias("side"), F.lit(day).alias("snapshot_date"), "table_name", *METRIC_FIELDS)


def validate_folders(spark: SparkSession, root: str, day: dt.date, tables: Sequence[str] | None = None) -> DataFrame:
    """Read the day's source and target metric folders, write the day's report, return it."""
    metrics = read_snapshot(spark, root, "source", day).unionByName(read_snapshot(spark, root, "target", day))
    report = validate(metrics, day, tables)
    write_reports(report, root, [day])
    return report


# Raw tables profiled by default.
PROFILED_TABLES = ["company_docs", "officer_docs", "competitor_docs", "customer_docs", "std_fin_docs",
                   "csf_fin_docs", "landing_files", "arrivals", "metric_snapshots"]


def run_profile_table_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_tables({name: read_table(spark, tables_dir, name) for name in PROFILED_TABLES})


def run_column_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_type_check(read_table(spark, tables_dir, "metric_snapshots"))


def latest_snapshot_day(metrics: DataFrame) -> dt.date:
    """The most recent snapshot day (a one-row aggregate)."""
    return metrics.agg(F.max("snapshot_date")).first()[0]


def reports_root(spark: SparkSession, tables_dir: str) -> str:
    """Where reports on the snapshots of ``tables_dir`` lie: the same place in every session."""
    return f"{published_root(spark, tables_dir)}/migration"


def run_migration_readiness(spark: SparkSession, tables_dir: str, report_root: str | None = None) -> DataFrame:
    """Validate every snapshot day, write each day's report, and tell since when each table is clean."""
    reports = stored(validate_all_days(read_table(spark, tables_dir, "metric_snapshots")), "reports")
    days = [row.day for row in reports.select(F.to_date("date").alias("day")).distinct().collect()]
    write_reports(reports, report_root or reports_root(spark, tables_dir), days)
    return readiness(reports)


def run_validate_migration(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                           tables: Sequence[str] | None = None, report_root: str | None = None) -> DataFrame:
    """Validate one day (default: the latest snapshot day) and write that day's report."""
    metrics = read_table(spark, tables_dir, "metric_snapshots")
    if day is None:
        day = latest_snapshot_day(metrics)
    report = validate(metrics, day, tables)
    root = report_root or reports_root(spark, tables_dir)
    write_reports(report, root, [day])
    return report
