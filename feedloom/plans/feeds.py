"""Reports over the six raw document tables: malformed rows, repeated loads, daily volumes,
element path profiles, the element node table and descendant search.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import xml as X
from feedloom.operators.xmltree import check_well_formed, element_rows, parse_documents, path_counts
from feedloom.functions.xml import greatest_of_type
from feedloom.session import work_dir
from feedloom.sources.tables import DOCUMENT_TABLES, read_table

# Feeds whose company key is a CoID element rather than a RepNo element.
COID_FEEDS = ("competitor_docs", "customer_docs")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def delivery_day(source_file) -> F.Column:
    """The YYYY/MM/DD folder of a stage path as a date."""
    parts = F.regexp_extract(source_file, r"(\d{4})/(\d{2})/(\d{2})/[^/]*$", 0)
    return F.to_date(F.regexp_extract(parts, r"^(\d{4}/\d{2}/\d{2})", 1), "yyyy/MM/dd")


def quarantine_malformed(raw: DataFrame, table_name: str) -> DataFrame:
    """Raw rows whose XML is not well-formed: (table_name, source_file, reason); repeats repeat."""
    checked = check_well_formed(raw.select("source_file", "xml"))
    return checked.filter(F.col("parse_error").isNotNull()).select(
        F.lit(table_name).alias("table_name"), "source_file", F.col("parse_error").alias("reason"))


def run_quarantine_malformed_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all([quarantine_malformed(read_table(spark, tables_dir, t), t).drop("reason")
                      for t in DOCUMENT_TABLES])


def duplicate_files(raw: DataFrame, table_name: str) -> DataFrame:
    """Files loaded more than once: (table_name, source_file, copies). Reads only source_file."""
    return (raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "source_file", "copies"))


# The same report in SQL over the six raw tables (used as a check of the Spark job).
DUPLICATE_DELIVERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, source_file, count(*) AS copies FROM {t} GROUP BY source_file HAVING count(*) > 1"
    for t in DOCUMENT_TABLES)


def run_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all([duplicate_files(read_table(spark, tables_dir, t), t) for t in DOCUMENT_TABLES])


def company_key(table_name: str) -> F.Column:
    """The company key of a parsed document: /RepNo, or the greatest CoID of @Type RepNo."""
    if table_name in COID_FEEDS:
        return greatest_of_type(X.keyed_texts(F.col("tree"), X.root(), "CoID"), "RepNo")
    return X.value(F.col("tree"), X.root(), "/RepNo")


def delivery_summary(raw: DataFrame, table_name: str) -> DataFrame:
    """Per (feed, day): rows, distinct files, distinct companies of well-formed rows, malformed rows."""
    feed = F.col("feed") if "feed" in raw.columns else F.lit(None).cast("string")
    parsed = parse_documents(raw.select("source_file", feed.alias("feed"), "xml"))
    rows = parsed.select(
        "feed", "source_file", delivery_day(F.col("source_file")).alias("day"),
        F.col("tree").isNull().alias("bad"),
        F.when(F.col("tree").isNotNull(), company_key(table_name)).alias("company"))
    return rows.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("source_file").alias("distinct_files"),
        F.count_distinct("company").alias("companies"),
        F.count(F.when(F.col("bad"), F.lit(1))).alias("malformed"),
    ).select(F.lit(table_name).alias("feed_table"), "feed", "day", "documents", "distinct_files", "companies",
             "malformed")


def run_feed_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all([delivery_summary(read_table(spark, tables_dir, t), t) for t in DOCUMENT_TABLES])


def tag_paths(raw: DataFrame, table_name: str) -> DataFrame:
    """Per element path: elements over all well-formed rows, and rows holding at least one."""
    counts = path_counts(raw.select("xml"), keep=[])
    return counts.groupBy("path").agg(F.sum("elements").cast("bigint").alias("elements"),
                                      F.count(F.lit(1)).alias("documents")).select(
        F.lit(table_name).alias("table_name"), "path", "elements", "documents")


def run_feed_tag_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all([tag_paths(read_table(spark, tables_dir, t), t) for t in DOCUMENT_TABLES])


def node_table(raw: DataFrame) -> DataFrame:
    """One row per element: source_file, path, depth, tag, attrs, text."""
    return element_rows(raw, keep=["source_file"])


def run_xml_node_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_table(read_table(spark, tables_dir, "officer_docs"))


def find_descendants(raw: DataFrame, tag: str = "Officer") -> DataFrame:
    """Every element with ``tag`` at any depth: source_file, path, depth, text."""
    return element_rows(raw, keep=["source_file"], tag=tag).select("source_file", "path", "depth", "text")


def run_find_descendants(spark: SparkSession, tables_dir: str, tag: str = "Officer") -> DataFrame:
    return find_descendants(read_table(spark, tables_dir, "officer_docs"), tag)


def parse_to_nested(raw: DataFrame, path: str) -> DataFrame:
    """Parse a raw feed once and store it as a nested Parquet table (tree and parse error per row).

    Shredding jobs that build many tables from one feed read this table instead of parsing the XML
    again for every table; writing it also cuts the lineage back to the raw text.
    """
    parse_documents(raw).write.mode("errorifexists").parquet(path)
    return raw.sparkSession.read.parquet(path)


def run_parse_feed_to_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all six raw feeds into nested tables (written side by side), then summarize them:
    one row per raw row with its element count and parse error. The trees stay in the tables."""
    from concurrent.futures import ThreadPoolExecutor
    root = f"{work_dir(spark)}/nested-{uuid.uuid4().hex}"
    with ThreadPoolExecutor(max_workers=len(DOCUMENT_TABLES)) as pool:
        nested = list(pool.map(lambda t: parse_to_nested(read_table(spark, tables_dir, t), f"{root}/{t}"),
                               DOCUMENT_TABLES))
    frames = [df.select(F.lit(t).alias("table_name"), "*") for t, df in zip(DOCUMENT_TABLES, nested)]
    return union_all(frames).select("table_name", "source_file", "feed", F.size("tree").alias("elements"),
                                    "parse_error")


def path_drift(raw: DataFrame, table_name: str) -> DataFrame:
    """Per element path: the first delivery day it appears in the feed, and the documents holding it
    that day, so a new wrapper shows up before it hides rows from descendant searches."""
    counts = path_counts(raw.select("source_file", "xml"), keep=["source_file"])
    per_day = counts.groupBy("path", delivery_day(F.col("source_file")).alias("day")).agg(
        F.count(F.lit(1)).alias("documents"))
    first = per_day.groupBy("path").agg(F.min(F.struct("day", "documents")).alias("f"))
    return first.select(F.lit(table_name).alias("table_name"), "path", F.col("f.day").alias("first_day"),
                        F.col("f.documents").alias("documents"))


def run_feed_tag_path_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_all([path_drift(read_table(spark, tables_dir, t), t) for t in DOCUMENT_TABLES])
