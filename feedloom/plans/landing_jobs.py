"""Load jobs over the landing area: archives to raw documents, CSV files to routed tables.

Every job writes into a fresh folder under the session's work folder (or a folder given by the
caller) and never rewrites its input.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import work_dir
from feedloom.sources import landing as L
from feedloom.sources.publish import finish_run, new_run_id, published_root, write_version
from feedloom.sources.tables import read_table


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex}"


def job_start() -> dt.datetime:
    """The run's stamp time (UTC, whole microseconds)."""
    return dt.datetime.now(dt.timezone.utc)


def landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


# The archive manifest in SQL (used as a check of the Spark job).
LANDING_ZIP_FILES_SQL = "SELECT path, length FROM landing_files WHERE ends_with(path, '.zip')"


def run_list_landing_files(spark: SparkSession, tables_dir: str, suffix: str = ".zip") -> DataFrame:
    return L.list_files(landing_table(spark, tables_dir), suffix)


def run_expand_zip_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand all archives; those that can't be read are published as the table ``unreadable_archives``."""
    members, unreadable = L.unpack(landing_table(spark, tables_dir))
    root, run = f"{published_root(spark, tables_dir)}/archives", new_run_id()
    write_version(unreadable, root, "unreadable_archives", run)
    finish_run(spark, root, run)
    return members


def load_xml_deliveries(landing: DataFrame, raw_table: str, quarantine_table: str) -> DataFrame:
    """Append well-formed XML members to the raw document table and rejects to the quarantine.

    Returns the good documents as written.
    """
    good, bad = L.load_xml_deliveries(landing)
    good.write.mode("append").parquet(raw_table)
    bad.write.mode("append").parquet(quarantine_table)
    return good.sparkSession.read.parquet(raw_table)


def run_load_xml_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "xml-deliveries")
    return load_xml_deliveries(landing_table(spark, tables_dir), f"{out}/raw_documents", f"{out}/quarantine")


def routed_files(landing: DataFrame) -> DataFrame:
    """CSV files with their route: path, target, pattern."""
    csv = landing.filter(F.col("path").endswith(".csv") | F.col("path").endswith(".csv.gz")).select("path")
    return L.route(csv).select("path", "target", "pattern")


def load_audit_log(landing: DataFrame, at: dt.datetime) -> DataFrame:
    """One row per routed file: path, target, matched pattern and the load time."""
    return routed_files(landing).withColumn("loaded_at", F.lit(at).cast("timestamp"))


def route_landing_csv(landing: DataFrame, out_root: str, at: dt.datetime) -> DataFrame:
    """Stamp, route and append every landing CSV record; write the audit log.

    Records go to ``out_root/tables/target=<table>`` in one append, so a failed run adds nothing;
    the audit log goes to ``out_root/load_log``. Returns the routed records.
    """
    records = L.route(L.stamp(L.csv_records(landing), at)).select(
        "target", "path", "id", "name", "amount", L.INSERT_DATE)
    records.write.mode("append").partitionBy("target").parquet(f"{out_root}/tables")
    load_audit_log(landing, at).write.mode("append").parquet(f"{out_root}/load_log")
    return records


def run_route_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_landing_csv(landing_table(spark, tables_dir), run_folder(spark, "csv-load"), job_start())


def run_csv_load_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_audit_log(landing_table(spark, tables_dir), job_start())


def stamp_csv_files(landing: DataFrame, out_path: str, at: dt.datetime) -> DataFrame:
    """Stamp every CSV record with ``at`` and write the stamped files to a new folder."""
    stamped = L.stamp(L.csv_records(landing), at).select("path", "id", "name", "amount", L.INSERT_DATE)
    L.write_csv(stamped.drop("path"), out_path)
    return stamped


def run_stamp_csv_insert_date(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    return stamp_csv_files(landing_table(spark, tables_dir), f"{run_folder(spark, 'stamped')}/csv", at or job_start())


def run_unstamp_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.unstamp(L.csv_records(landing_table(spark, tables_dir))).select("path", "id", "name", "amount")


def rewrite_csv_quoted(records: DataFrame, out_path: str, quote_non_numeric: bool = True) -> DataFrame:
    """Rewrite records as header CSV with the chosen quoting; returns the records read back."""
    L.write_csv(records, out_path, quote_non_numeric=quote_non_numeric)
    return L.read_csv(records.sparkSession, out_path, L.RECORD_SCHEMA)


def run_rewrite_csv_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = L.csv_records(landing_table(spark, tables_dir)).select("id", "name", "amount")
    return rewrite_csv_quoted(records, f"{run_folder(spark, 'quoted')}/csv")


def export_gzip_csv_shards(records: DataFrame, out_path: str, n: int = 8) -> DataFrame:
    """Write ``n`` gzip CSV shards with headers to a new folder; returns the records read back."""
    L.write_csv(records.repartition(n), out_path, compression="gzip")
    return L.read_csv(records.sparkSession, out_path, L.RECORD_SCHEMA)


def run_export_gzip_csv_shards(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    records = L.route(L.csv_records(landing_table(spark, tables_dir))).select("id", "name", "amount")
    return export_gzip_csv_shards(records, f"{run_folder(spark, 'export')}/shards", n)
