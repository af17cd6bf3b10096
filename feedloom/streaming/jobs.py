"""Structured Streaming jobs: ingest objects as they are announced, shred documents as they
arrive, and load delivered ZIP archives.

All run with ``trigger(availableNow=True)``: each start processes whatever arrived since the last
checkpoint and stops, so a restart after a stop reloads nothing. Output is written per micro-batch
with ``foreachBatch``; each writer is idempotent for its batch id, so a batch that is replayed after
a failure between writing and committing the checkpoint does not add rows twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.xmltree import parse_documents, shred_documents, well_formed
from feedloom.plans.compensation import merge_periods, pay_periods, read_compensation
from feedloom.plans.general_info import auditors
from feedloom.sources import landing as L
from feedloom.sources.objects import daily_report, load_objects, load_objects_by_day, read_ledger, read_records
from feedloom.sources.publish import is_complete, job_folder
from feedloom.sources.tables import read_table

BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table as a file stream: each new file ``<name>*.parquet``, or file in a folder so named, is new input."""
    files = f"{tables_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows in its own ``batch_id=<n>`` folder of a table, at most once.

    A batch replayed after its write committed (a failure before the checkpoint commit) is skipped.
    A replay after a write that did not commit redoes that batch's folder, which only ever held
    this batch's incomplete output.
    """
    folder = f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    if is_complete(df.sparkSession, folder):
        return
    df.write.mode("overwrite").parquet(folder)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def transform_on_arrival(stream: DataFrame, transform: Callable[[DataFrame, int], DataFrame], target: str,
                         checkpoint: str) -> None:
    """Run ``transform`` on every arriving batch and store its output idempotently per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch, batch_id), target, batch_id)
    run_until_caught_up(stream, handle, checkpoint)


def ingest_on_arrival(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append the CSV body of each newly announced object to an object table exactly once.

    Event time plays no part: a late notification is loaded like any other, and a repeated one is
    skipped because its object is already in the table's ledger.
    """
    run_until_caught_up(stream, lambda batch, _id: load_objects(batch, table), checkpoint)


def shred_auditors_on_arrival(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Shred arriving general-information documents into auditor rows, stamped with the batch time."""
    def transform(batch: DataFrame, _batch_id: int) -> DataFrame:
        at = dt.datetime.now(dt.timezone.utc)
        return auditors(well_formed(parse_documents(batch)), at=at)
    transform_on_arrival(stream, transform, target, checkpoint)


def load_deliveries_on_arrival(stream: DataFrame, raw_table: str, quarantine: str, checkpoint: str) -> None:
    """Load the XML members of each newly listed ZIP archive; malformed members go to the quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = L.load_xml_deliveries(batch)
        write_batch(good, raw_table, batch_id)
        write_batch(bad, quarantine, batch_id)
    run_until_caught_up(stream, handle, checkpoint)


def merge_pay_on_arrival(stream: DataFrame, source: str, root: str, checkpoint: str) -> None:
    """Merge the pay periods of arriving documents into the compensation table under ``root``; replayed batches change nothing."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        merge_periods(batch.sparkSession, shred_documents(batch, lambda docs: pay_periods(docs, source)), root)
    run_until_caught_up(stream, handle, checkpoint)


def run_ingest_arrivals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load objects as they are announced; a later call loads only what has arrived since."""
    out = job_folder(spark, tables_dir, "arrivals", "arrivals-stream")
    ingest_on_arrival(stream_table(spark, tables_dir, "arrivals"), f"{out}/objects", f"{out}/checkpoint")
    return read_records(spark, f"{out}/objects")


def run_load_headerless_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all announced objects; a later call loads only new ones."""
    table = job_folder(spark, tables_dir, "arrivals", "arrivals-batch")
    load_objects(read_table(spark, tables_dir, "arrivals"), table)
    return read_records(spark, table)


def run_ingest_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load announced objects in one run for each day into one table, and report what each day brought."""
    table, arrivals = job_folder(spark, tables_dir, "arrivals", "arrivals-by-day"), read_table(spark, tables_dir, "arrivals")
    load_objects_by_day(arrivals, table)
    return daily_report(arrivals, read_ledger(spark, table))


def run_shred_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shred company documents into auditor rows as they arrive; a later call shreds only new ones."""
    out = job_folder(spark, tables_dir, "company_docs", "auditors-stream")
    shred_auditors_on_arrival(stream_table(spark, tables_dir, "company_docs"), f"{out}/auditors", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/auditors").drop(BATCH_COLUMN)


def run_stream_xml_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents of ZIP deliveries as they arrive; a later call unpacks only new archives."""
    out = job_folder(spark, tables_dir, "landing_files", "deliveries-stream")
    load_deliveries_on_arrival(stream_table(spark, tables_dir, "landing_files"), f"{out}/raw_documents",
                               f"{out}/quarantine", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/raw_documents").drop(BATCH_COLUMN)


def run_merge_pay_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge officer documents and yearly pay updates into one compensation table; a later call merges only new files."""
    root = job_folder(spark, tables_dir, "{officer_docs,pay_docs}", "pay-updates")
    for source in ("officer", "pay"):
        merge_pay_on_arrival(stream_table(spark, tables_dir, f"{source}_docs"), source, root, f"{root}/_checkpoints/{source}")
    return read_compensation(spark, root)
