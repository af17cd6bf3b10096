"""Headerless CSV objects announced by object-created notifications, loaded into one lasting table.

A notification carries the object's bucket, key and body. Objects are loaded all or nothing: a body
with any record that does not parse (wrong field count, non-numeric id or amount) loads no rows and
is kept in the ledger with a reason.

The table is a folder to which every load adds a run, ``run=<run id>``. One write stores both the records
of the run's objects and the ledger, one row for each object, so neither can exist without the other. Only
runs whose write committed are read; one that was stopped leaves a folder that nobody reads, and the next
load takes up its objects again. Objects in the ledger are never loaded twice. One load at a time may write to a table.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.partitioning import pieces, spread
from feedloom.sources.publish import commit_folder, complete_folders, new_run_id, remove_run_folder, subfolders

OBJECT_KEYS = ["bucket", "object_key"]
RECORD_COLUMNS = ["bucket", "object_key", "id", "name", "amount"]
RECORDS = "bucket string, object_key string, id bigint, name string, amount double"
#: day: that of the first notification; records: how many were loaded; reason: why the object was rejected, else NULL.
LEDGER = "bucket string, object_key string, day date, records bigint, reason string"

_INTEGER = re.compile(r"([+-]?)0*([0-9]{1,19})")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

_PARSED = pa.schema([("bucket", pa.string()), ("object_key", pa.string()), ("day", pa.date32()), ("id", pa.int64()), ("name", pa.string()),
                     ("amount", pa.float64()), ("records", pa.int64()), ("reason", pa.string()), ("part", pa.string())])
_PARSED_SQL = ("bucket string, object_key string, day date, id bigint, name string, amount double, records bigint, "
               "reason string, part string")


def _id(text: str) -> int | None:
    """A 64-bit integer in ASCII digits, or None."""
    match = _INTEGER.fullmatch(text)
    value = int(match[1] + match[2]) if match else None
    return value if value is not None and -(2 ** 63) <= value < 2 ** 63 else None


def _records(body: str) -> tuple[list[tuple[int, str, float | None]], str | None]:
    """(records, None) for a clean body, or ([], reason)."""
    out = []
    csv.field_size_limit(sys.maxsize)
    try:
        for n, row in enumerate(csv.reader(io.StringIO(body, newline=""), strict=True), start=1):
            if not row:
                continue
            if len(row) != 3:
                return [], f"record {n}: {len(row)} fields, expected 3"
            number, name, amount = _id(row[0]), row[1], row[2]
            if number is None:
                return [], f"record {n}: id {row[0][:100]!r} is not a 64-bit integer"
            if amount != "" and not _NUMBER.fullmatch(amount):
                return [], f"record {n}: amount {amount[:100]!r} is not a number"
            out.append((number, name, float(amount) if amount != "" else None))
    except csv.Error as exc:
        return [], f"not CSV: {exc}"
    return out, None


def _parse_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each record (part ``records``) and one for each object (part ``objects``)."""
    for batch in pieces(batches, "body"):
        rows = []
        for bucket, key, day, body in zip(*(batch.column(c).to_pylist() for c in (*OBJECT_KEYS, "day", "body"))):
            records, reason = _records(body or "")
            rows += [(bucket, key, day, *record, None, None, "records") for record in records]
            rows.append((bucket, key, day, None, None, None, len(records), reason, "objects"))
        columns = zip(*rows) if rows else [[]] * len(_PARSED)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, _PARSED)], schema=_PARSED)


def _read(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    root = table.rstrip("/")
    runs = [f"{root}/{run}" for run in complete_folders(spark, root)]
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, part string").option("basePath", root).parquet(*runs)
    return rows.filter(F.col("part") == part).drop("part", "run")


def read_records(spark: SparkSession, table: str) -> DataFrame:
    """All records of the table."""
    return _read(spark, table, "records", RECORDS)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """One row for each object that any run has loaded or rejected."""
    return _read(spark, table, "objects", LEDGER)


def rejected_objects(spark: SparkSession, table: str) -> DataFrame:
    """Bucket, key and reason of the objects that loaded nothing."""
    return read_ledger(spark, table).filter(F.col("reason").isNotNull()).select(*OBJECT_KEYS, "reason")


def _objects(announcements: DataFrame) -> DataFrame:
    """One row for each announced object: key, day of the first notification, and body."""
    return announcements.groupBy(*OBJECT_KEYS).agg(F.min(F.to_date("event_time")).alias("day"), F.first("body").alias("body"))


def _new_objects(announcements: DataFrame, table: str) -> DataFrame:
    """The announced objects that the ledger doesn't have."""
    known = read_ledger(announcements.sparkSession, table).select(*OBJECT_KEYS)
    return _objects(announcements).join(known, OBJECT_KEYS, "left_anti")


def _load(objects: DataFrame, table: str) -> None:
    """Load ``objects`` as one run."""
    parsed = spread(objects).mapInArrow(_parse_objects, _PARSED_SQL)
    parsed.write.partitionBy("part").mode("errorifexists").parquet(f"{table.rstrip('/')}/run={new_run_id()}")


def load_objects(announcements: DataFrame, table: str) -> None:
    """Load every announced object that the table doesn't have yet, in one run.

    Repeated announcements are one object. Without a new object nothing is written.
    """
    new = _new_objects(announcements, table)
    if not new.isEmpty():
        _load(new, table)


def _append(parsed: str, table: str) -> None:
    """Add a folder of parsed objects to the table as one run."""
    commit_folder(SparkSession.active(), parsed, f"{table.rstrip('/')}/run={new_run_id()}")


def load_objects_by_day(announcements: DataFrame, table: str) -> None:
    """Load new objects in one run for each day on which any was first announced, oldest first.

    Objects of all days are parsed together, into a folder for each day; each run then adds the folder of its day. A job that
    was stopped goes on with the first day that isn't loaded.
    """
    spark, parsed = announcements.sparkSession, f"{table.rstrip('/')}/_parsed/{new_run_id()}"
    first = announcements.groupBy(*OBJECT_KEYS).agg(F.min(F.to_date("event_time")).alias("day"), F.min_by("body", "event_time").alias("body"))
    known = read_ledger(spark, table).select(*OBJECT_KEYS)
    new = first.dropna(subset=[*OBJECT_KEYS, "day"]).join(known, OBJECT_KEYS, "left_anti")
    # Few files for each day, while a day with many objects still goes to several tasks.
    rows = new.hint("rebalance", F.col("day")).mapInArrow(_parse_objects, _PARSED_SQL)
    try:
        rows.withColumn("first_day", F.col("day").cast("string")).write.partitionBy("first_day", "part").parquet(parsed)
        for name in subfolders(spark, parsed):
            if name.startswith("first_day="):
                _append(f"{parsed}/{name}", table)
    finally:
        remove_run_folder(spark, parsed)


def daily_report(announcements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per day with a notification: its notifications, and the new objects, rejected objects and records that it brought."""
    days = (announcements.groupBy(F.to_date("event_time").alias("day")).agg(F.count_distinct("event_id").alias("notifications"))
            .filter("day is not null"))
    loaded = ledger.groupBy("day").agg(F.count_if(F.col("reason").isNull()).alias("new_objects"),
                                       F.count_if(F.col("reason").isNotNull()).alias("rejected_objects"),
                                       F.sum("records").alias("rows_added"))
    return days.join(loaded, "day", "left").na.fill(0, ["new_objects", "rejected_objects", "rows_added"])
