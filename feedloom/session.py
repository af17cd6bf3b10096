"""Spark session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app_name: str = "feedloom",
                  extra: dict | None = None) -> SparkSession:
    """A session with AQE (coalescing, skew-join splitting) on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Whole documents travel to the parser in Arrow batches; 1000 documents of up to ~100 KB
        # keep a batch near 100 MB of Python memory instead of the default 10000 rows.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for work tables, checkpoints and published output.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session with no such setting gets a fresh folder of its own, which then becomes its checkpoint
    folder; a cluster session without the setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running feedloom jobs")
    folder = tempfile.mkdtemp(prefix="feedloom-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that this process made with :func:`stored`.
_STORED: set[str] = set()


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared work folder, and read from there.

    Cuts the lineage as a checkpoint does, but keeps the rows compressed and by column, so a later
    step reads only the columns it uses. The shuffle files of the write are dropped once it is done.
    """
    path, conf = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}", df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, "false")
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STORED.update(file.rsplit("/", 1)[0] for file in table.inputFiles())
    return table


def _folders(table: DataFrame) -> set[str]:
    return {file.rsplit("/", 1)[0] for file in table.inputFiles()} & _STORED


def _delete(spark: SparkSession, folders: set[str]) -> None:
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _STORED.discard(folder)


def discard(table: DataFrame) -> None:
    """Delete the folder that :func:`stored` made for ``table`` in this run, once nothing reads it any more."""
    _delete(table.sparkSession, _folders(table))


def stored_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str = "table") -> DataFrame:
    """What ``build`` makes, stored; all tables that it stored on the way are deleted.

    For one thread at a time: tables that others store meanwhile would go too.
    """
    before = set(_STORED)
    result = stored(build(), name)
    _delete(spark, _STORED - before - _folders(result))
    return result
