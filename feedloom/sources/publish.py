"""Published tables that are replaced whole, all tables of a run at the same moment.

A published table is a folder of versions, ``<root>/<name>/version=<run id>``. A run writes a new
version of each of its tables next to the old ones, then makes all of them current with one marker,
``<root>/_runs/<run id>``. Readers take the newest version whose run has its marker, so after a failed
run every table has its previous contents. The root lies in the warehouse folder unless the caller
names another, so later sessions find the tables by name. Work tables live under a run folder and are
removed by the run that made them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def published_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the tables made from the deliveries in ``tables_dir`` are published: the same place in every session."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/feedloom/{source}"


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``, in order; none if there is no such folder."""
    fs, folder = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def current_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Run ids of the finished runs that wrote table ``name``, oldest first."""
    finished = set(subfolders(spark, f"{root.rstrip('/')}/_runs"))
    versions = [folder.removeprefix("version=") for folder in subfolders(spark, f"{root.rstrip('/')}/{name}")]
    return [run_id for run_id in versions if run_id in finished]


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    versions = current_versions(spark, root, name)
    return f"{root.rstrip('/')}/{name}/version={versions[-1]}" if versions else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(path)


def register_published(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Make the published tables under ``root`` known to the session as ``<prefix><name>``, for SQL and ``spark.table``.

    Only versions of finished runs are seen. Call it again to see what later runs have published. Returns the names.
    """
    names = [name for name in subfolders(spark, root) if not name.startswith("_") and current_path(spark, root, name)]
    for name in names:
        read_published(spark, root, name).createOrReplaceTempView(prefix + name)
    return [prefix + name for name in names]


def write_version(df: DataFrame, root: str, name: str, run_id: str) -> int:
    """Write ``df`` as the version of table ``name`` that run ``run_id`` makes; returns its row count.

    The count is observed while writing, so it costs no second pass over the data. Readers don't see the
    version before :func:`finish_run`.
    """
    path = f"{root.rstrip('/')}/{name}/version={run_id}"
    observed = Observation(f"{name}-{run_id}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(observed.get["rows"])


def finish_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Make every version that the run wrote current, all at once."""
    fs, marker = _fs(spark, f"{root.rstrip('/')}/_runs/{run_id}")
    fs.create(marker, False).close()


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` whose Spark write committed, in order."""
    fs, pattern = _fs(spark, f"{path.rstrip('/')}/*/_SUCCESS")
    return sorted(marker.getPath().getParent().getName() for marker in fs.globStatus(pattern) or ())


def job_folder(spark: SparkSession, tables_dir: str, table: str, job: str) -> str:
    """Where a job keeps what it has loaded from a raw table, found again by every later run on the same source.

    New files may be added to the source at any time. A source whose oldest file was replaced is another one, and
    loading starts anew.
    """
    fs, pattern = _fs(spark, f"{tables_dir.rstrip('/')}/{table}*.parquet")
    found = [f for top in fs.globStatus(pattern) or () for f in ([top] if top.isFile() else fs.listStatus(top.getPath())) if f.isFile()]
    oldest = min((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in found)
    return f"{published_root(spark, tables_dir)}/{job}-{hashlib.sha256(repr(oldest).encode()).hexdigest()[:16]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(jpath))


def commit_folder(spark: SparkSession, written: str, place: str) -> None:
    """Move a folder that the current run wrote to the new ``place``, then mark it there as a committed write."""
    fs, target = _fs(spark, place)
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, written)[1], target):
        raise OSError(f"can't move {written} to {place}")
    fs.create(_fs(spark, f"{place}/_SUCCESS")[1], False).close()


def exchange_folder(spark: SparkSession, new: str, place: str, aside: str) -> None:
    """Move the folder ``new`` to ``place``, and what was there to ``aside``; if that fails, all is as before."""
    fs, target = _fs(spark, place)
    source, old = (_fs(spark, path)[1] for path in (new, aside))
    for path in (target, old):
        fs.mkdirs(path.getParent())
    replaced = fs.exists(target)
    if replaced and not fs.rename(target, old):
        raise OSError(f"can't move {place}")
    if not fs.rename(source, target):
        if replaced:
            fs.rename(old, target)
        raise OSError(f"can't move {new} to {place}")


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the current run created."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
