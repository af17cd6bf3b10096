"""The landing area: file manifest, ZIP archives, XML members and CSV files.

The landing area arrives as a binary file listing (``path, modification_time, length, content``),
which is what ``spark.read.format("binaryFile")`` yields for a folder (see ``scan_landing``). Byte
decoding -- unzipping, gunzipping, splitting CSV text into fields -- runs per file in Arrow batches
(``mapInArrow``); typing, routing, stamping and writing are Spark column expressions and writers.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from feedloom.operators.partitioning import pieces, spread
from feedloom.operators.xmltree import malformation
from feedloom.session import stored

INSERT_DATE = "DATA_WAREHOUSE_INSERT_DATE"

# Landing CSV routes: anchored, case-sensitive file-name pattern -> target table.
CSV_ROUTES = [("Finance.*", "finance"), ("Financial.*", "financial"), ("Map.*", "map"), ("Segment.*", "segment")]

CSV_SUFFIXES = (".csv", ".csv.gz")


def scan_landing(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a landing folder recursively as (path, modification_time, length, content)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def list_files(landing: DataFrame, suffix: str = ".zip") -> DataFrame:
    """Files whose path ends with ``suffix`` (case-sensitive), with their size; content is never read."""
    return landing.filter(F.col("path").endswith(suffix)).select("path", "length")


def file_name(path_col) -> F.Column:
    """Last segment of a path."""
    return F.element_at(F.split(path_col, "/"), -1)


# ---------------------------------------------------------------------------------------------
# ZIP archives

ARCHIVE_SCHEMA = StructType([
    StructField("archive", StringType()), StructField("member", StringType()),
    StructField("content", BinaryType()), StructField("error", StringType()),
])


_MEMBERS = pa.schema([("archive", pa.string()), ("member", pa.string()), ("content", pa.binary()), ("error", pa.string())])
_UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError)
# Member bytes that a task gathers before it hands them on.
BATCH_BYTES = 8 << 20


def _members(path: str, content: bytes) -> Iterator[dict]:
    """Each member of an archive with its bytes, or with the reason why it can't be read."""
    archive = {"archive": path[: -len(".zip")], "member": None, "content": None, "error": None}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if info.is_dir():
                    continue
                member = archive | {"member": info.filename}
                try:
                    yield member | {"content": zf.read(info)}
                except _UNREADABLE as exc:  # damaged or encrypted: the others still load
                    yield member | {"error": f"{type(exc).__name__}: {exc}"}
    except _UNREADABLE as exc:
        yield archive | {"error": f"{type(exc).__name__}: {exc}"}


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows, held = [], 0
            for row in _members(path.as_py(), content.as_py()):
                rows.append(row)
                held += len(row["content"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _MEMBERS)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _MEMBERS)


def read_archives(landing: DataFrame) -> DataFrame:
    """Every '.zip' file expanded: one row per member, or one error row per unreadable archive."""
    zips = landing.filter(F.col("path").endswith(".zip")).select("path", "content")
    return spread(zips).mapInArrow(_expand, ARCHIVE_SCHEMA)


def _readable(members: DataFrame) -> DataFrame:
    return members.filter(F.col("error").isNull()).select("archive", "member", "content")


def _unreadable(members: DataFrame) -> DataFrame:
    path = F.when(F.col("member").isNull(), F.concat("archive", F.lit(".zip"))).otherwise(F.concat_ws("/", "archive", "member"))
    return members.filter(F.col("error").isNotNull()).select(path.alias("path"), F.col("error").alias("reason"))


def expand_archives(landing: DataFrame) -> DataFrame:
    """(archive, member, content): archive is the path without '.zip'; member names stay data."""
    return _readable(read_archives(landing))


def unreadable_archives(landing: DataFrame) -> DataFrame:
    """Files named '.zip' that are not readable archives, and members that can't be read: (path, reason)."""
    return _unreadable(read_archives(landing))


def unpack(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(:func:`expand_archives`, :func:`unreadable_archives`) from one unpacking, which is stored."""
    members = stored(read_archives(landing), "members")
    return _readable(members), _unreadable(members)


# ---------------------------------------------------------------------------------------------
# XML members

XML_MEMBER_SCHEMA = "archive string, source_file string, xml string, reason string, unreadable boolean"


def _xml_text(content: bytes) -> tuple[str | None, str | None]:
    """(text, None) of a well-formed UTF-8 document, or (None, reason)."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as exc:
        return None, f"not UTF-8: {exc}"
    problem = malformation(text)
    return (text, None) if problem is None else (None, f"malformed XML: {problem}")


def _check_xml(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "content"):
        rows = []
        for row in batch.to_pylist():
            path = f"{row['archive']}.zip"
            text, reason = (None, row["error"]) if row["error"] else _xml_text(row["content"])
            rows.append((path, path if row["member"] is None else f"{row['archive']}/{row['member']}", text, reason, row["error"] is not None))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.string()] * 4 + [pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types)],
                                         names=["archive", "source_file", "xml", "reason", "unreadable"])


def delivered_documents(landing: DataFrame) -> DataFrame:
    """Every '.xml' member of every archive, and every archive or member that can't be read, from one unpacking.

    ``xml`` is the text of a well-formed UTF-8 document (reason NULL); otherwise it is NULL and reason says why.
    ``unreadable`` tells damaged archives and members from malformed documents.
    """
    wanted = F.col("error").isNotNull() | F.col("member").endswith(".xml")
    return read_archives(landing).filter(wanted).mapInArrow(_check_xml, XML_MEMBER_SCHEMA)


def load_xml_deliveries(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, quarantine): good documents as (source_file, xml); rejects as (source_file, reason).

    Archives and members that can't be read join the quarantine under their own path. What was unpacked is stored, so
    that both tables come from one unpacking.
    """
    delivered = stored(delivered_documents(landing), "delivered")
    return (delivered.filter(F.col("reason").isNull()).select("source_file", "xml"),
            delivered.filter(F.col("reason").isNotNull()).select("source_file", "reason"))


# ---------------------------------------------------------------------------------------------
# CSV files

CSV_FIELDS_SCHEMA = StructType([
    StructField("path", StringType()), StructField("id", StringType()), StructField("name", StringType()),
    StructField("amount", StringType()), StructField("stamp", StringType()),
])


#: Records that a task gathers before it hands them on.
BATCH_RECORDS = 10_000


def _csv_file(path: str, content: bytes) -> Iterator[tuple]:
    """(path, id, name, amount, stamp) of each record, read and unzipped piece by piece."""
    data = io.BytesIO(content)
    text = io.TextIOWrapper(gzip.GzipFile(fileobj=data) if path.endswith(".gz") else data, "utf-8-sig", newline="")
    rows = (row for row in csv.reader(text) if row)
    where = {name.strip(): i for i, name in enumerate(next(rows, []))}
    places = [where.get(name, sys.maxsize) for name in ("id", "name", "amount", INSERT_DATE)]
    for row in rows:
        yield path, *((row[i] or None) if i < len(row) else None for i in places)


def _parse_landing_csv(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            records = _csv_file(path.as_py(), content.as_py())
            while rows := list(islice(records, BATCH_RECORDS)):
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*rows)], names=CSV_FIELDS_SCHEMA.names)


def csv_records(landing: DataFrame) -> DataFrame:
    """Records of every landing CSV file ('.csv', '.csv.gz'): path, id, name, amount, and the stamp text.

    The first line is the header; columns are found by name. Empty fields, quoted or not, are NULL.
    """
    files = landing.filter(F.col("path").endswith(".csv") | F.col("path").endswith(".csv.gz")).select("path", "content")
    fields = spread(files).mapInArrow(_parse_landing_csv, CSV_FIELDS_SCHEMA)
    return fields.select("path", F.col("id").cast("bigint").alias("id"), "name",
                         F.col("amount").cast("double").alias("amount"), F.col("stamp").alias(INSERT_DATE))


def route(records: DataFrame) -> DataFrame:
    """Add ``target`` and ``pattern``: the first route whose anchored pattern matches the file name.

    Files matching no pattern are dropped.
    """
    name = file_name(F.col("path"))
    target = F.lit(None).cast("string")
    pattern = F.lit(None).cast("string")
    for regex, table in reversed(CSV_ROUTES):
        hit = name.rlike(f"^(?:{regex})$")
        target = F.when(hit, F.lit(table)).otherwise(target)
        pattern = F.when(hit, F.lit(regex)).otherwise(pattern)
    return records.withColumn("target", target).withColumn("pattern", pattern).filter(F.col("target").isNotNull())


def stamp(records: DataFrame, at) -> DataFrame:
    """Set the insert-date column to ``at`` on every record, replacing any delivered value."""
    return records.withColumn(INSERT_DATE, F.lit(at).cast("timestamp"))


def unstamp(records: DataFrame) -> DataFrame:
    """Drop the insert-date column; records without it are unchanged."""
    return records.drop(INSERT_DATE)


def _with_header(header: str):
    def prepend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = True
        for batch in batches:
            if first and batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([header], batch.schema.field(0).type)],
                                                 schema=batch.schema)
                first = False
            yield batch
    return prepend


NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"}


def _quoted(c: F.Column) -> F.Column:
    return F.concat(F.lit('"'), F.replace(c.cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))


def write_csv(df: DataFrame, path: str, quote_non_numeric: bool = False, compression: str | None = None) -> None:
    """Write CSV with a header line per file, into a folder that must not exist yet.

    Minimal quoting (Spark's CSV writer) quotes only fields that need it: separator, quote or
    newline inside, or an empty string. With ``quote_non_numeric`` every non-NULL text field and
    the header names are quoted and numbers never are; each line is built by column expressions and
    written by the text writer, with the header put first in every output file. Embedded quotes are
    doubled either way; NULL is an empty unquoted field.
    """
    if not quote_non_numeric:
        writer = df.write.mode("errorifexists").option("header", True).option("escape", '"')
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        if compression:
            writer = writer.option("compression", compression)
        writer.csv(path)
        return
    fields = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString().split("(")[0] in NUMERIC_TYPES:
            fields.append(F.coalesce(c.cast("string"), F.lit("")))
        else:
            fields.append(F.when(c.isNull(), F.lit("")).otherwise(_quoted(c)))
    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in df.schema.fields)
    lines = df.select(F.concat_ws(",", *fields).alias("value"))
    out = lines.mapInArrow(_with_header(header), "value string").write.mode("errorifexists")
    if compression:
        out = out.option("compression", compression)
    out.text(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv`` (header, doubled quotes, quoted newlines, gzip by extension)."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .csv(path))


RECORD_SCHEMA = "id bigint, name string, amount double"
