"""WARC archives of web pages with a two-level capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import stored, work_dir

#: Captures in one compressed block of the index.
BLOCK = 3_000
#: Bytes after which a task begins another archive file.
FILE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _plain(url: str | None) -> str:
    """A URL without white space or control signs, which would break a header or an index line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda found: quote(found[0]), url or "")


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels reversed, then path and query; scheme, user and fragment don't count.

    A text that isn't a URL is its own key, and NULL the empty one.
    """
    found = re.match(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)", plain := _plain(url))
    return f"{','.join(reversed(found[1].lower().split('.')))}){found[2] or '/'}" if found else plain


def _key_column(url: Column) -> Column:
    @F.pandas_udf("string")
    def keys(urls: pd.Series) -> pd.Series:
        return urls.map(url_key, na_action=None)

    return keys(url)


def _digest_column(payload: Column) -> Column:
    """Base32 SHA-1 of the payload's bytes."""
    @F.pandas_udf("string")
    def digests(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda x: base64.b32encode(hashlib.sha1(x).digest()).decode())

    return digests(payload)


class _Appender:
    """Writes byte ranges one behind the other into new files of a folder that Arrow's file systems reach."""

    def __init__(self, folder: str, ending: str):
        self.system, self.place = fs.FileSystem.from_uri(folder)
        self.system.create_dir(self.place, recursive=True)
        self.folder, self.ending, self.file = folder, ending, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        """The name of the file, and where in it the data lies."""
        if self.file is None or self.file.tell() > FILE_BYTES:
            self.close()
            self.name = f"{uuid.uuid4().hex}{self.ending}"
            self.file = self.system.open_output_stream(f"{self.place}/{self.name}", compression=None)
        at = self.file.tell()
        self.file.write(data)
        return self.name, at, len(data)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


@lru_cache(maxsize=32)
def _opened(folder: str, name: str):
    system, place = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{place}/{name}")


def _range(folder: str, name: str, offset: int, length: int) -> bytes:
    return gzip.decompress(_opened(folder, name).read_at(length, offset))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A response record, or for a revisit one that holds the HTTP header only and names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
              f"WARC-Date: {date}", f"WARC-Target-URI: {_plain(url)}", f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        header += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def parse_record(record: bytes) -> dict:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and url of a record; a response's payload is checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, number = fields["WARC-Payload-Digest"].removeprefix("sha1:"), re.compile(r"<urn:page:(-?\d+)>")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    named = {name: number.match(fields.get(header, "")) for name, header in (("page_id", "WARC-Record-ID"), ("refers_to", "WARC-Refers-To"))}
    return {name: int(found[1]) if found else None for name, found in named.items()} | {
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
        "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"]}


@dataclass
class Archive:
    """A folder of archives and index files. ``shards`` has the first key and directory of each part of the index, in order."""

    folder: str
    shards: list[tuple[str, str]]


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, at: datetime | None = None) -> Archive:
    """Write each page (page_id, url, html) as a record, and the index of all captures.

    Of pages with the same payload of ``min_bytes`` or more, that with the largest page_id is the response and the others
    revisit it. Records are packed one by one, so each can be read alone; NULL html is an empty payload.
    A task that is run again writes new files, and the index names only those of runs that count.
    """
    date = (at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload"), _digest_column(payload).alias("digest"))
    first = digested.groupBy("digest").agg(F.max("page_id").alias("response"))
    alone = F.octet_length("payload") < min_bytes
    typed = digested.join(first, "digest").withColumn("revisit", ~(alone | F.col("page_id").eqNullSafe(F.col("response"))))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = _Appender(folder, ".warc.gz")
        for batch in batches:
            rows = []
            for row in batch.astype({"page_id": "Int64", "response": "Int64"}).itertuples():
                ids = [None if value is pd.NA else int(value) for value in (row.page_id, row.response)]
                record = warc_record(ids[0], row.url, row.payload, row.digest, ids[1], row.revisit, date)
                rows.append((url_key(row.url), ids[0], *files.add(gzip.compress(record, 4, mtime=0))))
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})
        files.close()

    captures = stored(typed.mapInPandas(write, "key string, page_id long, file string, offset long, length long"), "captures")
    return Archive(folder, _write_index(captures, folder))


def _write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Sorted captures in compressed blocks, and for each part a directory with the first key of every block."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, directory, lines, first = _Appender(folder, ".cdx.gz"), [], [], None

        def block() -> None:
            directory.append("\t".join([lines[0].split("\t", 1)[0], *map(str, index.add(gzip.compress("\n".join(lines).encode(), mtime=0)))]))
            lines.clear()

        for batch in batches:
            for row in batch.itertuples(index=False):
                first = row.key if first is None else first
                lines.append(f"{row.key}\t{row.file}\t{row.offset}\t{row.length}")
                if len(lines) == BLOCK:
                    block()
        if lines:
            block()
        index.close()
        if directory:
            names = _Appender(folder, ".directory.gz")
            name, _, size = names.add(gzip.compress("\n".join(directory).encode(), mtime=0))
            names.close()
            yield pd.DataFrame({"first": [first], "directory": [f"{name}\t{size}"]})

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = captures.repartitionByRange(parts, "key", "page_id", "file", "offset").sortWithinPartitions("key", "page_id", "file", "offset")
    return sorted(tuple(row) for row in stored(dealt.mapInPandas(write, "first string, directory string"), "index-parts").collect())


def look_up(archive: Archive, urls: DataFrame) -> DataFrame:
    """All captures of the distinct urls of column ``url``, read back: a row for each with the fields of its record.

    The first keys of the index parts show which parts can hold a key. There a binary search in the directory finds its first
    block, one in the block its captures, and each record is read by its range.
    """
    folder, firsts = archive.folder, [first for first, _ in archive.shards]

    @F.pandas_udf("array<int>")
    def parts(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: list(range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key))))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, starts, blocks = None, [], []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.part != part:
                    part = row.part
                    name, size = archive.shards[part][1].split("\t")
                    blocks = [line.split("\t") for line in _range(folder, name, 0, int(size)).decode().split("\n")]
                    starts = [block[0] for block in blocks]
                for at in range(max(bisect_left(starts, row.key) - 1, 0), bisect_right(starts, row.key)):
                    lines = _index_block(folder, *blocks[at][1:])
                    for line in lines[bisect_left(lines, row.key + "\t"):bisect_left(lines, row.key + "\n")]:
                        _, file, offset, length = line.split("\t")
                        found.append(parse_record(_range(folder, file, int(offset), int(length))))
                        if len(found) == BLOCK:
                            yield _frame(found)
                            found = []
            yield _frame(found)

    keys = urls.select(_key_column(F.col("url")).alias("key")).distinct()
    asked = keys.select("key", F.explode(parts("key")).alias("part"))
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # With a number given, Spark does not merge tasks: the keys are small, but the pages read for them are not.
    return asked.repartition(max(len(firsts), 1), "part").sortWithinPartitions("part", "key").mapInPandas(read, schema)


@lru_cache(maxsize=8)
def _index_block(folder: str, name: str, offset: str, length: str) -> list[str]:
    return _range(folder, name, int(offset), int(length)).decode().split("\n")


def _frame(records: list[dict]) -> pd.DataFrame:
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pd.DataFrame(records, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to an archive in ``folder`` and read every capture back through the index."""
    archive = write_archive(pages, folder)
    return look_up(archive, pages.select("url")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def run_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in a new folder of the shared work folder and read the archives back."""
    folder = re.sub("^file:/+", "file:///", f"{work_dir(spark)}/archive-{uuid.uuid4().hex}")
    return archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
