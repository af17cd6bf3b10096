"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import stored

#: Size of each Bloom filter: so many segments of so many bits, 32 MB in all whatever the input.
SEGMENTS, SEGMENT_BITS = 1 << 10, 1 << 18
#: Tasks that join the filters of all others; each holds a few segments.
JOINS = 64
#: Shares that the documents of one line are dealt to, as a single line may stand in most documents.
SHARES = 32
#: Places that a task gathers before it passes them on.
AT_ONCE = 1 << 22


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """For every line its key: without outer ASCII white space, A-Z in lower case; None where it has under ``min_chars`` signs."""
    keys = [line.strip().lower() for line in (text or "").encode("utf-8", "replace").split(b"\n")]
    return [key if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars) else None for key in keys]


def _places(keys: list[bytes]) -> np.ndarray:
    """Two places in the filters for every key, both in the same segment."""
    hashes = np.array([xxhash.xxh64_intdigest(key) for key in keys], dtype=np.uint64)
    segment = (hashes >> np.uint64(54)) * np.uint64(SEGMENT_BITS)
    inside = np.uint64(SEGMENT_BITS - 1)
    return np.stack([segment + (hashes & inside), segment + (hashes >> np.uint64(18) & inside)], axis=1).astype(np.uint32)


def _seen_twice(docs: DataFrame, min_chars: int) -> bytes:
    """The filter of keys that at least two documents may have; it holds all that do.

    A task marks a place once-seen or twice-seen for the keys of its documents, and sends the places by segment. A segment's
    filters join these: what is once-seen again is twice-seen.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(held: list[np.ndarray]) -> pd.DataFrame:
            places, times = np.unique(np.concatenate([np.array([], np.uint32), *held]), return_counts=True)
            cuts = np.searchsorted(places, np.arange(1, SEGMENTS) * SEGMENT_BITS)
            found = [(i, (p % SEGMENT_BITS).astype("<u4").tobytes(), (n > 1).tobytes())
                     for i, (p, n) in enumerate(zip(np.split(places, cuts), np.split(times, cuts))) if len(p)]
            return pd.DataFrame(found, columns=["segment", "places", "twice"])

        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                if keys := set(line_keys(text, min_chars)) - {None}:
                    held.append(np.unique(_places(list(keys))))
                    size += len(held[-1])
                if size > AT_ONCE:
                    yield rows(held)
                    held, size = [], 0
        yield rows(held)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples():
                once, twice = filters.setdefault(row.segment, np.zeros((2, SEGMENT_BITS), dtype=bool))
                places = np.frombuffer(row.places, "<u4")
                twice[places] |= once[places] | np.frombuffer(row.twice, bool)
                once[places] = True
        yield pd.DataFrame([(i, np.packbits(twice).tobytes()) for i, (_, twice) in filters.items() if twice.any()],
                           columns=["segment", "bits"])

    marks = docs.select("text").mapInPandas(gather, "segment int, places binary, twice binary")
    joined = marks.repartition(JOINS, "segment").mapInPandas(join, "segment int, bits binary")
    whole = bytearray(SEGMENTS * SEGMENT_BITS // 8)
    for row in joined.toLocalIterator():
        start = row.segment * SEGMENT_BITS // 8
        whole[start:start + SEGMENT_BITS // 8] = row.bits
    return bytes(whole)


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """(doc_id, keys): digests of the lines that a document loses to the one with the largest doc_id.

    Only keys that the filter suspects are shuffled, as 16-byte digests, and counted exactly.
    """
    spark = docs.sparkSession
    seen = spark.sparkContext.broadcast(_seen_twice(docs, min_chars))

    @F.pandas_udf("array<binary>")
    def suspects(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bits = np.frombuffer(seen.value, np.uint8)
        for texts in batches:
            found = []
            for text in texts:
                keys = list(set(line_keys(text, min_chars)) - {None})
                if keys:
                    places = _places(keys)
                    hit = (bits[places >> 3] >> (7 - (places & 7)) & 1).all(axis=1)
                    keys = [_digest(keys[i]) for i in np.flatnonzero(hit)]
                found.append(keys)
            yield pd.Series(found, dtype=object)

    entries = stored(docs.select(F.struct("doc_id").alias("doc"), F.explode(suspects("text")).alias("key")), "suspected-lines")
    counted = entries.groupBy("key").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
    repeated = counted.filter(F.col("docs") >= min_docs).select("key", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    dealt = entries.withColumn("share", F.pmod(F.xxhash64("doc"), F.lit(SHARES)).cast("int"))
    lost = dealt.join(repeated, ["key", "share"]).filter(F.col("doc") != F.col("keeper"))
    return lost.groupBy("doc").agg(F.collect_set("key").alias("keys")).select(F.col("doc.doc_id").alias("doc_id"), "keys")


def _without(text: Column, keys: Column, min_chars: int) -> Column:
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def drop(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, lost in batches:
            rows = []
            for text, gone in zip(texts, lost):
                lines = (text or "").split("\n")
                kept = lines
                if gone is not None:
                    gone = set(gone)
                    kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key is None or _digest(key) not in gone]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return drop(text, keys)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """doc_id, text, n_lines and n_dropped of every document, without the lines that others repeat.

    Lines count as equal without outer white space and with A-Z in lower case. Lines of at least ``min_chars`` signs
    found in at least ``min_docs`` documents stay in the document with the largest doc_id only, all of them there. NULL
    and empty texts are one empty line. Rows that repeat a doc_id are one document; a missing doc_id is the smallest.

    Two Bloom filters of fixed size, for lines seen once and seen twice, leave few lines to compare. Above some fifty
    million distinct lines they suspect more and more lines that aren't repeated; results stay the same, and 16 bytes for each are shuffled.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    lost = repeated_lines(texts, min_chars, min_docs).withColumnRenamed("doc_id", "_doc")
    found = texts.join(lost, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select("doc_id", _without(F.col("text"), F.col("keys"), min_chars).alias("found"))
    return found.select("doc_id", "found.text", "found.n_lines", "found.n_dropped")


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop repeated lines from all documents; the kept text is returned as its SHA-256."""
    kept = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
