"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.llm.text import words
from feedloom.operators.graph import connected_groups
from feedloom.session import stored

BITS = 64
SEGMENTS = 4
#: Shingles whose bits are unpacked at once, so that a very long text needs little memory.
AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit number: a bit is 1 if over half the shingles' XXH64 have it.

    Shingles are ``shingle`` consecutive words, repeats included; fewer words are one shingle, and a
    text without words has fingerprint 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(min(shingle, len(tokens)))))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), AT_ONCE):
        part = hashes[start:start + AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return of(text)


def _ball(value: Column) -> Column:
    """``value`` and every number that differs from it in one bit, segment by segment."""
    width = BITS // SEGMENTS
    flips = [F.array(*(value.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63)))
                       for bit in range(start, start + width))) for start in range(0, BITS, width)]
    return F.concat(F.array(value), *flips)


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect exactly the fingerprints of column ``value`` at 2 (or 0) bits or fewer.

    Two numbers differ in at most two bits just when their one-bit balls meet. So every fingerprint
    is entered in a table under the members of its ball, and all that meet under one member are
    linked to the least of them: at most 65 entries a fingerprint, and never all pairs of a group.
    The complete distance of each link is checked.
    """
    if max_bits not in (0, 2):
        raise ValueError("links are found for a distance of 0 or 2 bits")
    if max_bits == 0:
        return fingerprints.select(F.col("value").alias("a"), F.col("value").alias("b")).limit(0)
    entries = fingerprints.select("value", F.explode(_ball(F.col("value"))).alias("member"))
    met = entries.select(F.col("value").alias("a"), F.min("value").over(Window.partitionBy("member")).alias("b"))
    return met.filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    component_id is the smallest doc_id that can be reached over links, the document's own included;
    it is NULL where a group has only missing ids. NULL and empty texts share fingerprint 0. Only
    distinct fingerprints are compared, so a text that fills a third of the corpus costs one entry.
    """
    signed = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("value")), "fingerprints")
    distinct = stored(signed.groupBy("value").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_groups(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "value")
    grouped = distinct.join(groups, "value", "left").withColumn("group", F.coalesce("group", "value"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    members = grouped.join(least, "group").select("value", "component_id")
    return signed.join(members, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents whose doc_id is the smallest of their near-duplicate group, all columns kept.

    Rows that repeat a doc_id are one document and stay or go together. Rows without a doc_id stay
    only where their whole group has none.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word SimHash fingerprints differ in two bits or fewer."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
