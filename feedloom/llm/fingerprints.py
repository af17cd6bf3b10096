"""Merkle-tree fingerprints that test texts for equality, measure likeness and locate edits."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh32_intdigest, xxh64_intdigest

SECTION_END, SENTENCE_END = re.compile(r"\n[ \t\r]*\n"), re.compile(r"(?<=[.!?]) ")
#: Least and most bytes of the pieces of a long sentence, except the last piece.
SHORTEST, LONGEST = 64, 256


class Paragraph(NamedTuple):
    digest: int
    sentences: list[int]


class Section(NamedTuple):
    digest: int
    paragraphs: list[Paragraph]


class MerkleTree(NamedTuple):
    """Sections end at blank lines, paragraphs at line feeds, and long sentences are in pieces.

    A digest covers the digests below it, the root the whole text.
    """

    root: str
    sections: list[Section]

    def leaves(self) -> list[int]:
        return [leaf for section in self.sections for paragraph in section.paragraphs for leaf in paragraph.sentences]

    def fingerprint(self) -> str:
        """The root and, behind a colon, eight hex digits for each sentence or piece. Equal only for equal texts."""
        return f"{self.root}:{np.array(self.leaves(), dtype='>u4').tobytes().hex()}"


@lru_cache(maxsize=2)
def merkle_tree(text: str) -> MerkleTree:
    """The tree over a text. The last two are kept: in a sorted run each text comes twice."""
    sections = []
    for section in SECTION_END.split(text):
        paragraphs = []
        for paragraph in section.split("\n"):
            leaves = [xxh32_intdigest(piece) for sentence in SENTENCE_END.split(paragraph) for piece in pieces(sentence.encode("utf-8", "replace"))]
            paragraphs.append(Paragraph(_digest(leaves), leaves))
        sections.append(Section(_digest([p.digest for p in paragraphs]), paragraphs))
    return MerkleTree(_sha256(text), sections)


def pieces(sentence: bytes) -> list[bytes]:
    """A sentence, cut further if it is long, so that an edit leaves most pieces of a text without sentences as they were.

    A piece may end behind four bytes whose hash says so, in one of 32 places on average. Cuts thus depend on the
    bytes around them and the cut before, not on how the sentence goes on.
    """
    if len(sentence) <= SHORTEST:
        return [sentence]
    fours = np.ndarray(len(sentence) - SHORTEST + 1, dtype="<u4", buffer=sentence, offset=SHORTEST - 4, strides=(1,))
    cuts = [0]
    for end in [*(np.flatnonzero(fours * np.uint32(0x9E3779B1) < 1 << 27) + SHORTEST).tolist(), len(sentence)]:
        while end - cuts[-1] > LONGEST:
            cuts.append(cuts[-1] + LONGEST)
        if end - cuts[-1] >= SHORTEST:
            cuts.append(end)
    return [piece for a, b in zip(cuts, [*cuts[1:], None]) if (piece := sentence[a:b])]


def _digest(parts: list[int]) -> int:
    return xxh64_intdigest(np.array(parts, dtype=np.uint64).tobytes())


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def likeness(left: str, right: str) -> float:
    """Share of distinct sentences and pieces that two fingerprints have in common: 0 for none, 1 for all."""
    a, b = (set(np.frombuffer(bytes.fromhex(print_.partition(":")[2]), dtype=">u4").tolist()) for print_ in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def first_difference(left: MerkleTree, right: MerkleTree) -> tuple[int, int] | None:
    """The section and the paragraph in it, from 1, where two trees part; only differing branches are followed."""
    def parting(a: list, b: list) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x.digest != y.digest), min(len(a), len(b)))

    if left.root == right.root:
        return None
    section = parting(left.sections, right.sections)
    if section >= min(len(left.sections), len(right.sections)):
        return section + 1, 1
    return section + 1, parting(left.sections[section].paragraphs, right.sections[section].paragraphs) + 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text, and as ``next_text`` the text of the next document in descending order of doc_id.

    Behind the last document comes the first. A missing id comes last, and equal ids are in the order of
    their texts. Texts are shuffled once, into as many ranges of ids as the session has shuffle partitions; each range
    also gets the first document of the next one.
    """
    spark, order = docs.sparkSession, [F.col("doc_id").desc_nulls_last(), F.col("text")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    limits = F.array(*(F.lit(bound) for bound in sorted(set(bounds or []))), F.lit(None).cast("long"))
    place = F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(F.filter(limits, lambda bound: bound < F.col("doc_id"))))
    placed = docs.select("doc_id", "text", place.alias("range"), F.lit(False).alias("guest"))
    tops = placed.groupBy("range").agg(F.max("doc_id").alias("top")).orderBy(F.desc("range")).collect()
    guests = [(after.top, before["range"]) for before, after in zip(tops, tops[1:] + tops[:1])]
    if guests:
        to = spark.createDataFrame(guests, "top long, to int")
        first = docs.join(F.broadcast(to), docs["doc_id"].eqNullSafe(to["top"])).select("doc_id", "text", F.col("to").alias("range"), F.lit(True).alias("guest"))
        placed = placed.unionByName(first)
    following = F.lead("text").over(Window.partitionBy("range").orderBy("guest", *order))
    return placed.withColumn("next_text", following).filter(~F.col("guest")).select("doc_id", "text", "next_text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text, with their likeness.

    The edited text has the last half of the code points replaced by the first as many of the next
    document in descending order of doc_id. near_edited and near_next compare the fingerprint with those of the
    edited text and of the next document; edit_section and edit_paragraph locate the first edit, and are
    NULL where there is none. A NULL text is an empty one.
    """
    def compare(text: str | None, following: str | None) -> tuple:
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own = merkle_tree(text)
        changed, after = merkle_tree.__wrapped__(edited), merkle_tree(following)
        prints = [tree.fingerprint() for tree in (own, changed, after)]
        return (len(text), changed.root, *prints[:2], likeness(*prints[:2]), likeness(prints[0], prints[2]),
                *(first_difference(own, changed) or (None, None)))

    @F.pandas_udf("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
                  "near_next double, edit_section long, edit_paragraph long")
    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "edit_section", "edit_paragraph"]
        for texts, following in batches:
            rows = pd.DataFrame([compare(*pair) for pair in zip(texts, following)], columns=names)
            yield rows.astype({"edit_section": "Int64", "edit_paragraph": "Int64"})

    return with_next_text(docs).select("doc_id", compared("text", "next_text").alias("of")).select("doc_id", "of.*")


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced edit of it, to show how far fingerprints tell edits."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
