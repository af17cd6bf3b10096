"""Language of a text by ranked n-gram profiles and their out-of-place distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedloom.llm.text import id_remainder

#: Most frequent n-grams of a profile, of a language as of a document.
PROFILE = 400
#: Characters that a task counts at once.
AT_ONCE = 1 << 20
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """By code point."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _grams(text: str) -> np.ndarray:
    """The 1-, 2- and 3-grams of the letters of a text, words set apart by one space, as numbers; none without a letter."""
    signs = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    letter = _is_letter()[signs]
    if not letter.any():
        return np.array([], dtype=np.uint64)
    kept = letter.copy()
    kept[:-1] |= letter[1:]  # of other signs only the last before a word, and the last of all
    kept[-1] = True
    letters = np.where(letter, signs, 32)[kept].astype(np.uint64)
    pairs = letters[:-1] | letters[1:] << np.uint64(21)
    return np.concatenate([letters, pairs, pairs[:-1] | letters[2:] << np.uint64(42)])


def _counted(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(grams, return_counts=True)
    distinct, place = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(place, weights=counts).astype(np.int64)


def language_profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """(lang, gram, rank): the ``size`` most frequent n-grams of every language of ``docs``, rank from 0.

    Learns from whole texts of all rows whose lang and text aren't NULL. Tasks add up n-grams before
    the shuffle, so a language that fills the corpus sends one row for each task and n-gram. Ties go to the
    smaller n-gram number.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list] = {}

        def add(lang: str, texts: list[str]) -> None:
            found = _counted(_grams(" ".join(texts)))
            before = seen.get(lang)
            seen[lang] = found if before is None else _counted(*map(np.concatenate, zip(before, found)))

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                part, length = [], 0
                for text in texts:
                    part.append(text)
                    length += len(text)
                    if length >= AT_ONCE:
                        add(lang, part)
                        part, length = [], 0
                if part:
                    add(lang, part)
        for lang, (grams, counts) in seen.items():
            yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})

    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    totals = known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return totals.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < size).select("lang", "gram", "rank")


class Profiles:
    """Language profiles side by side, to measure a text against all of them at once."""

    def __init__(self, rows: list, size: int):
        self.size = size
        self.langs = sorted({row.lang for row in rows})
        self.grams = np.unique(np.array([row.gram for row in rows], dtype=np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), size, dtype=np.int32)  # the last row: in no profile
        column = {lang: i for i, lang in enumerate(self.langs)}
        for row in rows:
            self.ranks[np.searchsorted(self.grams, row.gram), column[row.lang]] = row.rank

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language at the least out-of-place distance, and how near it is (1: the same ranks)."""
        grams, counts = _counted(_grams(text or ""))
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.size]].astype(np.int64)
        place = np.searchsorted(self.grams, top)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[place]
        away = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(top), dtype=np.int32)[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.langs[best], 1.0 - float(away[best]) / (self.size * len(top))


def language_of(text: Column, profiles: DataFrame, size: int = PROFILE) -> Column:
    """struct(lang_pred, score) of a text; lang_pred is ``und`` where it is NULL or has no letter.

    ``profiles`` comes to the driver: at most ``size`` rows for each language. Ties go to the language
    that sorts first.
    """
    rows = profiles.collect()

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = Profiles(rows, size)
        for texts in batches:
            yield pd.DataFrame([learned.nearest(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row, learned from the rows that aren't held out.

    Held out are ids whose crc32 leaves 2 when divided by 4. Without any labelled row every text is
    ``und``. Predictions read the text alone.
    """
    held_out = id_remainder("doc_id", 4) == 2
    found = language_of(F.col("text"), language_profiles(docs.filter(~held_out), size), size)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from profiles learned on three quarters of them."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
