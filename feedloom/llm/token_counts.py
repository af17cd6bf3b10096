"""Token counts of documents under a sentencepiece model."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A pre-token: a word with the spaces before it, spaces alone, or one line feed.
PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")
#: Pre-tokens whose counts a Python worker remembers; the memory starts anew beyond that.
REMEMBERED = 1_000_000


class PieceCounts(dict):
    """Number of pieces by pre-token; each distinct pre-token is encoded once."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encoder = SentencePieceProcessor(model_proto=model)
        pieces = map(self.encoder.id_to_piece, range(self.encoder.get_piece_size()))
        if any(re.search("[^▁]▁|\n", piece) for piece in pieces):
            raise ValueError("this model has pieces that cross words or lines, so words can't be counted one by one")

    def __missing__(self, pre_token: str) -> int:
        # Behind a line feed a pre-token is encoded as inside a text; the feed and the space that
        # the model puts before every text are two pieces more.
        if len(self) >= REMEMBERED:
            self.clear()
        self[pre_token] = n = len(self.encoder.encode("\n" + pre_token)) - 2
        return n

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        frequencies = Counter(PRE_TOKEN.findall(" " + text.replace("▁", " ")))
        return sum(map(mul, map(self.__getitem__, frequencies), frequencies.values()))


@lru_cache(maxsize=1)
def piece_counts(model: bytes) -> PieceCounts:
    """Kept for all tasks that a Python worker runs."""
    return PieceCounts(model)


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of ``text`` under the sentencepiece model, as encoding the whole text gives them.

    No piece of the model crosses from one word or line into the next, so a text has as many tokens
    as its pre-tokens have together. Each worker keeps the piece counts of the distinct pre-tokens it
    has met, meets them with every document's pre-token frequencies and adds up; ids of whole
    documents are never held. Begin and end tokens aren't counted; their strings inside a text are
    plain text. NULL and empty texts have 0 tokens.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = piece_counts(model)
        for texts in batches:
            yield pd.Series([counts.of(text) for text in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens, and whether the document has more than ``limit`` tokens.

    One row per input row, repeated and missing ids included; other columns of ``docs`` play no part.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size every document for a context window of 4,096 tokens of the 32k piece vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model, 4096)
