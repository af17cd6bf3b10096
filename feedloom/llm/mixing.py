"""Mixing sources to target weights by balanced sampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.text import words
from feedloom.session import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How often a source, and so a document, may be taken.
MOST = 3
#: Documents that one task balances at once.
GROUP = 10_000
SURE = 1e-9
#: Documents that wait for the landing.
LANDING = 10


def word_count(text: Column) -> Column:
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(words(text)) for text in texts], dtype="int64")

    return count(text)


def share_out(sizes: list[int], weights: list[float], most: float = MOST) -> list[float]:
    """Targets that share the sum of ``sizes`` by weight, none above ``most`` times its own size.

    What lies above is shared again by weight among the rest, until nothing does.
    """
    targets, rest, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free -= full
    return targets


def balance(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, land: bool) -> np.ndarray:
    """The flight phase of the cube method: chances move to 0 or 1 while their sum and sum of sizes stay.

    Three documents at a time move along the null space of the two constraints until one of them is decided.
    At most two stay open. With ``land`` a few more wait, and of all ways to decide these together that is
    taken which keeps the sum of sizes best.
    """
    chances = chances.astype(float)
    undecided: list[int] = []
    moving = np.flatnonzero((chances > SURE) & (chances < 1 - SURE)).tolist()
    moving, waiting = (moving[:-LANDING], moving[-LANDING:]) if land else (moving, [])
    for i in moving:
        undecided.append(i)
        if len(undecided) < 3:
            continue
        a, b, c = (float(sizes[j]) for j in undecided)
        way = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        now = [chances[j] for j in undecided]
        ahead = min((1 - x) / w if w > 0 else -x / w for x, w in zip(now, way) if w)
        back = min(x / w if w > 0 else (x - 1) / w for x, w in zip(now, way) if w)
        step = ahead if random.random() * (ahead + back) < back else -back
        for j, x, w in zip(undecided, now, way):
            chances[j] = x + step * w
        undecided = [j for j in undecided if SURE < chances[j] < 1 - SURE]
    if land and (last := undecided + waiting):
        ways = (np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1).astype(float)
        off = (ways - chances[last]) @ sizes[last]
        chances[last] = ways[best := np.abs(off).argmin()]
        _make_up(chances, sizes, off[best])
    return np.where(chances < SURE, 0.0, np.where(chances > 1 - SURE, 1.0, chances))


def _make_up(chances: np.ndarray, sizes: np.ndarray, off: float) -> None:
    """Turn as few documents as make up for ``off`` words too many, which one very long document can leave."""
    taken = chances > 0.5
    for i in np.argsort(-sizes, kind="stable").tolist():
        if 0 < sizes[i] <= abs(off) and taken[i] == (off > 0):
            chances[i] = 1.0 - chances[i]
            off -= np.sign(off) * sizes[i]


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST, group: int = GROUP) -> DataFrame:
    """How much of each document a mix takes whose sources meet their target weights.

    Returns doc_id, size (words), source_size, target (the source's words in the mix), taken (words taken, repeats
    counted) and copies. Sources in order of their names, NULL last, weigh ``weights`` in turn. A source's documents are
    all taken as often as its target fully holds it; the fraction left is each one's chance of one copy
    more, drawn by the cube method so that the totals of words and documents stay. Documents are balanced in groups;
    the two that each group leaves open are balanced again, until a source has one group. One row for
    each source is held on the driver. Draws depend on ids and sizes alone, so reruns agree.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    targets = share_out([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], most)
    rates = [min(target / r["size"], most) if r["size"] else 0.0 for r, target in zip(sources, targets)]
    plan = spark.createDataFrame([(r.source, i, r["size"], target, int(rate + SURE), max(rate - int(rate + SURE), 0.0))
                                  for i, (r, target, rate) in enumerate(zip(sources, targets, rates))],
                                 "name string, number int, source_size long, target double, whole int, chance double")
    rows = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["name"])).drop("source", "name")

    def decide(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "size"], kind="stable").reset_index(drop=True)
        first = part.iloc[0]
        seed = [int(first["number"]), int(first["part"]), len(part)]
        part["chance"] = balance(part["chance"].to_numpy(), part["size"].to_numpy(), np.random.default_rng(seed), int(first["parts"]) == 1)
        return part

    decided, parts = [], None
    while parts is None or parts > 1:
        counts = rows.groupBy("number").count().collect()
        split = F.element_at(F.create_map(*(F.lit(x) for r in counts for x in (r.number, -(-r["count"] // group)))), F.col("number")) if counts else F.lit(1)
        parts = max((-(-r["count"] // group) for r in counts), default=1)
        dealt = rows.withColumn("parts", split.cast("int")).withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.col("parts")).cast("int"))
        moved = stored(dealt.groupBy("number", "part").applyInPandas(decide, dealt.schema).drop("parts", "part"), "balanced")
        still_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(moved.filter(~still_open))
        rows = moved.filter(still_open)
    mixed = decided[0]
    for more in decided[1:]:
        mixed = mixed.unionByName(more)
    copies = F.col("whole") + F.col("chance").cast("int")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with a column ``copies`` behind their own: how often each is taken.

    Rows that repeat a doc_id are taken as often as the most taken of them.
    """
    copies = (mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
              .select(F.col("doc_id").alias("_taken"), F.col("copies").alias("_copies")))
    # One row for each taken document: too many to broadcast in a large corpus, so never broadcast.
    taken = docs.join(copies.hint("merge"), docs["doc_id"].eqNullSafe(copies["_taken"]))
    return taken.select(*(docs[name] for name in docs.columns if name != "copies"), copies["_copies"].alias("copies"))


def run_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents so that their sources weigh 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
