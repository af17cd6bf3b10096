"""Clusters of vectors around centroids, in whole numbers, with distances looked up by subvector."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import stored

#: Components of a subvector.
WIDTH = 2
#: A component is counted in steps of one part in this many, and held within this bound so that distances fit 64 bits.
STEPS, BOUND = 64, 1 << 27


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """(vec_id, v) of the vectors with exactly ``size`` components, none NULL or non-finite, in whole steps."""
    x = F.col("embedding")
    sound = (F.size(x) == size) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    steps = F.transform(x, lambda c: F.floor(F.greatest(F.lit(-float(BOUND)), F.least(F.lit(float(BOUND)), c.cast("double") * STEPS))))
    return vectors.filter(sound).select("vec_id", steps.cast("array<bigint>").alias("v"))


def encode(vectors: DataFrame) -> DataFrame:
    """The vectors in chunks: ids as text, and for every block of ``WIDTH`` components its distinct subvectors and a code for each vector.

    Each chunk has dictionaries of its own, so tasks need no common one and a chunk is as large as an Arrow batch at most.
    Nothing is lost: a vector is the row of its codes' subvectors.
    """
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            v = np.stack(batch["v"].to_numpy()).astype("<i8")
            dictionaries, codes = [], []
            for start in range(0, v.shape[1], WIDTH):
                distinct, code = np.unique(v[:, start:start + WIDTH], axis=0, return_inverse=True)
                dictionaries.append(distinct.tobytes())
                codes.append(code.reshape(-1).astype("<u4").tobytes())
            yield pd.DataFrame({"ids": [batch["vec_id"].tolist()], "dictionaries": [dictionaries], "codes": [codes]})

    texts = vectors.select(F.col("vec_id").cast("string").alias("vec_id"), "v")
    return texts.mapInPandas(chunks, "ids array<string>, dictionaries array<binary>, codes array<binary>")


class Chunk:
    """One row of :func:`encode`, decoded."""

    def __init__(self, dictionaries: list[bytes], codes: list[bytes], size: int):
        self.widths = [min(WIDTH, size - start) for start in range(0, size, WIDTH)]
        self.subvectors = [np.frombuffer(d, "<i8").reshape(-1, w) for d, w in zip(dictionaries, self.widths)]
        self.codes = [np.frombuffer(c, "<u4") for c in codes]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector (the first of equally near ones), and its squared distance."""
        total, start = np.zeros((len(self.codes[0]), len(centroids)), dtype=np.int64), 0
        for subvectors, codes, width in zip(self.subvectors, self.codes, self.widths):
            partial = ((subvectors[:, None, :] - centroids[None, :, start:start + width]) ** 2).sum(axis=2)
            total += partial[codes]
            start += width
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """The sum of the vectors of each cluster: subvectors times how often the cluster has them."""
        parts = []
        for subvectors, codes in zip(self.subvectors, self.codes):
            times = np.zeros((clusters, len(subvectors)), dtype=np.int64)
            np.add.at(times, (cluster, codes), 1)
            parts.append(times @ subvectors)
        return np.concatenate(parts, axis=1)


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for row in batch.itertuples():
                chunk = Chunk(row.dictionaries, row.codes, centroids.shape[1])
                cluster, _ = chunk.nearest(centroids)
                sums += chunk.sums(cluster, len(centroids))
                counts += np.bincount(cluster, minlength=len(centroids))
        numbers = np.arange(centroids.size)
        yield pd.DataFrame({"place": numbers, "total": sums.ravel(), "n": counts[numbers // centroids.shape[1]]})

    whole = "decimal(38,0)"
    totals = (chunks.select("dictionaries", "codes").mapInPandas(add_up, "place int, total long, n long")
              .groupBy("place").agg(F.sum(F.col("total").cast(whole)).alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in totals.collect():
        if row.n:
            moved.flat[row.place] = int(row.total) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64) -> DataFrame:
    """Clusters of the column ``embedding``: vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Components become whole steps of 1/64. The first centroids are the vectors whose ids have the smallest salted
    SHA-256; each round assigns all vectors to the nearest centroid, the first of equally near ones, and moves every
    centroid that has vectors to the floor of their mean. Only centroids and their sums reach the driver.

    Vectors of another size, or with NULL or non-finite components, are left out. Repeated rows are vectors of their
    own. With fewer vectors than clusters each is a centroid; an empty table gives no rows. A NULL id counts as an empty text when
    the first centroids are drawn. Components beyond 2^21 count as 2^21, and sums that don't fit 64 bits are NULL.
    """
    spark = vectors.sparkSession
    kept = stored(whole_vectors(vectors, size), "whole-vectors")
    draw = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.select(draw.alias("draw"), "v").orderBy("draw", "v").limit(clusters).collect()
    centroids = np.array([row.v for row in first], dtype=np.int64).reshape(-1, size)
    chunks = stored(encode(kept), "vector-chunks")
    for _ in range(rounds if first else 0):
        centroids = _moved(chunks, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                cluster, distance = Chunk(row.dictionaries, row.codes, size).nearest(centroids)
                yield pd.DataFrame({"vec_id": row.ids, "cluster": cluster, "distance": distance})

    found = chunks.mapInPandas(assign, "vec_id string, cluster int, distance long")
    assigned = stored(found.withColumn("vec_id", F.col("vec_id").cast(kept.schema["vec_id"].dataType)), "assigned-vectors")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    about = [(i, fits(sums[i]), fits(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
             for i in sorted(sums)]
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
