"""Pick the current row per key without windows: a max over an ordering struct.

``groupBy(key).agg(max(struct(order..., payload...)))`` aggregates partially on the map side, so a
key that holds a large share of all rows (a company re-delivered thousands of times) is reduced to
one row per task before the shuffle instead of being collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str],
                   count_as: str | None = None) -> DataFrame:
    """Per key, the payload of the row that is greatest in ``order`` (NULL sorts lowest).

    Rows equal in ``order`` are ranked by the payload itself, so the result is deterministic.
    ``count_as`` adds the number of rows per key under that name.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = rows.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_best")[c].alias(c) for c in list(order) + list(payload)]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)
