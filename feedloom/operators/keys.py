"""Key/value pivots of repeated keyed children."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import casts as C
from feedloom.functions import xml as X


def pivot_max(rows: DataFrame, group: Sequence[str], key: str, value: str, columns: Mapping[str, str],
              cast: str | None = None) -> DataFrame:
    """One row per group: for each listed key, the greatest value among rows with that key.

    ``columns`` maps key values to output names. Keys not listed are ignored, but a group holding
    only such keys still gives a row (with NULL cells), and NULL group keys form a group. ``cast``
    converts values before taking the maximum (numeric rather than lexical order). Written as
    conditional aggregates so the plan is a single partial + final aggregate around one exchange.
    """
    def val(c):
        return F.col(c).cast(cast) if cast else F.col(c)
    return rows.groupBy(*group).agg(*[
        F.max(F.when(F.col(key) == F.lit(k), val(value))).alias(name) for k, name in columns.items()])


def merge_keyed_pairs(rows: DataFrame, pairs: str, columns: Mapping[str, str], tail: Sequence = (),
                      cast: C.Cast | None = None) -> DataFrame:
    """Pivot a column of (t, v) pairs of text and merge rows that are equal in every other column.

    ``columns`` maps pair keys to output names. Each row first takes, per key, the greatest value
    among its own pairs (inside the row, no shuffle), cast before it is compared; rows equal in all other columns then merge
    with a partial + final aggregate that keeps the greatest value per key, so repeated deliveries
    of the same element collapse on the map side. ``tail`` adds trailing columns after merging.
    """
    casts = {name: C.cast_of(name, cast) for name in columns.values()}

    def named(key: str, name: str) -> Column:
        of_key = F.filter(F.col(pairs), lambda p: p["t"] == F.lit(key))
        return F.transform(of_key, lambda p: F.struct(F.lit(name).alias("column_name"), p["v"].alias("value")))

    if C.is_tolerant():
        rows = C.set_aside(rows, C.misfits([(named(key, name), casts[name]) for key, name in columns.items()]))
    keys = [c for c in rows.columns if c != pairs]
    per_row = rows.select(*keys, *[X.greatest_of_type(F.col(pairs), key, lambda v, cast=casts[name]: C.convert(v, cast)).alias(name)
                                   for key, name in columns.items()])
    merged = per_row.groupBy(*keys).agg(*[F.max(name).alias(name) for name in columns.values()])
    return merged.select(*keys, *columns.values(), *tail)
