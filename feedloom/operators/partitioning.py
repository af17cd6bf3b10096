"""Partition counts and batch sizes for per-document work."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Session setting: partitions that documents are dealt to before they are parsed.
PARTITIONS = "feedloom.parse.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` to as many partitions as the session asks for in ``feedloom.parse.partitions``.

    Without the setting the input stays as the scan splits it, which suits large tables. A small table
    in one file is one partition, and gains from as many as there are cores.
    """
    partitions = df.sparkSession.conf.get(PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


#: Text that a task works on at a time. What Python makes of it takes many times its size.
PIECE_BYTES = 1 << 20


def pieces(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows whose texts in ``column`` have ``PIECE_BYTES`` together, or of one row with a longer text.

    Spark fills a batch up to a number of rows or bytes that suits flat columns, so memory would grow with the table until then.
    """
    for batch in batches:
        first = held = 0
        for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if held and held + (size or 0) > PIECE_BYTES:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size or 0
        yield batch.slice(first)
