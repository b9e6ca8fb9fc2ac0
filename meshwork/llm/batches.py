"""Documents in small Arrow slices, so that a task holds the Python objects of a
few hundred texts at a time, and broadcasts behind a check of their size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 256
#: Most bytes that a join here sends to every executor.
BROADCAST_BYTES = 48 << 20


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, a null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def broadcast_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table`` marked for broadcast if its counted rows of ``row_bytes`` fit
    ``BROADCAST_BYTES``; beyond that a join shuffles it. ``table`` should be a
    saved one, as it is counted here."""
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table
