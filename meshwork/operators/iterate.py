"""Driver-side helpers for iterative jobs.

An iterative job runs a fixed or data-dependent number of rounds, each a
plain DataFrame plan. Every round's state is cut from its lineage by a
reliable checkpoint into the shared checkpoint folder (or an explicit save),
so plans do not grow with the round count and a lost executor costs one
re-read, not a replay of all earlier rounds. Only scalar counts come back to
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators.skew import split_join
from meshwork.session import broadcast_row_limit, checkpoint_dir, new_work_dir


class RoundLimitReached(RuntimeError):
    """An iteration that must converge did not within its round limit."""


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_helpers: ContextVar[list[RoundTables] | None] = ContextVar("helpers", default=None)


@contextmanager
def helper_tables_removed() -> Iterator[None]:
    """Remove every ``RoundTables`` made inside when left. What was computed from
    them must be saved by then."""
    made: list[RoundTables] = []
    before = _helpers.set(made)
    try:
        yield
    finally:
        _helpers.reset(before)
        for tables in made:
            tables.remove()


class RoundTables:
    """Parquet tables that carry a loop's state from round to round.

    A table read back from Parquet has a size estimate taken from its files.
    A checkpoint keeps the estimate of the plan that made it, which grows with
    every join a loop stacks up until planning stalls. Saving a name again
    removes its earlier table once the new one is complete, so a loop holds
    one table for each name, in the shared folder that all executors see.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.base = new_work_dir(spark, name)
        self.saved = 0
        self.paths: dict[str, str] = {}
        made = _helpers.get()
        if made is not None:
            made.append(self)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{name}-{self.saved}"
        self.saved += 1
        df.write.parquet(path)
        before, self.paths[name] = self.paths.get(name), path
        if before:
            self._remove(before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that nothing reads any more."""
        self._remove(self.paths.pop(name))

    def remove(self) -> None:
        """Remove all tables and their folder."""
        self._remove(self.base)
        self.paths.clear()

    def _remove(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(df: DataFrame, rows: int, row_bytes: int = 24) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count fits the session's
    broadcast threshold; otherwise leave the choice to a shuffle join.

    ``rows`` must be an exact count of ``df`` (iterations know it because they
    count every new state), so the broadcast never grows past the bound.
    """
    if rows <= broadcast_row_limit(df.sparkSession, row_bytes):
        return F.broadcast(df)
    return df


def join_frontier(
    table: DataFrame,
    frontier: DataFrame,
    key: str,
    rows: int,
    table_hot: DataFrame | None,
    row_bytes: int = 24,
) -> DataFrame:
    """Join a loop-invariant ``table`` with this round's ``frontier`` on ``key``.

    A frontier whose exact row count fits the broadcast budget is broadcast,
    so the table is not shuffled at all; a larger one is shuffled with the
    table's hot keys (found once, before the loop) split over several tasks. Without
    hot keys (``None``) a frontier already grouped by ``key`` is not shuffled again.
    """
    if rows <= broadcast_row_limit(frontier.sparkSession, row_bytes):
        return table.join(F.broadcast(frontier), key)
    if table_hot is None:
        return table.join(frontier, key)
    return split_join(table, frontier, key, table_hot)
