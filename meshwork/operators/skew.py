"""Equi-joins that stay balanced when a few keys hold a large share of rows.

A key is *hot* when it alone holds at least ``1 / (4 * shuffle partitions)``
of a table's rows, so a hash shuffle would give it more than a quarter of an
average partition. There can be at most ``4 * partitions`` such keys, a bound
that does not grow with the data, so the hot-key list is safe to broadcast.

Rows of a hot key on one side are spread over salt values by a
hash of the row (deterministic, so a retried task sees the same salts); the
other side's rows for that key are copied once per salt value. Every pair of
matching rows still meets exactly once. The number of salt values follows from
the key's own rows, so no task receives more than about a quarter of an average
partition of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Fewest rows of a key worth splitting.
MIN_HOT_ROWS = 10_000
#: Rows that one task groups at a time.
TASK_ROWS = 1_000_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def hot_share(df: DataFrame) -> float:
    """Share of rows above which a single key counts as hot."""
    return 1.0 / (4 * max(_partitions(df), 1))


def hot_keys(
    df: DataFrame, key: str, rows: int | None = None, least: int = MIN_HOT_ROWS
) -> DataFrame:
    """Keys of ``df`` holding at least ``hot_share`` of its rows (at most
    ``4 * shuffle partitions`` of them), with the number of ways ``_ways`` to
    split each so that a part is of about that share. Keys of fewer than
    ``least`` rows are light in any task and never hot, so a tiny table
    does not multiply the rows of a large one. ``rows`` is ``df``'s row count
    when the caller already knows it."""
    total = df.count() if rows is None else rows
    threshold = max(int(total * hot_share(df)), least)
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= F.lit(threshold))
        .select(key, F.greatest(F.lit(2), F.ceil(F.col("_n") / threshold)).cast("int").alias("_ways"))
    )


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over as many partitions as its number of ``rows``
    needs. A grouping by these and any further columns then needs no other shuffle,
    and the memory of its tasks does not grow with the table."""
    return df.repartition(max(-(-rows // TASK_ROWS), 1), *keys)


def deal_many(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` if it has more ``rows`` than one task groups at a time.
    Fewer are left as they are, for Spark to share out."""
    return deal(df, rows, *keys) if rows > TASK_ROWS else df


def _shared_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``(key, _l, _r)``: rows of each key on both sides. Keys are dealt out first:
    counted where they are read, they would all stand in the memory of a few tasks."""
    both = left.select(key, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(key, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    dealt = deal(both.where(F.col(key).isNotNull()), left.count() + right.count(), key)
    return dealt.groupBy(key).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))


def count_pairs(left: DataFrame, right: DataFrame, key: str) -> int:
    """Number of rows that the inner join of ``left`` and ``right`` on ``key`` has."""
    return _shared_counts(left, right, key).agg(F.sum(F.col("_l") * F.col("_r"))).first()[0] or 0


def split_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot: DataFrame,
    right_hot: DataFrame | None = None,
    how: str = "inner",
    rows: int = 0,
) -> DataFrame:
    """Equi-join of ``left`` and ``right`` on ``key`` with hot keys split.

    Keys in ``left_hot`` are split on the left and copied on the right; keys
    only in ``right_hot`` the other way round. Other keys join as usual.
    ``how='left'``, ``'left_semi'`` and ``'left_anti'`` split left keys only,
    since copying left rows would repeat them. With the number of ``rows`` of ``left``
    a large join has as many tasks as these need.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("split_join supports inner, left, left_semi and left_anti joins")
    if how != "inner" and right_hot is not None:
        raise ValueError("only an inner split_join can split keys of the right side")
    marks = left_hot.select(key, "_ways").withColumn("_side", F.lit("L"))
    if right_hot is not None:
        marks = marks.unionByName(
            right_hot.select(key, "_ways")
            .join(left_hot.select(key), key, "left_anti")
            .withColumn("_side", F.lit("R"))
        )
    tasks = max(-(-rows // TASK_ROWS), left.sparkSession.sparkContext.defaultParallelism)
    return _salted_join(left, right, key, marks, how, tasks if rows > TASK_ROWS else None)


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, marks: DataFrame, how: str, tasks: int | None = None
) -> DataFrame:
    """Join in which each key of ``marks`` is split ``_ways`` on its ``_side`` (L or R)
    and copied on the other, in so many ``tasks`` if given."""
    marks = F.broadcast(marks)
    every = F.sequence(F.lit(0), F.col("_ways") - 1)

    def salted(df: DataFrame, own: str, other: str) -> DataFrame:
        spread = F.array(F.pmod(F.xxhash64(*df.columns), F.col("_ways")).cast("int"))
        salt = (
            F.when(F.col("_side") == own, spread)
            .when(F.col("_side") == other, every)
            .otherwise(F.array(F.lit(0)))
        )
        dealt = df.join(marks, key, "left").withColumn("_salt", F.explode(salt)).drop("_side", "_ways")
        return dealt if tasks is None else dealt.repartition(tasks, key, "_salt")

    return (
        salted(left, "L", "R")
        .join(salted(right, "R", "L"), [key, "_salt"], how)
        .drop("_salt")
    )


def join_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``key``, for keys that many rows
    of both sides share.

    There are as many tasks as the joined rows need, and a key that alone makes more
    than a quarter of a task's rows is split, on the side with more rows of it.
    """
    counts = _shared_counts(left, right, key)
    made = F.greatest(F.col("_l") * F.col("_r"), "_l", "_r")
    part = max(TASK_ROWS // 4, 1)
    rows = counts.agg(F.sum(made)).first()[0] or 0
    marks = counts.where(made > part).select(
        key,
        F.ceil(made / part).cast("int").alias("_ways"),
        F.when(F.col("_l") >= F.col("_r"), "L").otherwise("R").alias("_side"),
    )
    tasks = max(-(-rows // TASK_ROWS), left.sparkSession.sparkContext.defaultParallelism)
    return _salted_join(left, right, key, marks, "inner", tasks)
