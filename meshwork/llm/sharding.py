"""Training shards by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends on the key and the number of shards alone: no ring
table is kept, and when a shard is appended only about one key in ``n + 1``
moves, always into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.operators.iterate import RoundTables
from meshwork.sources.tables import table_path

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard numbers from 0 to ``shards - 1`` of unsigned 64-bit keys."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        ahead = ((shard[active] + 1) * (2.0**31 / draw)).astype(np.int64)
        active, ahead = active[ahead < shards], ahead[ahead < shards]
        shard[active] = ahead
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of ``key`` (any type; all nulls share one shard)."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def shard(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards), dtype="int32")

    return shard(F.xxhash64(key))


def with_slots(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, as ``slot``.

    Rows are dealt to buckets by key. Each bucket is numbered by itself and
    starts where the buckets before it end, so no task sees a whole shard.
    Equal rows are counted before the shuffle and take consecutive slots.
    """
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = RoundTables(spark, "slots").save(
        "rows",
        rows.groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets))),
    )
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counted.groupBy("shard", "_bucket")
        .agg(F.sum("_n").alias("_rows"))
        .select("shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = (
        Window.partitionBy("shard", "_bucket")
        .orderBy(*rows.columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.col("_start") + F.coalesce(F.col("_before"), F.lit(0))
    return (
        counted.withColumn("_before", F.sum("_n").over(within))
        .join(starts, ["shard", "_bucket"])
        .withColumn("slot", F.explode(F.sequence(first, first + F.col("_n") - 1)))
        .select(*rows.columns, "slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet under ``path``, one folder ``shard=N`` for
    each shard. Every task writes its own rows, so a large shard is spread
    over many files. A column named ``shard`` is replaced."""
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once one is appended.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    return with_slots(rows).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
