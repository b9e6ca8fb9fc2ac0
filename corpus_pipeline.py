"""From raw documents to token ids for training, in five filtering stages.

Each stage takes the documents that the one before it kept and returns them
with the columns of the ``documents`` table; the last returns token ids. Every
stage's result is written as Parquet and read again, so that none is computed
twice. Whatever else a stage saved is removed once its result is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm import bpe, decontamination, secret_scan, simhash, toxicity
from meshwork.llm.batches import broadcast_if_small
from meshwork.operators.iterate import RoundTables, helper_tables_removed
from meshwork.sources.tables import table_path


def _keyed(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, saved with a ``_key`` for each row. Keys sort by id, nulls last,
    and differ between rows that repeat an id or have none."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    return RoundTables(docs.sparkSession, name).save("rows", docs.withColumn("_key", key))


def _by_key(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_key").alias("doc_id"), "text")


def _without(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` without those whose keys stand in the ``doc_id`` of ``keys``."""
    dropped = keys.select(F.col("doc_id.row").alias("_row")).distinct()
    dropped = RoundTables(rows.sparkSession, name).save("dropped", dropped)
    left = rows.withColumn("_row", F.col("_key.row")).join(broadcast_if_small(dropped, 16), "_row", "left_anti")
    return left.drop("_row", "_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    scored = toxicity.scored(docs, toxicity.learned(spark, docs, sf_dir), "_toxicity")
    return scored.where(F.col("_toxicity") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    rows = _keyed(docs, "duplicates")
    groups = simhash.near_duplicates(_by_key(rows))
    return _without(rows, groups.where(F.col("doc_id") != F.col("component_id")), "duplicates")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    rows = _keyed(docs, "leaks")
    return _without(rows, decontamination.leaked_passages(_by_key(rows), benchmark), "leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    rest = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars"))).alias("_rest")
    ledger = f"{RoundTables(spark, 'secrets').base}/ledger"
    found = secret_scan.scan_versions(docs.select("doc_id", "text", rest), ledger)
    masked = found.select("_rest.*", secret_scan.redact(F.col("text"), F.col("spans")).alias("text"))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokens = docs.select("doc_id", "lang", "source", bpe.encode(spark, F.col("text")).alias("ids"))
    return tokens.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", mask_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    tables = RoundTables(spark, "corpus")
    for _, stage in STAGES:
        with helper_tables_removed():
            docs = tables.save("docs", stage(spark, docs, sf_dir))
    return docs
