"""Exactly-once loading of landed lines as a Structured Streaming job.

The landing folder is read as a file stream. Each micro-batch:

1. keeps one row per ``(path, line_no)`` (first delivery wins);
2. drops keys already recorded by earlier batches in the ``lines`` table (an
   anti join against its key columns, pruned to batches before this one), so
   redeliveries, however late, are ignored;
3. writes the new lines to ``lines/batch=<id>`` and lets every handler write
   its rows to ``<table>/batch=<id>``.

Every write overwrites its own batch folder, so a micro-batch that Spark
replays after a failure rewrites the same folders with the same rows: the
streaming checkpoint plus batch-keyed folders give exactly-once tables.
No watermark is used, so no line is ever dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.plans import landing as ld
from meshwork.schemas import RAW_LINES
from meshwork.sources.files import exists

Handler = Callable[[DataFrame, int, str], None]

LINE_SCHEMA = "path string, line_no bigint, line string, file_time timestamp, arrived_at timestamp"


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id}"


def read_batches(
    spark: SparkSession, root: str, table: str, schema: str, before: int | None = None
) -> DataFrame | None:
    """All batch folders of ``table`` (optionally only those before ``before``)."""
    path = f"{root.rstrip('/')}/{table}"
    if not exists(spark, path):
        return None
    df = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < F.lit(before))
    return df


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def new_lines(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Lines of this micro-batch whose key no earlier batch recorded."""
    spark = batch.sparkSession
    first = batch.groupBy("path", "line_no").agg(
        F.min_by("line", F.struct("arrived_at", "line")).alias("line"),
        F.min_by("file_time", F.struct("arrived_at", "line")).alias("file_time"),
        F.min("arrived_at").alias("arrived_at"),
    )
    seen = read_batches(spark, root, "lines", "path string, line_no bigint", before=batch_id)
    if seen is not None:
        first = first.join(seen.select("path", "line_no"), ["path", "line_no"], "left_anti")
    return first


def ingest_batch(batch: DataFrame, batch_id: int, root: str, handlers: Sequence[Handler]) -> None:
    """Process one micro-batch (idempotent for a given ``batch_id``)."""
    fresh = new_lines(batch, root, batch_id)
    write_batch(fresh, root, "lines", batch_id)
    saved = batch.sparkSession.read.schema(LINE_SCHEMA).parquet(batch_path(root, "lines", batch_id))
    for handle in handlers:
        handle(saved, batch_id, root)


def landing_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing folder's Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    handlers: Sequence[Handler],
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the stream over everything landed so far and stop (``availableNow``).

    Rerunning with the same ``checkpoint`` resumes after the last committed
    micro-batch; run it on a schedule, or swap the trigger for a processing
    time to keep it running.
    """
    stream = landing_stream(spark, landing_dir, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: ingest_batch(df, batch_id, out_root, handlers)
        )
        .option("checkpointLocation", checkpoint or f"{out_root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- handlers ----------------------------------------------------------------


def _typed_handler(datasets: list[str], to_rows, table: str) -> Handler:
    def handle(lines: DataFrame, batch_id: int, root: str) -> None:
        picked = lines.where(ld.dataset_of(F.col("path")).isin(datasets)).withColumn(
            "dataset", ld.dataset_of(F.col("path"))
        )
        c = ld.classified(picked.select("path", "line_no", "line", "dataset"))
        c = c.persist()
        write_batch(ld.quarantine_rows(c), root, f"{table}_quarantine", batch_id)
        write_batch(to_rows(c), root, table, batch_id)
        c.unpersist()

    return handle


matrix_handler = _typed_handler(list(ld.MATRIX_DATASETS), ld.matrix_rows, "cells")
adjacency_handler = _typed_handler(["graph"], ld.adjacency_rows, "adjacency")
road_handler = _typed_handler(["roads"], ld.road_rows, "roads")
record_handler = _typed_handler(ld.RECORD_DATASETS, ld.record_rows, "records")

CELL_SCHEMA = "matrix string, path string, line_no bigint, i bigint, j bigint, v double"
ADJACENCY_SCHEMA = (
    "path string, line_no bigint, user_id bigint, neighbor_ids array<bigint>, truncated boolean"
)
ROAD_SCHEMA = "path string, line_no bigint, src bigint, weight bigint, dst bigint"
RECORD_SCHEMA = (
    "dataset string, path string, line_no bigint, name string, dno int, address string"
)


def hourly_count_handler(lines: DataFrame, batch_id: int, root: str) -> None:
    """Counts of this batch's new lines per dataset and file hour in UTC,
    whatever the session's time zone."""
    written = F.unix_timestamp("file_time")
    counts = lines.groupBy(
        ld.dataset_of(F.col("path")).alias("dataset"),
        F.timestamp_seconds(written - F.pmod(written, F.lit(3600))).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    write_batch(counts, root, "hourly_counts", batch_id)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: the per-batch counts summed."""
    parts = read_batches(spark, root, "hourly_counts", "dataset string, hour timestamp, lines bigint")
    if parts is None:
        return spark.createDataFrame([], "dataset string, hour timestamp, lines bigint")
    return parts.groupBy("dataset", "hour").agg(F.sum("lines").alias("lines"))


def table_rows(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Everything a handler has written to ``table`` so far (without ``batch``)."""
    df = read_batches(spark, root, table, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop("batch")
