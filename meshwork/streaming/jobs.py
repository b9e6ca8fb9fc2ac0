"""Streaming jobs over a landing folder of raw-line Parquet files.

Each job runs the exactly-once ingest of ``meshwork.streaming.ingest`` with
its handlers and returns the table as it stands after the last micro-batch.
Rerunning a job with the same ``out_root`` resumes from its checkpoint.

Kept-up-to-date results are maintained incrementally per micro-batch:

* the product ``M x N`` adds, for the batch's new cells ``dM`` and ``dN``,
  the pairs ``dM x N`` and ``M_old x dN`` (every pair exactly once) to the
  previous version;
* connected groups merge the previous grouping, expressed as one link from
  each vertex to its label, with the batch's new links, so each batch works
  on a graph the size of the vertex set, not of all links ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import matrix as mx
from meshwork.operators.components import component_labels, fewer_links
from meshwork.operators.labels import count_by_label
from meshwork.streaming.ingest import (
    ADJACENCY_SCHEMA,
    CELL_SCHEMA,
    RECORD_SCHEMA,
    ROAD_SCHEMA,
    adjacency_handler,
    hourly_count_handler,
    hourly_counts,
    matrix_handler,
    read_batches,
    record_handler,
    road_handler,
    run_ingest,
    table_rows,
    write_batch,
)

PRODUCT_SCHEMA = "i bigint, j bigint, v double"
LABEL_SCHEMA = "id bigint, label bigint"
SIZE_SCHEMA = "label bigint, size bigint"


def _latest(spark: SparkSession, root: str, table: str, schema: str, before: int | None = None
            ) -> DataFrame | None:
    """The newest batch folder of a versioned table."""
    df = read_batches(spark, root, table, schema, before=before)
    if df is None:
        return None
    newest = df.agg(F.max("batch")).first()[0]
    if newest is None:
        return None
    return df.where(F.col("batch") == F.lit(newest)).drop("batch")


def product_handler(lines: DataFrame, batch_id: int, root: str) -> None:
    """Publish the product version of this batch (runs after ``matrix_handler``)."""
    spark = lines.sparkSession
    cells = read_batches(spark, root, "cells", CELL_SCHEMA)
    new = cells.where(F.col("batch") == F.lit(batch_id))
    old = cells.where(F.col("batch") < F.lit(batch_id))
    d_m = new.where(F.col("matrix") == "M").select("i", "j", "v")
    d_n = new.where(F.col("matrix") == "N").select("i", "j", "v")
    old_m = old.where(F.col("matrix") == "M").select("i", "j", "v")
    all_n = cells.where((F.col("matrix") == "N") & (F.col("batch") <= F.lit(batch_id))).select(
        "i", "j", "v"
    )
    pairs = mx.partial_products(mx.join_entries(d_m, all_n)).unionByName(
        mx.partial_products(mx.join_entries(old_m, d_n))
    )
    contribution = mx.sum_cells(pairs.select("i", "j", "v"))
    previous = _latest(spark, root, "product", PRODUCT_SCHEMA, before=batch_id)
    merged = contribution if previous is None else mx.sum_cells(previous.unionByName(contribution))
    write_batch(merged.select("i", "j", "v"), root, "product", batch_id)


def component_handler(lines: DataFrame, batch_id: int, root: str) -> None:
    """Update the grouping with this batch's adjacency rows (runs after
    ``adjacency_handler``) and publish group sizes."""
    spark = lines.sparkSession
    adjacency = read_batches(spark, root, "adjacency", ADJACENCY_SCHEMA)
    rows = adjacency.where(F.col("batch") == F.lit(batch_id))
    links = rows.select(F.col("user_id").alias("src"), F.explode("neighbor_ids").alias("dst"))
    seen = rows.select(F.col("user_id").alias("id")).unionByName(
        links.select(F.col("dst").alias("id"))
    )
    previous = _latest(spark, root, "labels", LABEL_SCHEMA, before=batch_id)
    if previous is not None:
        links = links.unionByName(
            previous.where(F.col("id") != F.col("label")).select(
                F.col("id").alias("src"), F.col("label").alias("dst")
            )
        )
        seen = seen.unionByName(previous.select("id"))
    labels = component_labels(fewer_links(links), seen.distinct())
    write_batch(labels, root, "labels", batch_id)
    current = spark.read.schema(LABEL_SCHEMA).parquet(f"{root.rstrip('/')}/labels/batch={batch_id}")
    write_batch(count_by_label(current), root, "sizes", batch_id)


def _run(spark, landing_dir, out_root, handlers, max_files_per_trigger):
    run_ingest(spark, landing_dir, out_root, handlers, max_files_per_trigger=max_files_per_trigger)


def stream_matrix_cells(spark: SparkSession, landing_dir: str, out_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed matrix cells loaded so far (invalid lines quarantined)."""
    _run(spark, landing_dir, out_root, [matrix_handler], max_files_per_trigger)
    return table_rows(spark, out_root, "cells", CELL_SCHEMA)


def stream_adjacency(spark: SparkSession, landing_dir: str, out_root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed adjacency rows loaded so far."""
    _run(spark, landing_dir, out_root, [adjacency_handler], max_files_per_trigger)
    return table_rows(spark, out_root, "adjacency", ADJACENCY_SCHEMA)


def stream_roads(spark: SparkSession, landing_dir: str, out_root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed weighted edges loaded so far."""
    _run(spark, landing_dir, out_root, [road_handler], max_files_per_trigger)
    return table_rows(spark, out_root, "roads", ROAD_SCHEMA)


def stream_records(spark: SparkSession, landing_dir: str, out_root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed employee and department records loaded so far."""
    _run(spark, landing_dir, out_root, [record_handler], max_files_per_trigger)
    return table_rows(spark, out_root, "records", RECORD_SCHEMA)


def stream_product(spark: SparkSession, landing_dir: str, out_root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The product of the landed M and N cells, as of the last batch."""
    _run(spark, landing_dir, out_root, [matrix_handler, product_handler], max_files_per_trigger)
    latest = _latest(spark, out_root, "product", PRODUCT_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], PRODUCT_SCHEMA)


def stream_component_sizes(spark: SparkSession, landing_dir: str, out_root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Sizes of connected groups of the landed adjacency lines, as of the last batch."""
    _run(spark, landing_dir, out_root, [adjacency_handler, component_handler],
         max_files_per_trigger)
    latest = _latest(spark, out_root, "sizes", SIZE_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], SIZE_SCHEMA)


def stream_hourly_counts(spark: SparkSession, landing_dir: str, out_root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct landed lines per dataset and file hour, late lines included."""
    _run(spark, landing_dir, out_root, [hourly_count_handler], max_files_per_trigger)
    return hourly_counts(spark, out_root)
