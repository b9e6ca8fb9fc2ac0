import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from meshwork.plans import landing
from meshwork.sources.tables import read_table
from meshwork.streaming import jobs
from meshwork.streaming.ingest import CELL_SCHEMA, ingest_batch, matrix_handler, table_rows
from tests.helpers import assert_same_rows, spark_rows


def _stage(spark, data_dir, folder, parts=4):
    """Landing folder of ``parts`` appends in arrival order."""
    raw = read_table(spark, data_dir, "raw_lines").withColumn(
        "_k", F.ntile(parts).over(Window.orderBy("arrived_at"))
    )
    for k in range(1, parts + 1):
        raw.where(F.col("_k") == k).drop("_k").write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def test_matrix_ingest_equals_batch_load_across_restarts(spark, tiny, scratch_dir):
    landing_dir = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    raw = read_table(spark, tiny, "raw_lines")
    cut = raw.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    early = raw.where(F.unix_micros("arrived_at") <= cut)
    late = raw.where(F.unix_micros("arrived_at") > cut)
    early.write.parquet(landing_dir)
    first = jobs.stream_matrix_cells(spark, landing_dir, out, max_files_per_trigger=2).count()
    late.write.mode("append").parquet(landing_dir)
    # a late redelivery of lines already loaded must not add rows
    early.limit(50).write.mode("append").parquet(landing_dir)
    final = jobs.stream_matrix_cells(spark, landing_dir, out, max_files_per_trigger=2)
    expected = landing.land_matrix_lines(spark, tiny)
    assert first <= final.count()
    assert_same_rows(spark_rows(final), spark_rows(expected))


def test_replayed_batch_is_idempotent(spark, tiny, scratch_dir):
    raw = read_table(spark, tiny, "raw_lines")
    ingest_batch(raw, 0, scratch_dir, [matrix_handler])
    once = spark_rows(table_rows(spark, scratch_dir, "cells", CELL_SCHEMA))
    ingest_batch(raw, 0, scratch_dir, [matrix_handler])
    again = spark_rows(table_rows(spark, scratch_dir, "cells", CELL_SCHEMA))
    assert_same_rows(again, once)


def _landing(spark, tiny, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    _stage(spark, tiny, folder)
    return folder


def test_streaming_hourly_counts(spark, tiny, scratch_dir):
    folder = _landing(spark, tiny, scratch_dir)
    got = jobs.stream_hourly_counts(spark, folder, os.path.join(scratch_dir, "out"), max_files_per_trigger=1)
    firsts = landing.first_deliveries(read_table(spark, tiny, "raw_lines"))
    expected = firsts.groupBy(
        landing.dataset_of(F.col("path")).alias("dataset"), F.date_trunc("hour", "file_time").alias("hour")
    ).count()
    assert_same_rows(spark_rows(got), spark_rows(expected))


@pytest.mark.parametrize(
    "runner,batch_job",
    [
        (jobs.stream_adjacency, landing.land_adjacency_lines),
        (jobs.stream_roads, landing.land_road_lines),
        (jobs.stream_records, landing.land_record_lines),
    ],
    ids=["adjacency", "roads", "records"],
)
def test_typed_ingest_equals_batch_load(spark, tiny, scratch_dir, runner, batch_job):
    folder = _landing(spark, tiny, scratch_dir)
    got = runner(spark, folder, os.path.join(scratch_dir, "out"), max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), spark_rows(batch_job(spark, tiny)))


def test_streaming_results_match_reference_sql(spark, tiny, scratch_dir):
    from tests.helpers import duck_rows

    folder = _landing(spark, tiny, scratch_dir)
    product = jobs.stream_product(spark, folder, os.path.join(scratch_dir, "p"), max_files_per_trigger=1)
    assert_same_rows(spark_rows(product), duck_rows(tiny, landing.LANDED_PRODUCT_SQL))
    sizes = jobs.stream_component_sizes(spark, folder, os.path.join(scratch_dir, "c"), max_files_per_trigger=1)
    assert_same_rows(spark_rows(sizes), duck_rows(tiny, landing.LANDED_COMPONENT_SIZES_SQL))
