"""The strict jobs on clean input return the same rows as their lenient forms."""

import datetime as dt
import os

from meshwork.plans import graphs, landing
from tests.helpers import assert_same_rows, duck_rows, spark_rows


def test_strict_labels_on_graph_without_dangling_ids(spark, scratch_dir):
    lists = spark.createDataFrame(
        [(3, [1, 2]), (1, [3]), (2, [3, 3]), (2, []), (5, [5]), (8, [])],
        "user_id bigint, neighbor_ids array<bigint>",
    )
    lists.write.parquet(os.path.join(scratch_dir, "user_lists.parquet"))
    got = graphs.vertex_labels_strict(spark, scratch_dir)
    assert_same_rows(spark_rows(got), duck_rows(scratch_dir, graphs.VERTEX_LABELS_SQL))
    assert sorted((r.id, r.label) for r in got.collect()) == [(1, 1), (2, 1), (3, 1), (5, 5), (8, 8)]


def test_strict_matrix_read_on_clean_lines(spark, scratch_dir):
    t = dt.datetime(2026, 1, 5, 0, 0, 0)
    # made-up landed lines, one delivered twice and one damaged on purpose
    rows = [
        ("landing/matrix-m/batch-0000/part-0.csv", 1, "1,2,3.5", t, t),
        ("landing/matrix-m/batch-0000/part-0.csv", 2, " 4 , 5 ,-6e2,extra", t, t),
        ("landing/matrix-m/batch-0000/part-0.csv", 2, " 4 , 5 ,-6e2,extra", t, t + dt.timedelta(hours=3)),
        ("landing/matrix-n/batch-0000/part-0.csv", 1, "", t, t),
        ("landing/matrix-n/batch-0000/part-0.csv", 2, "+7,0,.5,\r", t, t),
        ("landing/roads/batch-0000/part-0.csv", 1, "x,y,z", t, t),
    ]
    raw = spark.createDataFrame(
        rows, "path string, line_no bigint, line string, file_time timestamp, arrived_at timestamp"
    )
    raw.write.parquet(os.path.join(scratch_dir, "raw_lines.parquet"))
    got = spark_rows(landing.strict_matrix_read(spark, scratch_dir))
    assert_same_rows(got, duck_rows(scratch_dir, landing.LAND_MATRIX_SQL))
    assert sorted(got) == [
        ("M", "landing/matrix-m/batch-0000/part-0.csv", 1, 1, 2, 3.5),
        ("M", "landing/matrix-m/batch-0000/part-0.csv", 2, 4, 5, -600.0),
        ("N", "landing/matrix-n/batch-0000/part-0.csv", 2, 7, 0, 0.5),
    ]
