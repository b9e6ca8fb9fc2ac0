"""The single-step operators the whole jobs are composed of."""

import pytest
from pyspark.sql import functions as F

from meshwork.functions import text as tf
from meshwork.operators import paths as sp
from meshwork.operators.skew import hot_keys, split_join


def test_head_tail_and_numbers(spark):
    df = spark.createDataFrame([([5, 6, 7],), ([9],), ([],)], "a array<bigint>")
    got = [tuple(r.h) for r in df.select(tf.head_tail("a").alias("h")).collect()]
    assert got == [(5, [6, 7], 2), (9, [], 0), (None, [], 0)]
    t = spark.createDataFrame([("12",), ("x",)], "s string")
    assert [r.n for r in t.select(tf.parse_number("s", "bigint", strict=False).alias("n")).collect()] == [12, None]
    assert [r.n for r in t.select(tf.lenient_number("s", "double").alias("n")).collect()] == [12.0, None]


def test_distance_steps(spark):
    roads = spark.createDataFrame([(0, 2, 1), (1, 3, 2), (0, 9, 2), (0, 1, 1)], "src bigint, weight bigint, dst bigint")
    cheapest = {(r.src, r.dst): (r.weight, r.routes) for r in sp.cheapest_roads(roads).collect()}
    assert cheapest == {(0, 1): (1, 2), (1, 2): (3, 1), (0, 2): (9, 1)}
    seeded = sp.seed_distances(sp.destination_vertices(roads), source=1)
    assert dict(seeded.collect()) == {1: 0, 2: 1_000_000}
    # vertex 1 is reached only from 0, which is no destination, so it drops out
    relaxed = sp.min_distance(sp.relax_edges(sp.edge_triplets(roads, seeded)))
    assert dict(relaxed.collect()) == {2: 3}
    assert dict(sp.filter_reached(seeded).collect()) == {1: 0}


def test_split_join_matches_plain_join(spark):
    # one key holds most rows on the left, another most rows on the right
    left = spark.createDataFrame(
        [(0, i) for i in range(500)] + [(k, k) for k in range(1, 50)] + [(7, 1000 + i) for i in range(3)],
        "k bigint, a bigint",
    )
    right = spark.createDataFrame(
        [(0, 1), (0, 2)] + [(7, 100 + i) for i in range(400)] + [(k, -k) for k in range(1, 40)],
        "k bigint, b bigint",
    )
    assert [r.k for r in hot_keys(left, "k", least=1).collect()] == [0]
    got = split_join(left, right, "k", hot_keys(left, "k", least=1), hot_keys(right, "k", least=1))
    plain = left.join(right, "k")
    assert sorted(got.select("k", "a", "b").collect()) == sorted(plain.select("k", "a", "b").collect())
    assert got.count() == 500 * 2 + 4 * 401 + 38
    assert got.where(F.col("k") == 0).count() == 1000


def test_split_semi_and_anti_joins(spark):
    left = spark.createDataFrame([(0, i) for i in range(300)] + [(1, 1), (2, 2), (3, 3)], "k bigint, a bigint")
    right = spark.createDataFrame([(0,), (2,)], "k bigint")
    hot = hot_keys(left, "k", least=1)
    for how in ("left_semi", "left_anti", "left"):
        got = split_join(left, right, "k", hot, how=how).select(*left.columns)
        plain = left.join(right, "k", how).select(*left.columns)
        assert sorted(got.collect()) == sorted(plain.collect())


def test_tiny_tables_have_no_hot_keys(spark):
    assert hot_keys(spark.range(5).withColumnRenamed("id", "k"), "k").count() == 0


def test_split_follows_the_rows_of_a_key(spark):
    rows = spark.range(64000).selectExpr("if(id < 32000, 0, if(id < 36000, 1, id)) as k")
    ways = {r.k: r._ways for r in hot_keys(rows, "k", least=1).collect()}
    assert ways == {0: 16, 1: 2}
