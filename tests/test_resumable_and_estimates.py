"""Restarted runs give the uninterrupted result; estimates stay within bounds."""

import glob
import os

import duckdb
import pytest

from meshwork.operators import graph as g
from meshwork.plans import graphs, roads
from meshwork.sources.tables import read_table
from tests.helpers import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("stop", [0, 2, 4])
def test_resumable_labels_restart(spark, sf_small, scratch_dir, stop):
    state = os.path.join(scratch_dir, "rounds")
    assert graphs.resumable_vertex_labels(spark, sf_small, state_dir=state, stop_after=stop) is None
    # a second stop at the same round changes nothing
    graphs.resumable_vertex_labels(spark, sf_small, state_dir=state, stop_after=stop)
    resumed = graphs.resumable_vertex_labels(spark, sf_small, state_dir=state)
    assert_same_rows(spark_rows(resumed), duck_rows(sf_small, graphs.VERTEX_LABELS_SQL))


def test_strict_labels_reject_dangling_ids(spark, sf_small):
    with pytest.raises(ValueError, match="without a line of their own"):
        graphs.vertex_labels_strict(spark, sf_small)


def _con(data_dir):
    con = duckdb.connect()
    for t in ["user_lists", "m_cells", "n_cells"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_approx_distinct_users(spark, sf_small):
    exact = _con(sf_small).execute(
        "SELECT COUNT(DISTINCT id) FROM (SELECT user_id AS id FROM user_lists "
        "UNION ALL SELECT UNNEST(neighbor_ids) FROM user_lists)"
    ).fetchall()[0][0]
    est = graphs.approx_distinct_users(spark, sf_small).first().est_users
    assert abs(est - exact) <= 0.02 * exact


def test_approx_degree_quantiles(spark, sf_small):
    lists = read_table(spark, sf_small, "user_lists")
    degrees = sorted(r.degree for r in g.out_degrees(lists).collect())
    n = len(degrees)
    for row in graphs.approx_degree_quantiles(spark, sf_small).collect():
        ranks = [k + 1 for k, d in enumerate(degrees) if d == row.degree]
        assert ranks and min(abs(r - row.q * n) for r in ranks) <= 0.01 * n


def test_heavy_hitters(spark, sf_small):
    rows = _con(sf_small).execute(
        "SELECT id, COUNT(*) FROM (SELECT UNNEST(neighbor_ids) AS id FROM user_lists) GROUP BY id"
    ).fetchall()
    total = sum(c for _, c in rows)
    got = {r.id: r.est_count for r in graphs.approx_in_degree_heavy_hitters(spark, sf_small).collect()}
    for x, c in rows:
        if c >= 0.001 * total:
            assert x in got and abs(got[x] - c) <= 0.0001 * total
        if c < 0.0009 * total:
            assert x not in got


def test_approx_distance_quantiles(spark, sf_small):
    dist = sorted(r.dist for r in roads.shortest_paths_from_source(spark, sf_small).collect() if r.id != 0)
    n = len(dist)
    for row in roads.approx_distance_quantiles(spark, sf_small).collect():
        ranks = [k + 1 for k, d in enumerate(dist) if d == row.dist]
        assert ranks and min(abs(r - row.q * n) for r in ranks) <= 0.01 * n
