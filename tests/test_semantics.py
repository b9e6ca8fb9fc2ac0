"""Small hand-built inputs that separate the behaviours of the operators."""

import os

import pytest

from meshwork.operators import graph as g
from meshwork.operators import paths as sp
from meshwork.operators.components import component_labels
from meshwork.operators.iterate import RoundLimitReached

LISTS = "user_id bigint, neighbor_ids array<bigint>"
ROADS = "src bigint, weight bigint, dst bigint"
CELLS = "i bigint, j bigint, v double"


def _lists(spark, adj):
    return spark.createDataFrame([(k, v) for k, v in adj.items()], LISTS)


def _path(n):
    adj = {}
    for v in range(n):
        adj[v] = [u for u in (v - 1, v + 1) if 0 <= u < n]
    return adj


def test_split_lines_are_merged(spark):
    lists = spark.createDataFrame([(1, [3, 2]), (1, [2, 1]), (1, [3, 2]), (2, [])], LISTS)
    merged = {r.user_id: (list(r.neighbor_ids), r.lines) for r in g.merge_adjacency(lists).collect()}
    assert merged == {1: ([1, 2, 3], 3), 2: ([], 1)}


def test_components_on_long_chain_match_union_find(spark):
    # a chain, a star and an isolated vertex, with ids shuffled
    import random

    rng = random.Random(7)
    ids = list(range(300))
    rng.shuffle(ids)
    edges = [(ids[k], ids[k + 1]) for k in range(199)]
    edges += [(ids[250], ids[k]) for k in range(200, 250)]
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in ids:
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(m) for m in groups.values() for v in m}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    vertices = spark.createDataFrame([(v,) for v in ids], "id bigint")
    assert dict(component_labels(df, vertices).collect()) == expected


def test_components_round_limit(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(64)], "src bigint, dst bigint")
    with pytest.raises(RoundLimitReached):
        component_labels(edges, max_rounds=1).collect()


def _bounded(spark, rows):
    return dict(sp.filter_reached(sp.bounded_shortest_paths(spark.createDataFrame(rows, ROADS))).collect())


def _exact(spark, rows, **kw):
    roads = spark.createDataFrame(rows, ROADS)
    sources = spark.createDataFrame([(0,)], "source bigint")
    return {r.id: r.dist for r in sp.shortest_paths(roads, sources, **kw).collect()}


RING = [(k, 1, (k + 1) % 7) for k in range(7)]


@pytest.mark.parametrize(
    "rows,bounded,exact",
    [
        ([(0, 2, 1), (1, 3, 2)], {}, {0: 0, 1: 2, 2: 5}),
        (RING, {k: k for k in range(5)}, {k: k for k in range(7)}),
        (RING + [(0, 9, 5)], {**{k: k for k in range(5)}, 5: 9, 6: 10}, {k: k for k in range(7)}),
        ([(9, 1, 0), (0, 1, 1), (1, 1, 2), (2, 1, 1)], {1: 1, 2: 2}, {0: 0, 1: 1, 2: 2}),
        ([(0, 1000000, 1), (1, 1, 0)], {0: 0}, {0: 0, 1: 1000000}),
        ([(0, 1, 0), (5, 2, 6), (6, 2, 5), (6, -1, 7)], {0: 0, 7: 999999}, {0: 0}),
    ],
)
def test_distance_cases(spark, rows, bounded, exact):
    assert _bounded(spark, rows) == bounded
    assert _exact(spark, rows) == exact


def test_recorded_small_graph(spark):
    rows = [(0, 2, 1), (0, 5, 2), (0, 6, 3), (1, 3, 0), (1, 1, 2), (2, 2, 3), (3, 3, 2), (4, 1, 3)]
    assert _bounded(spark, rows) == {0: 0, 1: 2, 2: 3, 3: 5}


def test_negative_cycle_fails(spark):
    with pytest.raises(RoundLimitReached):
        _exact(spark, [(0, 1, 1), (1, -3, 2), (2, 1, 0)])


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_loops_without_broadcast_match_sql(spark, sf_small):
    """With broadcasting disabled every frontier join shuffles and splits the
    hot senders; the results must not change."""
    from meshwork.plans import graphs, roads
    from tests.helpers import assert_same_rows, duck_rows, spark_rows

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, sql in [
            (graphs.vertex_labels_job, graphs.VERTEX_LABELS_SQL),
            (graphs.neighbor_labels_job, graphs.NEIGHBOR_LABELS_SQL),
            (graphs.hop_distances_from_user, graphs.HOP_DISTANCES_SQL),
            (roads.multi_source_shortest_paths, roads.MULTI_SOURCE_SQL),
            (roads.bounded_distances_by_round, roads.BOUNDED_BY_ROUND_SQL),
        ]:
            assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(sf_small, sql))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
