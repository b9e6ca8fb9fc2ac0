"""Triangles and suggestions against brute force, also with users whom most list."""

import itertools
import os
import random

import pytest

from meshwork.operators import circles as operators
from meshwork.operators import skew
from meshwork.plans import circles
from tests.helpers import assert_same_rows, duck_rows, spark_rows

JOBS = [(circles.triangles_by_user, circles.TRIANGLES_SQL), (circles.friend_suggestions_job, circles.SUGGESTIONS_SQL)]


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """300 users, of whom nearly all list user 0; split rows, repeats, unknown ids."""
    rng = random.Random(8)
    rows = [(k, [0] * (k % 9 > 0) + [rng.randrange(320) for _ in range(rng.randrange(9))]) for k in range(300)]
    rows += [(k, rng.choices(range(20), k=6)) for k in range(20)] + [(5, []), (5, [5, 5]), (700, []), (701, [999])]
    folder = str(tmp_path_factory.mktemp("crowd"))
    spark.createDataFrame(rows, "user_id long, neighbor_ids array<long>").write.parquet(f"{folder}/user_lists.parquet")
    users = {u for u, _ in rows}
    return folder, {u: {w for v, ids in rows if v == u for w in ids if w in users and w != u} for u in users}


@pytest.fixture(params=[False, True], ids=["broadcast", "split"])
def joins(request, spark, monkeypatch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if request.param:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(skew.hot_keys, "__defaults__", (None, 20))
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_triangles(spark, crowd, joins):
    folder, listed = crowd
    linked = {u: {w for w in listed if w in listed[u] or u in listed[w]} for u in listed}
    wanted = []
    for u, circle in linked.items():
        closed = sum(b in linked[a] for a, b in itertools.combinations(circle, 2))
        pairs = len(circle) * (len(circle) - 1) / 2
        wanted.append((u, len(circle), closed, closed / pairs if pairs else None))
    assert max(w[1] for w in wanted) > 250 and sum(w[2] for w in wanted) % 3 == 0
    assert_same_rows(spark_rows(circles.triangles_by_user(spark, folder)), wanted)


def test_suggestions(spark, crowd, joins):
    folder, listed = crowd
    wanted = []
    for u, own in listed.items():
        shared = {w: sum(w in listed[x] for x in own) for w in listed if w != u and w not in own}
        best = sorted((-n, w) for w, n in shared.items() if n)[: circles.SUGGESTIONS]
        wanted += [(u, rank, w, -n) for rank, (n, w) in enumerate(best, 1)]
    assert_same_rows(spark_rows(circles.friend_suggestions_job(spark, folder)), wanted)


def test_suggestions_past_one_user_listed_by_all(spark):
    """900 million paths lead past user 0, too many to follow one by one."""
    users = 30_000
    fans = spark.range(1, users + 1)
    arcs = fans.selectExpr("id AS src", "0L AS dst").union(fans.selectExpr("0L AS src", "id AS dst"))
    found = operators.suggestions(arcs.union(spark.createDataFrame([(7, 1), (7, 9)], arcs.schema)), 3)
    rows = {}
    for r in found.orderBy("id", "rank").collect():
        rows.setdefault(r["id"], []).append((r["suggested"], r["shared"]))
    assert len(rows) == users and 0 not in rows
    assert rows[7] == [(2, 1), (3, 1), (4, 1)] and rows[2] == [(1, 1), (3, 1), (4, 1)]
    assert rows[users] == [(1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_equals_sql(spark, data_root, job, sql):
    for name in ("odd", "sf0.01"):
        folder = os.path.join(data_root, name)
        assert_same_rows(spark_rows(job(spark, folder)), duck_rows(folder, sql))
