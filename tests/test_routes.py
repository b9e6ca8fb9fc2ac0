"""Routes and road networks against plain searches over the same roads."""

import heapq
import os
import random

import pytest

from meshwork.operators import shortcuts
from meshwork.operators.iterate import RoundLimitReached
from meshwork.operators.paths import shortest_paths
from meshwork.operators.routes import shortest_routes
from meshwork.operators.spanning import cheapest_network
from meshwork.sources.tables import read_table


def road_table(spark, rows):
    return spark.createDataFrame(rows, "src long, weight long, dst long")


def distances(rows, source=0):
    """Dijkstra's algorithm."""
    out = {}
    for a, w, b in rows:
        out.setdefault(a, []).append((w, b))
        out.setdefault(b, [])
    found, heap = {}, [(0, source)] if source in out else []
    while heap:
        dist, city = heapq.heappop(heap)
        if city not in found:
            found[city] = dist
            for w, b in out[city]:
                heapq.heappush(heap, (dist + w, b))
    return found


def check_routes(found, rows):
    cheapest = {}
    for a, w, b in rows:
        cheapest[a, b] = min(w, cheapest.get((a, b), w))
    assert {r["id"]: r["dist"] for r in found} == distances(rows)
    assert len({r["id"] for r in found}) == len(found)
    for r in found:
        route = r["route"]
        assert route[0] == 0 and route[-1] == r["id"] and len(set(route)) == len(route)
        assert sum(cheapest[step] for step in zip(route, route[1:])) == r["dist"]


def check_network(found, rows):
    """Kruskal's algorithm: as many roads of each weight, and no circle."""
    def top(group, city):
        while group.setdefault(city, city) != city:
            city = group[city]
        return city

    def spans(roads):
        group, taken = {}, []
        for w, a, b in roads:
            if top(group, a) != top(group, b):
                group[top(group, a)] = top(group, b)
                taken.append(w)
        return taken

    wanted = spans(sorted((w, min(a, b), max(a, b)) for a, w, b in rows))
    mine = [(r["weight"], r["a"], r["b"]) for r in found]
    assert set(mine) <= {(w, min(a, b), max(a, b)) for a, w, b in rows}
    assert sorted(spans(mine)) == sorted(w for w, _, _ in mine) == sorted(wanted)


@pytest.fixture(scope="module")
def roads():
    """Few weights, many of them 0, so that there are many ties and free circles."""
    rng = random.Random(6)
    rows = [(rng.randrange(80), rng.choice([0, 0, 1, 2, 5]), rng.randrange(80)) for _ in range(260)]
    return rows + [(90, 0, 91), (91, 0, 90), (92, 3, 92)]


def test_routes_with_ties_and_free_circles(spark, roads):
    check_routes(shortest_routes(road_table(spark, roads)).collect(), roads)


def test_routes_along_a_long_chain(spark):
    order = random.Random(7).sample(range(1, 60), 59)
    chain = [(a, 0, b) for a, b in zip([0, *order], order)]
    found = shortest_routes(road_table(spark, chain + [(order[30], 0, 0)])).collect()
    assert max((r["route"] for r in found), key=len) == [0, *order]


def test_no_routes_and_endless_ones(spark):
    assert shortest_routes(road_table(spark, [(1, 2, 3)])).collect() == []
    with pytest.raises(RoundLimitReached):
        shortest_routes(road_table(spark, [(0, 1, 1), (1, -2, 2), (2, 1, 1)])).collect()


def test_network_equals_kruskal(spark, roads):
    check_network(cheapest_network(road_table(spark, roads)).collect(), roads)
    assert cheapest_network(road_table(spark, [(92, 3, 92)])).collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stored_roads(spark, data_root, tables):
    table = read_table(spark, os.path.join(data_root, tables), "road_edges").cache()
    rows = [tuple(r) for r in table.select("src", "weight", "dst").collect()]
    check_routes(shortest_routes(table).collect(), rows)
    check_network(cheapest_network(table).collect(), rows)


def check_distances(spark, rows, sources, **limits):
    given = spark.createDataFrame([(s,) for s in sources], "source long")
    found = shortest_paths(road_table(spark, rows), given, **limits).collect()
    wanted = {(s, city): dist for s in sources for city, dist in distances(rows, s).items()}
    assert {(r["source"], r["id"]): r["dist"] for r in found} == wanted and len(found) == len(wanted)


def test_shortcuts_keep_distances(spark, roads, monkeypatch):
    monkeypatch.setattr(shortcuts, "FEW_ROADS", 100)
    check_distances(spark, roads, [0, 3, 90, 92, 1000])
    check_distances(spark, [(a, 1, b) for a in range(12) for b in range(12)], [0, 5])


def test_shortcuts_save_rounds(spark, monkeypatch):
    """A square of streets whose far corner is 38 roads away."""
    monkeypatch.setattr(shortcuts, "FEW_ROADS", 100)
    rng = random.Random(8)
    streets = [(20 * x + y, 20 * x + y + step) for x in range(20) for y in range(20) for step in (1, 20)
               if (y < 19 if step == 1 else x < 19)]
    rows = [(a, rng.randrange(9), b) for pair in streets for a, b in (pair, pair[::-1])]
    check_distances(spark, rows, [0, 399], max_rounds=6)
