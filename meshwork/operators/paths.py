"""Distances over weighted directed roads ``(src, weight, dst)``.

Two operators:

* ``bounded_shortest_paths`` — a fixed number of relaxation rounds over the
  set of road destinations, with 1,000,000 standing for "unreached"; a
  vertex drops out when no road from a vertex still in the state reaches it.
* ``shortest_paths`` — exact distances from any set of sources, with no
  sentinel. Each round extends only the (source, vertex) pairs that improved
  in the previous round, and the loop ends when nothing improves. It fails
  instead of answering when it hits its round limit, which also catches a
  reachable negative cycle.

Parallel roads are first reduced to the cheapest one per ordered pair, which
changes no distance and shrinks the table every round scans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.iterate import RoundLimitReached, RoundTables, cut, join_frontier
from meshwork.operators.shortcuts import put_back_cities, take_out_cities
from meshwork.operators.skew import hot_keys
from meshwork.session import broadcast_row_limit

UNREACHED = 1_000_000


def cheapest_roads(edges: DataFrame) -> DataFrame:
    """One road per ordered pair: smallest weight and number of rows."""
    return edges.groupBy("src", "dst").agg(
        F.min("weight").alias("weight"), F.count(F.lit(1)).alias("routes")
    )


def destination_vertices(edges: DataFrame) -> DataFrame:
    """Distinct road destinations (``id``)."""
    return edges.select(F.col("dst").alias("id")).distinct()


def seed_distances(vertices: DataFrame, source: int = 0) -> DataFrame:
    """0 at ``source``, the unreached value elsewhere."""
    return vertices.select(
        "id",
        F.when(F.col("id") == F.lit(source), F.lit(0)).otherwise(F.lit(UNREACHED))
        .cast("bigint").alias("dist"),
    )


def edge_triplets(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Each road with the current distance of both ends (both must be present)."""
    s = distances.select(F.col("id").alias("src"), F.col("dist").alias("src_dist"))
    d = distances.select(F.col("id").alias("dst"), F.col("dist").alias("dst_dist"))
    return edges.join(s, "src").join(d, "dst").select(
        "src", "src_dist", "weight", "dst", "dst_dist"
    )


def relax_edges(triplets: DataFrame) -> DataFrame:
    """Per road, the lower of the target's distance and the route through it."""
    return triplets.select(
        F.col("dst").alias("id"),
        F.least(F.col("src_dist") + F.col("weight"), F.col("dst_dist")).alias("dist"),
    )


def min_distance(candidates: DataFrame) -> DataFrame:
    """Best candidate per vertex."""
    return candidates.groupBy("id").agg(F.min("dist").alias("dist"))


def filter_reached(distances: DataFrame) -> DataFrame:
    """Drop vertices still at the unreached value."""
    return distances.where(F.col("dist") != F.lit(UNREACHED))


def bounded_shortest_paths(
    edges: DataFrame,
    source: int = 0,
    rounds: int = 4,
    on_round: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """State after exactly ``rounds`` relaxation rounds, unreached included.

    Each round attaches the state to both ends of every road: broadcast when
    the state's exact count fits the budget, otherwise two shuffled joins with
    hub cities (hot ``src`` and ``dst`` keys, found once) split over tasks.
    ``on_round(k, state)`` sees each round's state. Apply ``filter_reached``
    for the reached vertices only.
    """
    roads = cut(cheapest_roads(edges).select("src", "dst", "weight"))
    hot_src = cut(hot_keys(roads, "src"))
    hot_dst = cut(hot_keys(roads, "dst"))
    state = cut(seed_distances(destination_vertices(edges), source))
    rows = state.count()
    for k in range(1, rounds + 1):
        s = state.select(F.col("id").alias("src"), F.col("dist").alias("src_dist"))
        d = state.select(F.col("id").alias("dst"), F.col("dist").alias("dst_dist"))
        triplets = join_frontier(
            join_frontier(roads, s, "src", rows, hot_src, 16), d, "dst", rows, hot_dst, 16
        ).select("src", "src_dist", "weight", "dst", "dst_dist")
        state = cut(min_distance(relax_edges(triplets)))
        rows = state.count()
        if on_round:
            on_round(k, state)
    return state


def shortest_paths(
    edges: DataFrame,
    sources: DataFrame,
    max_rounds: int | None = None,
    hops_per_round: int = 5,
) -> DataFrame:
    """Exact least total weight ``(source, id, dist)`` from every source.

    ``sources`` has one column ``source``; sources that occur in no road are
    ignored. With no negative cycle the loop needs at most one round per road
    on the longest cheapest path; by default the limit is the vertex count,
    past which an improvement proves a negative cycle.

    A road table whose exact count fits the broadcast budget goes to every task,
    and a round then extends the improved pairs by up to ``hops_per_round`` roads
    without shuffling roads or pairs between them. A larger one is joined with the
    improved pairs alone, one road a round. Either way one union-and-aggregate of
    the state with the offers shuffles and materialises the state once a round.

    Of many roads without negative weights, most cities are first taken out and
    bypassed by shortcuts (``shortcuts.take_out_cities``). The rounds then run over the
    few cities left, and the others get their distances from these.

    No route without a cycle weighs less than all negative roads together, so a
    distance below their sum also proves a negative cycle.
    """
    roads = cut(cheapest_roads(edges).select("src", "dst", "weight"))
    ends = roads.select(F.col("src").alias("id")).unionByName(
        roads.select(F.col("dst").alias("id"))
    ).distinct()
    if max_rounds is None:
        max_rounds = ends.count()
    state = cut(
        sources.select(F.col("source").cast("bigint").alias("source"))
        .distinct()
        .join(ends.select(F.col("id").alias("source")), "source", "left_semi")
        .select(
            "source", F.col("source").alias("id"), F.lit(0).cast("bigint").alias("dist"),
            F.lit(True).alias("improved"),
        )
    )
    n_roads, least, most = roads.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.least("weight", F.lit(0))), F.lit(0)),
        F.coalesce(F.max("weight"), F.lit(0)),
    ).first()
    tables, steps = RoundTables(roads.sparkSession, "distances"), []
    # Shortcuts need weights whose sum along any route fits in 64 bits.
    if least == 0 and most * n_roads < 2**63:
        roads, n_roads, steps = take_out_cities(roads, n_roads, state.select("source"), tables)
    hubs = cut(hot_keys(roads, "src"))
    everywhere = n_roads <= broadcast_row_limit(roads.sparkSession, 24)
    rows, lowest = state.count(), 0
    rounds = 0
    while rows > 0:
        if rounds >= max_rounds or lowest < least:
            raise RoundLimitReached(
                f"distances still improving after {max_rounds} rounds "
                "(round limit reached or a negative cycle is reachable)"
            )
        frontier = state.where("improved").select("source", F.col("id").alias("src"), "dist")
        offers = None
        for _ in range(hops_per_round if everywhere else 1):
            reached = (
                frontier.join(F.broadcast(roads), "src")
                if everywhere
                else join_frontier(roads, frontier, "src", rows, hubs, 24)
            )
            step = reached.select("source", F.col("dst").alias("id"), (F.col("dist") + F.col("weight")).alias("dist"))
            step = step.groupBy("source", "id").agg(F.min("dist").alias("dist"))
            offers = step if offers is None else offers.unionByName(step)
            frontier = step.withColumnRenamed("id", "src")
        merged = (
            state.select("source", "id", "dist", F.lit(True).alias("_own"))
            .unionByName(
                offers.select("source", "id", "dist", F.lit(False).alias("_own"))
            )
            .groupBy("source", "id")
            .agg(
                F.min("dist").alias("dist"),
                F.min(F.when(F.col("_own"), F.col("dist"))).alias("_old"),
            )
        )
        state = cut(merged.select(
            "source", "id", "dist",
            (F.col("_old").isNull() | (F.col("dist") < F.col("_old"))).alias("improved"),
        ))
        rows, lowest = state.where("improved").agg(
            F.count(F.lit(1)), F.coalesce(F.min("dist"), F.lit(0))
        ).first()
        rounds += 1
    return put_back_cities(state.select("source", "id", "dist"), steps, tables)
