"""Cheapest network of roads that keeps connected cities connected (Borůvka).

In each round every group of connected cities takes its cheapest road to another
group, and the groups so joined become one. At least half of the groups go each
time. Roads inside a group are dropped, and of all roads between two groups only the
cheapest is kept. Equal weights are told apart by the cities' ids, so that the
chosen roads never form a circle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.components import component_labels
from meshwork.operators.iterate import RoundTables
from meshwork.operators.skew import hot_keys, split_join


def _between_groups(roads: DataFrame) -> DataFrame:
    """The cheapest road between every two groups ``one`` and ``other``."""
    return (
        roads.where(F.col("one") != F.col("other"))
        .groupBy(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
        .agg(F.min("road").alias("road"))
    )


def _renamed(roads: DataFrame, end: str, groups: DataFrame) -> DataFrame:
    """``roads`` with the group at their ``end`` replaced by the one that it joined."""
    labels = groups.select(F.col("id").alias(end), F.col("label").alias("_label"))
    return split_join(roads, labels, end, hot_keys(roads, end)).drop(end).withColumnRenamed("_label", end)


def cheapest_network(edges: DataFrame) -> DataFrame:
    """``(a, b, weight)``, ``a < b``: roads of the least total weight that connect all
    cities which ``edges`` (``src, weight, dst``) connect in either direction.

    Parallel roads count as their cheapest; a road from a city to itself joins nothing.
    """
    tables = RoundTables(edges.sparkSession, "network")
    road = F.struct("weight", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).alias("road")
    roads = tables.save("roads", _between_groups(edges.select(F.col("src").alias("one"), F.col("dst").alias("other"), road)))
    chosen = []
    while not roads.isEmpty():
        ends = roads.select(F.col("one").alias("group"), "road", "other").unionByName(
            roads.select(F.col("other").alias("group"), "road", F.col("one").alias("other"))
        )
        best = ends.groupBy("group").agg(F.min(F.struct("road", "other")).alias("best"))
        # A new name for each round, as all are part of the result.
        best = tables.save(f"best-{len(chosen)}", best.select(F.col("group").alias("src"), F.col("best.other").alias("dst"), "best.road"))
        chosen.append(best.select("road.a", "road.b", "road.weight"))
        groups = tables.save("groups", component_labels(best))
        roads = tables.save("roads", _between_groups(_renamed(_renamed(roads, "one", groups), "other", groups)))
    found = roads.select("road.a", "road.b", "road.weight")
    for part in chosen:
        found = found.unionByName(part)
    # Two groups may have chosen the same road.
    return found.distinct()
