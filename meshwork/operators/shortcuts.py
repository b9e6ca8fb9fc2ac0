"""Fewer roads with the same distances: cities taken out and bypassed by shortcuts.

A search along roads needs a round for each road on the longest route, and hands on
every city's distance many times. Taking a city out, with a shortcut for each way through it,
changes no distance between the others. In each step many cities go at once, no two of
them neighbours and those with fewest roads first, as these need the fewest
shortcuts. Roads soon get fewer with the cities, so that all steps together shuffle a
few times the road table. The cities taken out get their distances afterwards, last ones first,
from their neighbours' distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.iterate import RoundTables

#: Roads that a search goes along quickly, without shortcuts.
FEW_ROADS = 50_000
#: Most roads at a city that is taken out, which bounds its shortcuts.
MOST_ROADS = 16


def _independent(roads: DataFrame, kept: DataFrame) -> DataFrame:
    """``(id, ins, outs)``: cities with fewer roads than each of their neighbours, none
    of them in ``kept``, with the roads that lead there and away."""
    ends = roads.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    known = roads.join(ends.select(F.col("id").alias("src"), F.col("n").alias("src_n")), "src").join(
        ends.select(F.col("id").alias("dst"), F.col("n").alias("dst_n")), "dst"
    )

    def seen_from(end: str, other: str) -> F.Column:
        return F.struct(
            F.col(end).alias("id"), F.col(f"{end}_n").alias("n"),
            F.col(other).alias("city"), F.col(f"{other}_n").alias("city_n"),
            "weight", F.lit(end == "dst").alias("leads_in"),
        )

    def order(n: str, city: str) -> F.Column:
        return F.struct(F.col(n).alias("n"), F.xxhash64(city).alias("h"), F.col(city).alias("id"))

    road = F.struct("city", "weight")
    return (
        known.select(F.explode(F.array(seen_from("src", "dst"), seen_from("dst", "src"))).alias("_e"))
        .select("_e.*")
        .where(F.col("n") <= MOST_ROADS)
        .groupBy("id", "n")
        .agg(
            F.min(order("city_n", "city")).alias("next"),
            F.collect_list(F.when(F.col("leads_in"), road)).alias("ins"),
            F.collect_list(F.when(~F.col("leads_in"), road)).alias("outs"),
        )
        .where(order("n", "id") < F.col("next"))
        .select("id", "ins", "outs")
        .join(kept.select(F.col("source").alias("id")), "id", "left_anti")
    )


def _bypassed(roads: DataFrame, taken: DataFrame) -> DataFrame:
    """``roads`` without the cities in ``taken``, with shortcuts past them."""
    past = (
        taken.select(F.explode("ins").alias("a"), "outs")
        .select("a", F.explode("outs").alias("b"))
        .select(F.col("a.city").alias("src"), F.col("b.city").alias("dst"), (F.col("a.weight") + F.col("b.weight")).alias("weight"))
        .where(F.col("src") != F.col("dst"))
    )
    left = roads
    for end in ("src", "dst"):
        left = left.join(taken.select(F.col("id").alias(end)), end, "left_anti")
    return left.select("src", "dst", "weight").unionByName(past).groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def take_out_cities(
    roads: DataFrame, n_roads: int, sources: DataFrame, tables: RoundTables
) -> tuple[DataFrame, int, list[DataFrame]]:
    """Roads ``(src, dst, weight)`` between the cities that are left, their number, and
    the cities taken out in each step.

    ``roads`` has one row for each pair of cities and no negative weight. The cities in
    ``sources`` (column ``source``) stay. Steps end when few roads are left, or when a
    step finds few cities to take out or would leave half as many roads again as there
    were at first, as in densely linked networks.
    """
    steps, most = [], 1.5 * n_roads
    if n_roads > FEW_ROADS:
        roads = tables.save("roads-0", roads.where(F.col("src") != F.col("dst")))
        kept = tables.save("sources", sources)
    while n_roads > FEW_ROADS:
        k = len(steps) + 1
        taken = tables.save(f"taken-{k}", _independent(roads, kept))
        if 100 * taken.count() < n_roads:
            break
        fewer = tables.save(f"roads-{k}", _bypassed(roads, taken))
        n_fewer = fewer.count()
        if n_fewer > most:
            break
        tables.drop(f"roads-{k - 1}")
        roads, n_roads = fewer, n_fewer
        steps.append(taken)
    return roads, n_roads, steps


def put_back_cities(distances: DataFrame, steps: list[DataFrame], tables: RoundTables) -> DataFrame:
    """``distances`` (``source, id, dist``) of the cities left by ``take_out_cities``
    together with those of the cities taken out in ``steps``."""
    if not steps:
        return distances
    found = tables.save("distances", distances)
    for k in range(len(steps), 0, -1):
        ways = steps[k - 1].select("id", F.explode("ins").alias("way")).select(F.col("id").alias("_to"), "way.city", "way.weight")
        reached = (
            ways.join(found.withColumnRenamed("id", "city"), "city")
            .groupBy("source", F.col("_to").alias("id"))
            .agg(F.min(F.col("dist") + F.col("weight")).alias("dist"))
        )
        found = found.unionByName(tables.save(f"distances-{k}", reached))
        tables.drop(f"taken-{k}")
    return found
