"""Cheapest routes, city by city, from exact distances.

Distances alone don't tell which road a route came by: over roads of no length,
the best last roads of some cities can form a circle. Roads therefore count with
a small extra length each, so that among equally cheap routes only those of fewest
roads stay, and the city before another on its route is always nearer to the source.

Routes are then put together by doubling: each city knows the stretch that leads to
it from some city before it, and takes over that city's own stretch. Stretches
double in length, so that the rounds grow with the logarithm of the longest route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.iterate import RoundTables
from meshwork.operators.paths import cheapest_roads, shortest_paths
from meshwork.operators.skew import hot_keys, split_join


def last_roads(roads: DataFrame, distances: DataFrame) -> DataFrame:
    """``(id, before)``: each reached city with the smallest city before it on a
    cheapest route; none for the source."""
    start = distances.select(F.col("id").alias("src"), F.col("dist").alias("so_far"))
    end = distances.select(F.col("id").alias("dst"), F.col("dist").alias("in_all"))
    left = split_join(roads, start, "src", hot_keys(roads, "src"))
    return (
        split_join(left, end, "dst", hot_keys(roads, "dst"))
        .where(F.col("so_far") + F.col("weight") == F.col("in_all"))
        .groupBy(F.col("dst").alias("id"))
        .agg(F.min("src").alias("before"))
    )


def shortest_routes(edges: DataFrame, source: int = 0) -> DataFrame:
    """``(id, dist, route)``: each city that roads ``(src, weight, dst)`` lead to from
    ``source``, with the least total weight and the cities on such a route, both ends
    included. Of equally cheap routes one of fewest roads is taken.

    Parallel roads count as their cheapest. A source without roads gives no rows. A
    negative cycle that ``source`` reaches fails the job, and so do weights that leave
    no room for the extra length in 64 bits.
    """
    spark = edges.sparkSession
    tables = RoundTables(spark, "routes")
    # More than any route has roads, so that the extra lengths never add up to a unit.
    scale = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct().count() + 1
    roads = cheapest_roads(edges).select("src", "dst", (F.col("weight") * scale + 1).alias("weight"))
    roads = tables.save("roads", roads)
    sources = spark.createDataFrame([(source,)], "source bigint")
    distances = tables.save("distances", shortest_paths(roads, sources).select("id", "dist"))

    stretches = last_roads(roads, distances).select("id", F.col("before").alias("start"), F.array("id").alias("stretch"))
    done = tables.save("stretches", stretches)
    while True:
        under_way = done.where(F.col("start") != source)
        if under_way.isEmpty():
            break
        earlier = done.select(F.col("id").alias("start"), F.col("start").alias("_start"), F.col("stretch").alias("_stretch"))
        longer = split_join(under_way, earlier, "start", hot_keys(under_way, "start")).select(
            "id", F.col("_start").alias("start"), F.concat("_stretch", "stretch").alias("stretch")
        )
        done = tables.save("stretches", done.where(F.col("start") == source).unionByName(longer))
    return distances.join(done, "id", "left").select(
        "id",
        # Rounded down, also below zero.
        F.expr(f"(dist - pmod(dist, {scale})) div {scale}").alias("dist"),
        F.concat(F.array(F.lit(source).cast("bigint")), F.coalesce("stretch", F.array().cast("array<bigint>"))).alias("route"),
    )
