"""Who is linked within a user's circle, and whom the circle lists.

Both jobs follow two links in a row. The middle user of such a path may be listed by
very many, so its links are split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshwork.operators.iterate import RoundTables
from meshwork.operators.skew import deal, hot_keys, split_join


def _paths(arcs: DataFrame) -> DataFrame:
    """``(src, via, dst)`` for every two arcs ``src -> via -> dst``."""
    first = arcs.select("src", F.col("dst").alias("via"))
    second = arcs.select(F.col("src").alias("via"), "dst")
    return split_join(first, second, "via", hot_keys(first, "via"))


def triangles(links: DataFrame) -> DataFrame:
    """``(id, links, triangles)`` of every user in ``links``: the users linked to it, and
    how many pairs of these are linked to each other.

    ``links`` has ``hi`` and ``lo``, each link once. Links are followed only from the
    user with fewer of them to the one with more. A user so has at most about the
    square root of twice all links to follow, however many link to it, and every
    triangle is found once, by the path past its middle user.
    """
    tables = RoundTables(links.sparkSession, "triangles")
    links = tables.save("links", links)
    ends = links.select(F.explode(F.array("hi", "lo")).alias("id"))
    degrees = tables.save("degrees", ends.groupBy("id").agg(F.count(F.lit(1)).alias("links")))
    ranked = links
    for end in ("hi", "lo"):
        rank = degrees.select(F.col("id").alias(end), F.struct("links", "id").alias(f"_{end}"))
        ranked = split_join(ranked, rank, end, hot_keys(links, end))
    arcs = tables.save(
        "arcs",
        ranked.select(F.least("_hi", "_lo")["id"].alias("src"), F.greatest("_hi", "_lo")["id"].alias("dst")),
    )
    corners = (
        _paths(arcs)
        .join(arcs, ["src", "dst"])
        .select(F.explode(F.array("src", "via", "dst")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return degrees.join(corners, "id", "left").select("id", "links", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def path_counts(arcs: DataFrame) -> DataFrame:
    """``(id, links, paths)``: how many each user lists and how many pairs of arcs lead
    past it."""
    ends = arcs.select(F.col("src").alias("id"), F.lit(1).alias("_out"), F.lit(0).alias("_in")).unionByName(
        arcs.select(F.col("dst").alias("id"), F.lit(0).alias("_out"), F.lit(1).alias("_in"))
    )
    degrees = ends.groupBy("id").agg(F.sum("_out").alias("links"), F.sum("_in").alias("_in"))
    return degrees.select("id", "links", (F.col("links") * F.col("_in")).alias("paths"))


def _favourites(users: DataFrame, arcs: DataFrame, most: int) -> DataFrame:
    """``(src, dst, common)``: for each of ``users``, those whom most of its crowded
    contacts list, long enough that ``most`` remain without the user and its contacts.

    ``users`` has ``src``, its ``crowd`` of contacts and the ``links`` it has in all. The
    list is made once for all users with the same crowd.
    """
    crowds = users.groupBy("crowd").agg(F.max("links").alias("_longest"))
    listed = crowds.select("crowd", "_longest", F.explode("crowd").alias("src")).join(arcs, "src")
    order = Window.partitionBy("crowd").orderBy(F.desc("common"), "dst")
    best = (
        listed.groupBy("crowd", "dst")
        .agg(F.count(F.lit(1)).alias("common"), F.first("_longest").alias("_longest"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= F.col("_longest") + most + 1)
        .select("crowd", "place", "dst", "common")
    )
    places = F.explode(F.sequence(F.lit(1), (F.col("links") + most + 1).cast("int")))
    return users.select("src", "crowd", places.alias("place")).join(best, ["crowd", "place"]).select("src", "dst", "common")


def suggestions(arcs: DataFrame, most: int) -> DataFrame:
    """``(id, rank, suggested, shared)``: for each user the ``most`` users whom it doesn't
    list and whom most of those it lists do, ties by smaller id.

    ``arcs`` has distinct ``src`` and ``dst`` without self-links. A user is crowded if more
    paths lead past it than there are arcs in all; fewer than the square root of the arcs
    are. These paths grow with the square of the arcs and are not followed. A user's best
    are either at the end of another path, which then also counts the crowded contacts
    that list them, or among the first whom its crowded contacts list. All rows of a
    user meet in one shuffle, where users already listed are left out.
    """
    tables = RoundTables(arcs.sparkSession, "suggestions")
    arcs = tables.save("arcs", arcs.select("src", "dst"))
    counts = tables.save("counts", path_counts(arcs))
    many = F.col("paths") > arcs.count()
    crowd = F.broadcast(tables.save("crowded", counts.where(many).select("id")))
    followed = counts.agg(F.sum(F.when(many, 0).otherwise(F.col("paths")) + F.col("links"))).first()[0] or 0
    via_crowd = arcs.join(crowd, arcs["dst"] == crowd["id"], "left_semi")
    users = tables.save("users", via_crowd.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("crowd")))
    by_crowd = arcs.join(crowd, arcs["src"] == crowd["id"], "left_semi")
    fans = tables.save("fans", by_crowd.groupBy("dst").agg(F.collect_list("src").alias("fans")))

    first = arcs.join(crowd, arcs["dst"] == crowd["id"], "left_anti").join(users, "src", "left")
    first = first.select("src", F.col("dst").alias("via"), "crowd")
    second = split_join(arcs, fans, "dst", hot_keys(arcs, "dst"), how="left")
    second = second.select(F.col("src").alias("via"), "dst", "fans")
    common = F.coalesce(F.size(F.array_intersect("crowd", "fans")).cast("long"), F.lit(0))
    common = F.when(F.col("crowd").isNotNull() & F.col("fans").isNotNull(), common).otherwise(0)
    paths = split_join(first, second, "via", hot_keys(first, "via")).select(
        "src", "dst", F.lit(1).alias("path"), common.alias("common")
    )

    links = counts.select(F.col("id").alias("src"), "links")
    favourites = _favourites(users.join(links, "src"), arcs, most)
    found = (
        paths.unionByName(favourites.select("src", "dst", F.lit(0).alias("path"), "common"))
        .where(F.col("src") != F.col("dst"))
        .unionByName(arcs.select("src", "dst", F.lit(None).cast("int").alias("path"), F.lit(0).cast("long").alias("common")))
    )
    counted = (
        deal(found, followed, "src")
        .groupBy("src", "dst")
        .agg(
            (F.sum("path") + F.max("common")).alias("shared"),
            F.count("path").alias("_found"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .where(F.col("_found") == F.col("_rows"))
    )
    order = Window.partitionBy("src").orderBy(F.desc("shared"), "dst")
    return (
        counted.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select(F.col("src").alias("id"), "rank", F.col("dst").alias("suggested"), "shared")
    )
