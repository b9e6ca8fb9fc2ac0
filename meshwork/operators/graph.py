"""Adjacency lists, edge tables and degree statistics of a directed graph.

The stored form is ``(user_id, neighbor_ids)`` with possibly several lines per
user. Jobs normalise it once into narrow tables: the vertex set and a
de-duplicated arc table, which loops reuse every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshwork.operators.iterate import cut
from meshwork.operators.skew import deal, deal_many, hot_keys, split_join


def vertices(lists: DataFrame) -> DataFrame:
    """Distinct ``id`` of the users that have a line of their own."""
    return deal_many(lists.select(F.col("user_id").alias("id")), lists.count(), "id").distinct()


def adjacency_to_edges(lists: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per listed neighbour; repeats kept, empty lists
    give nothing."""
    return lists.select(
        F.col("user_id").alias("src"), F.explode("neighbor_ids").alias("dst")
    )


def _listed(lists: DataFrame) -> int:
    """Number of rows of ``adjacency_to_edges(lists)``."""
    return lists.agg(F.sum(F.size("neighbor_ids"))).first()[0] or 0


def arcs(lists: DataFrame) -> DataFrame:
    """Distinct arcs ``src -> dst`` over all lines of each user (dangling ids
    and self-links kept as listed). Whole lists are dealt out by user, to tasks that
    hold a bounded number of arcs."""
    return adjacency_to_edges(deal(lists.select("user_id", "neighbor_ids"), _listed(lists), "user_id")).distinct()


def _by_listed_users(links: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``links`` with the users that ``dst`` names. Users whom
    a large share of all lists name are split over several tasks."""
    users = vertices(lists).select(F.col("id").alias("dst"))
    listed = _listed(lists)
    hot = hot_keys(deal_many(adjacency_to_edges(lists).select("dst"), listed, "dst"), "dst", listed)
    return split_join(links, users, "dst", hot, how=how, rows=listed)


def internal_arcs(lists: DataFrame) -> DataFrame:
    """Distinct arcs whose target also has a line of its own."""
    return _by_listed_users(arcs(lists), lists, "left_semi").select("src", "dst")


def dangling_arcs(lists: DataFrame) -> DataFrame:
    """Distinct arcs whose target has no line of its own."""
    return _by_listed_users(arcs(lists), lists, "left_anti").select("src", "dst")


def symmetrize(edges: DataFrame) -> DataFrame:
    """Every link in both directions, once each, self-links removed."""
    e = cut(edges.where(F.col("src") != F.col("dst")).select("src", "dst"))
    back = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = e.select(F.explode(F.array(F.struct("src", "dst"), back)).alias("_e")).select("_e.src", "_e.dst")
    return deal(both, 2 * e.count(), "src", "dst").distinct()


def undirected_links(edges: DataFrame) -> DataFrame:
    """Each undirected link once as ``(hi, lo)`` with ``hi > lo``."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
        )
        .distinct()
    )


def merge_adjacency(lists: DataFrame) -> DataFrame:
    """One row per user: the sorted distinct union of its lists and the number
    of lines it had. Partial aggregation merges lines before the shuffle."""
    return lists.groupBy("user_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("neighbor_ids")))).alias(
            "neighbor_ids"
        ),
        F.count(F.lit(1)).alias("lines"),
    )


def dangling_neighbors(lists: DataFrame) -> DataFrame:
    """Listed ids with no line of their own: ``id, arcs, listers``."""
    per_lister = adjacency_to_edges(lists).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("_n"))
    missing = _by_listed_users(per_lister, lists, "left_anti")
    return missing.groupBy(F.col("dst").alias("id")).agg(
        F.sum("_n").alias("arcs"), F.count(F.lit(1)).alias("listers")
    )


def out_degrees(lists: DataFrame) -> DataFrame:
    """Per user, the number of distinct other ids it lists (0 for none)."""
    others = arcs(lists).where(F.col("src") != F.col("dst"))
    counts = others.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return vertices(lists).join(counts, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )


def degree_distribution(lists: DataFrame) -> DataFrame:
    """How many users have each out-degree."""
    return out_degrees(lists).groupBy(F.col("degree").alias("out_degree")).agg(
        F.count(F.lit(1)).alias("users")
    )


def followers(lists: DataFrame) -> DataFrame:
    """Per listed id, the number of distinct other users that list it."""
    return (
        arcs(lists)
        .where(F.col("src") != F.col("dst"))
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("followers"))
    )


def ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``limit`` rows per partition, so no task sees the whole input.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def mentioned_ids(lists: DataFrame) -> DataFrame:
    """Every id that occurs as a user or inside a list (not de-duplicated)."""
    return lists.select(F.col("user_id").alias("id")).unionByName(
        lists.select(F.explode("neighbor_ids").alias("id"))
    )
