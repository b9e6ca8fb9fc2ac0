"""Connected components of an undirected graph, however long its paths.

Plain label passing needs as many rounds as the longest shortest path, which
long chains make impractical. This uses the alternating large-star /
small-star method (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014), which needs O(log^2 n) rounds. Links are kept as
``(hi, lo)`` pairs with ``hi > lo``; both steps are one aggregate of each
vertex's smallest smaller neighbour (its ``parent``) and one join.

Links and parents are saved as Parquet in each step. The joins then read two
plain tables of known size: Spark broadcasts a small parent table, and where
both sides are shuffled, a vertex that holds a large share of the links is split
over several tasks. Many links are dealt out to more tasks, not to larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.iterate import RoundLimitReached, RoundTables
from meshwork.operators.skew import deal_many, hot_keys, split_join
from meshwork.session import broadcast_row_limit

#: Links that a task connects at a time.
CHUNK_LINKS = 1_000_000


def _stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """A link from each vertex to the smallest one that these links connect it to."""
    ids, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends[: len(src)], ends[len(src) :]
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    leaf = root != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[leaf]), pa.array(ids[root[leaf]])], ["src", "dst"])


def _chunk_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        held.append([batch.column(name).to_numpy() for name in ("src", "dst")])
        rows += batch.num_rows
        if rows >= CHUNK_LINKS:
            yield _stars(*map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if rows:
        yield _stars(*map(np.concatenate, zip(*held)))


def fewer_links(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` links that connect the same vertices as ``edges``.

    Each chunk of a task's edges is replaced by stars, with at most one link for each
    vertex in it. ``component_labels`` then has fewer rows and rounds left: a graph that
    fits in one chunk is finished. Vertices that are linked only to themselves are gone.
    """
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    return links.mapInArrow(_chunk_stars, "src bigint, dst bigint")


def _once(links: DataFrame, rows: int) -> DataFrame:
    """``links`` of so many ``rows`` without repeats."""
    return deal_many(links, rows, "hi", "lo").distinct()


def parents(links: DataFrame) -> DataFrame:
    """Smallest smaller neighbour ``p`` of every vertex ``v`` that has one,
    with the number ``n`` of its smaller neighbours."""
    return deal_many(links, links.count(), "hi").groupBy(F.col("hi").alias("v")).agg(
        F.min("lo").alias("p"), F.count(F.lit(1)).alias("n")
    )


def _with_parents(links: DataFrame, end: str, parent: DataFrame, rows: int, how: str) -> DataFrame:
    """``links`` of so many ``rows`` with the parent of their ``end``."""
    links = links.withColumn("v", F.col(end))
    if parent.count() <= broadcast_row_limit(links.sparkSession, 24):
        return links.join(F.broadcast(parent), "v", how)
    hot = hot_keys(deal_many(links.select("v"), rows, "v"), "v", rows)
    return split_join(links, parent, "v", hot, how=how, rows=rows)


def large_star(links: DataFrame, parent: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a vertex to that vertex's parent."""
    rows = links.count()
    known = _with_parents(links, "lo", parent, rows, "left")
    return _once(known.select("hi", F.coalesce("p", "lo").alias("lo")), rows)


def small_star(links: DataFrame, parent: DataFrame) -> DataFrame:
    """Connect a vertex and all its smaller neighbours to its smallest one."""
    rows = links.count()
    moved = (
        _with_parents(links, "hi", parent.where(F.col("n") > 1), rows, "inner")
        .where(F.col("lo") != F.col("p"))
        .select(F.col("lo").alias("hi"), F.col("p").alias("lo"))
    )
    kept = parent.select(F.col("v").alias("hi"), F.col("p").alias("lo"))
    return _once(moved.unionByName(kept), rows)


def _is_star_forest(parent: DataFrame) -> bool:
    """True when every vertex has at most one smaller neighbour and no vertex
    with a smaller neighbour is itself someone's smaller neighbour."""
    if not parent.where(F.col("n") > 1).isEmpty():
        return False
    rows = parent.count()
    roots = deal_many(parent.select(F.col("p").alias("v")), rows, "v").distinct()
    return deal_many(parent, rows, "v").join(roots, "v", "left_semi").isEmpty()


def component_labels(
    edges: DataFrame, vertices: DataFrame | None = None, max_rounds: int = 100
) -> DataFrame:
    """``(id, label)``: each vertex with the smallest id of its component.

    ``edges`` holds ``src, dst`` (direction and self-links ignored).
    ``vertices`` (column ``id``) adds vertices that may have no link; when
    omitted, the vertex set is the ends of ``edges``. Raises
    ``RoundLimitReached`` instead of returning an unfinished answer.
    """
    tables = RoundTables(edges.sparkSession, "components")
    edges = tables.save("edges", edges.select("src", "dst"))
    n_edges = edges.count()
    unequal = edges.where(F.col("src") != F.col("dst"))
    links = unequal.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    links = tables.save("links", _once(links, n_edges))
    parent = tables.save("parents", parents(links))
    rounds = 0
    while not _is_star_forest(parent):
        if rounds >= max_rounds:
            raise RoundLimitReached(
                f"connected components did not converge within {max_rounds} rounds"
            )
        links = tables.save("links", large_star(links, parent))
        parent = tables.save("parents", parents(links))
        links = tables.save("links", small_star(links, parent))
        parent = tables.save("parents", parents(links))
        rounds += 1
    tables.drop("links")
    if vertices is None:
        ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
        vertices = deal_many(ends, 2 * n_edges, "id").distinct()
    vertices = tables.save("vertices", vertices.select("id"))
    tables.drop("edges")
    rows = vertices.count()
    leaf = parent.select(F.col("v").alias("id"), F.col("p").alias("_root"))
    return deal_many(vertices, rows, "id").join(deal_many(leaf, rows, "id"), "id", "left").select(
        "id", F.coalesce("_root", "id").alias("label")
    )
