"""Jobs on the circles of users: how tightly knit they are and whom they suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import circles
from meshwork.operators import graph as g
from meshwork.sources.tables import read_table

SUGGESTIONS = 10

_LISTED_SQL = """
WITH users AS (SELECT DISTINCT user_id AS id FROM user_lists),
listed AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM (SELECT user_id AS src, UNNEST(neighbor_ids) AS dst FROM user_lists) t
    WHERE src <> dst AND dst IN (SELECT id FROM users)
)"""

TRIANGLES_SQL = f"""{_LISTED_SQL},
linked AS MATERIALIZED (SELECT src, dst FROM listed UNION SELECT dst, src FROM listed),
degrees AS (SELECT src AS id, COUNT(*) AS links FROM linked GROUP BY src),
closed AS (
    SELECT a.src AS id, COUNT(*) AS triangles
    FROM linked a JOIN linked b ON a.src = b.src AND a.dst < b.dst JOIN linked c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT id, COALESCE(links, 0) AS links, COALESCE(triangles, 0) AS triangles,
       CASE WHEN links >= 2 THEN COALESCE(triangles, 0) / (links * (links - 1) / 2) END AS clustering
FROM users LEFT JOIN degrees USING (id) LEFT JOIN closed USING (id)
"""

SUGGESTIONS_SQL = f"""{_LISTED_SQL},
candidates AS (
    SELECT a.src AS id, b.dst AS suggested, COUNT(*) AS shared
    FROM listed a JOIN listed b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY a.src, b.dst
)
SELECT id, CAST(ROW_NUMBER() OVER (PARTITION BY id ORDER BY shared DESC, suggested) AS INTEGER) AS rank, suggested, shared
FROM candidates c ANTI JOIN listed l ON l.src = c.id AND l.dst = c.suggested
QUALIFY rank <= {SUGGESTIONS}
"""


def triangles_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's links in either direction, the pairs of linked users that are
    linked too, and their share of all such pairs (null under two links)."""
    lists = read_table(spark, data_dir, "user_lists")
    counts = circles.triangles(g.undirected_links(g.internal_arcs(lists)))
    links, triangles = (F.coalesce(c, F.lit(0)) for c in ("links", "triangles"))
    pairs = links * (links - 1) / 2
    return g.vertices(lists).join(counts, "id", "left").select(
        "id", links.alias("links"), triangles.alias("triangles"), F.when(links >= 2, triangles / pairs).alias("clustering")
    )


def friend_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the ten users that it doesn't list and that are listed most
    often by those it does."""
    listed = g.internal_arcs(read_table(spark, data_dir, "user_lists"))
    return circles.suggestions(listed.where(F.col("src") != F.col("dst")), SUGGESTIONS)
