"""Jobs over the social graph stored as adjacency lines (``user_lists``).

The vertex set is the distinct ``user_id`` values; a user's neighbours are the
union of the lists on all of its lines. Label jobs pass labels along listed
arcs between users that have lines of their own; dangling ids are ignored
(or rejected by the strict job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import graph as g
from meshwork.operators import labels as lb
from meshwork.operators.components import component_labels, fewer_links
from meshwork.operators.iterate import RoundTables, cut, join_frontier, small_side
from meshwork.operators.rank import rank_vertices
from meshwork.operators.relational import sort_by_key
from meshwork.operators.skew import deal, hot_keys
from meshwork.plans.landing import land_adjacency_lines
from meshwork.schemas import USER_LISTS
from meshwork.session import new_work_dir
from meshwork.sources.files import committed_attempt, inputs_key, save_attempt
from meshwork.sources.tables import read_table, table_path
from meshwork.sources.text import read_adjacency, snapshot, write_key_value, write_tuples

LABEL_ROUNDS = 5


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lists")


def _adjacency(lists: DataFrame) -> DataFrame:
    merged = g.merge_adjacency(lists)
    return merged.select(F.col("user_id").alias("id"), F.col("neighbor_ids").alias("adjacent"))


def vertex_labels(lists: DataFrame, rounds: int = LABEL_ROUNDS, **kwargs) -> DataFrame | None:
    """``(id, label)`` after ``rounds`` rounds over arcs between listed users."""
    return lb.propagate_labels(g.vertices(lists), g.arcs(lists), rounds, **kwargs)


def labelled_graph(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, id, adjacent)`` with the merged, sorted neighbour list."""
    return lb.attach_labels(_adjacency(lists), labels)


def run_vertex_labels(spark: SparkSession, lists: DataFrame, output: str) -> DataFrame:
    """Label every user and write ``(label,id,List(n1, n2))`` lines."""
    work = new_work_dir(spark, "vertex-labels")
    labels = vertex_labels(lists)
    result = snapshot(labelled_graph(lists, labels), work, "labelled")
    write_tuples(result, output)
    return result


def vertex_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user with the smallest id reaching it within five rounds and its
    merged neighbour list."""
    work = new_work_dir(spark, "vertex-labels-out")
    return run_vertex_labels(spark, _lists(spark, data_dir), f"{work}/output")


def vertex_labels_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``vertex_labels_job`` but refuses input with dangling neighbours.

    The check runs before any round and names offending ids.
    """
    lists = _lists(spark, data_dir)
    found = [r.dst for r in g.dangling_arcs(lists).limit(5).collect()]
    if found:
        raise ValueError(f"listed users without a line of their own, e.g. {found}")
    return labelled_graph(lists, vertex_labels(lists))


def resumable_vertex_labels(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Five-round labelling that saves every round under ``state_dir`` and, when
    rerun, resumes after the last complete round. ``stop_after`` stops a run
    after that round (returns ``None``)."""
    lists = _lists(spark, data_dir)
    state = (state_dir or new_work_dir(spark, "label-rounds")).rstrip("/")
    state = f"{state}/{inputs_key(spark, [table_path(data_dir, 'user_lists')])}"
    labels = vertex_labels(lists, state_dir=state, stop_after=stop_after)
    if labels is None:
        return None
    return labelled_graph(lists, labels)


def run_component_sizes(
    spark: SparkSession, lists_path: str, intermediate: str, output: str
) -> DataFrame:
    """The whole group-size job: adjacency lists in, ``label<TAB>size`` lines out.

    The lists are a Parquet table or ``id,n1,n2,...`` text. They and the labels
    after each round are saved under ``intermediate``, in a folder for this
    state of the input, where a rerun goes on. Lines are in label order.
    """
    lists = _read_lists(spark, lists_path)
    work = f"{intermediate.rstrip('/')}/{inputs_key(spark, [lists_path])}"
    if committed_attempt(spark, f"{work}/graph") is None:
        save_attempt(_adjacency(lists), f"{work}/graph")
    labels = lb.propagate_labels(
        g.vertices(lists), g.arcs(lists), LABEL_ROUNDS, state_dir=work
    )
    return _write_sizes(spark, labels, f"{work}/sizes", output)


def _read_lists(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(USER_LISTS).parquet(path)
    return read_adjacency(spark, path).toDF("user_id", "neighbor_ids")


def _write_sizes(spark: SparkSession, labels: DataFrame, stage: str, output: str) -> DataFrame:
    """Users per label, saved under ``stage`` and written as text in label order."""
    sizes = spark.read.schema("label bigint, size bigint").parquet(
        save_attempt(lb.count_by_label(labels), stage)
    )
    write_key_value(sort_by_key(sizes, "label"), output, ["label"], ["size"])
    return sizes


def component_sizes_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sizes straight from landed adjacency lines.

    Lines whose first field is no id are quarantined; the labelled users are
    written as ``(label,id,List(n1, n2))`` lines and the sizes as
    ``label<TAB>size`` lines.
    """
    work = new_work_dir(spark, "sizes-from-text")
    lists = land_adjacency_lines(spark, data_dir, work).select("user_id", "neighbor_ids")
    labelled = run_vertex_labels(spark, lists, f"{work}/labelled")
    return _write_sizes(spark, labelled, f"{work}/sizes", f"{work}/output")


def membership_changes(lines: DataFrame) -> DataFrame:
    """``(batch, id, old_label, new_label)`` of users whose group a batch changed.

    ``lines`` has ``batch``, ``user_id`` and ``neighbor_ids``; batches count in the
    order of their names, whose list is all that comes to the driver. A batch's
    links join the groups found before it, so only these links are searched for
    components, not the whole graph again.
    """
    spark = lines.sparkSession
    tables = RoundTables(spark, "membership")
    links = tables.save(
        "links",
        lines.select("batch", F.col("user_id").alias("src"), F.explode_outer("neighbor_ids").alias("dst"))
        .select("batch", "src", F.coalesce("dst", "src").alias("dst"))
        .distinct(),
    )
    labels = spark.createDataFrame([], "id bigint, label bigint")
    changes = spark.createDataFrame([], "batch string, id bigint, old_label bigint, new_label bigint")
    for row in links.select("batch").distinct().orderBy("batch").collect():
        new = links.where(F.col("batch") == row["batch"])
        for end in ("src", "dst"):
            known = labels.select(F.col("id").alias(end), "label")
            new = new.join(known, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
        joined = tables.save("joined", new.select("src", "dst"))
        ends = joined.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        groups = tables.save("groups", component_labels(fewer_links(joined), ends))
        moved = groups.where(F.col("id") != F.col("label")).select(F.col("id").alias("old_label"), "label")
        # An id without a group so far stands for itself among the groups.
        state = labels.select("id", F.col("label").alias("old_label"), F.lit(True).alias("known")).unionByName(
            groups.join(labels, "id", "left_anti").select("id", F.col("id").alias("old_label"), F.lit(False).alias("known"))
        )
        state = tables.save(
            f"state-{row['batch']}",
            state.join(small_side(moved, moved.count()), "old_label", "left").select(
                "id", "known", "old_label", F.coalesce("label", "old_label").alias("new_label")
            ),
        )
        labels = state.select("id", F.col("new_label").alias("label"))
        changes = changes.unionByName(
            state.where(F.col("known") & (F.col("old_label") != F.col("new_label"))).select(
                F.lit(row["batch"]).alias("batch"), "id", "old_label", "new_label"
            )
        )
    return changes


def component_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose connected group changed from one landed batch of adjacency
    lines to the next, with the group before and after."""
    batch = F.regexp_extract("path", "landing/graph/([^/]+)/", 1)
    return membership_changes(land_adjacency_lines(spark, data_dir).withColumn("batch", batch))


def user_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every listed user: a listing by an influential user counts
    for more. Scores sum to 1."""
    lists = _lists(spark, data_dir)
    return rank_vertices(g.vertices(lists), g.internal_arcs(lists).where("src <> dst"))


def component_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users carrying each label after five rounds."""
    work = new_work_dir(spark, "component-sizes")
    return run_component_sizes(
        spark, table_path(data_dir, "user_lists"), f"{work}/intermediate", f"{work}/output"
    )


def neighbor_labels(lists: DataFrame) -> DataFrame:
    return lb.propagate_neighbor_labels(g.arcs(lists), LABEL_ROUNDS)


def neighbor_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-only labelling: surviving users and their labels."""
    return neighbor_labels(_lists(spark, data_dir)).select("label", "id")


def neighbor_component_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving users per label of the neighbour-only labelling; also writes
    ``(label,size)`` lines."""
    sizes = snapshot(
        lb.count_by_label(neighbor_labels(_lists(spark, data_dir))),
        new_work_dir(spark, "neighbor-sizes"),
        "sizes",
    )
    write_tuples(sort_by_key(sizes, "label"), f"{new_work_dir(spark, 'neighbor-sizes-out')}/output")
    return sizes


def friend_links(lists: DataFrame) -> DataFrame:
    """Links between listed users in both directions, self-links removed."""
    return g.symmetrize(g.internal_arcs(lists))


def friend_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-round group sizes on the graph made undirected."""
    lists = _lists(spark, data_dir)
    listed = lists.agg(F.sum(F.size("neighbor_ids"))).first()[0] or 0
    links = deal(friend_links(lists), 2 * listed, "src")
    labels = lb.propagate_labels(g.vertices(lists), links, LABEL_ROUNDS)
    return lb.count_by_label(labels)


def user_components(lists: DataFrame) -> DataFrame:
    """``(id, label)``: connected groups of listed users, any number of hops."""
    return component_labels(fewer_links(g.internal_arcs(lists)), g.vertices(lists))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user labelled with the smallest id of its connected group."""
    return user_components(_lists(spark, data_dir)).select("id", "label")


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many connected groups have each size."""
    sizes = lb.count_by_label(user_components(_lists(spark, data_dir)))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("groups"))


def largest_components(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` largest connected groups, ranked by size then label."""
    sizes = lb.count_by_label(user_components(_lists(spark, data_dir)))
    return g.ranked(sizes, [F.col("size").desc(), F.col("label").asc()], top).select(
        "rank", "label", "size"
    )


def label_changes_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round 0-5: users whose label changed and distinct labels left."""
    lists = _lists(spark, data_dir)
    parts: list[DataFrame] = []

    def record(k: int, labels: DataFrame, changed: DataFrame, n_changed: int) -> None:
        parts.append(
            labels.agg(F.count_distinct("label").alias("labels")).select(
                F.lit(k).alias("round"), F.lit(n_changed).cast("bigint").alias("changed"),
                "labels",
            )
        )

    vertex_labels(lists, on_round=record)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return cut(out).select("round", "changed", "labels")


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(src, dst)`` row per listed neighbour."""
    return g.adjacency_to_edges(_lists(spark, data_dir))


def merge_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged, sorted neighbour list per user with its line count; also
    saved as a table."""
    merged = g.merge_adjacency(_lists(spark, data_dir))
    return snapshot(merged, new_work_dir(spark, "merged-lists"), "adjacency")


def dangling_neighbor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ids without a line of their own, with arc and lister counts."""
    return g.dangling_neighbors(_lists(spark, data_dir))


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed link in both directions once, dangling ids included."""
    return g.symmetrize(g.arcs(_lists(spark, data_dir)))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per out-degree (distinct other ids listed)."""
    return g.degree_distribution(_lists(spark, data_dir))


def top_followed_users(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` ids listed by the most distinct other users."""
    f = g.followers(_lists(spark, data_dir))
    return g.ranked(f, [F.col("followers").desc(), F.col("id").asc()], top).select(
        "rank", "id", "followers"
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids mentioned anywhere (0.5% rsd)."""
    ids = g.mentioned_ids(_lists(spark, data_dir))
    return ids.agg(F.approx_count_distinct("id", 0.005).cast("double").alias("est_users"))


DEGREE_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate out-degree quantiles (Greenwald-Khanna, rank error 1e-4)."""
    degrees = g.out_degrees(_lists(spark, data_dir))
    qs = degrees.agg(F.percentile_approx("degree", DEGREE_QUANTILES, 10000).alias("d"))
    return qs.select(
        F.posexplode("d").alias("_p", "degree")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in DEGREE_QUANTILES]), F.col("_p") + 1).alias("q"),
        F.col("degree").cast("bigint").alias("degree"),
    )


def approx_in_degree_heavy_hitters(
    spark: SparkSession, data_dir: str, support: float = 0.001
) -> DataFrame:
    """Ids listed at least ``support`` of all list elements, with counts.

    Counting is exact (map-side partial counts, then one shuffle of one row
    per id and partition); only the threshold needs the total, one scalar.
    """
    listed = g.adjacency_to_edges(_lists(spark, data_dir)).select(F.col("dst").alias("id"))
    counts = cut(listed.groupBy("id").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(support * total))


def hop_distances_from_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest arcs from the smallest user id to every id it reaches."""
    lists = _lists(spark, data_dir)
    start = lists.agg(F.min("user_id")).first()[0]
    if start is None:
        return spark.createDataFrame([], "id bigint, hops bigint")
    return breadth_first(g.arcs(lists), start)


def breadth_first(arcs: DataFrame, start: int) -> DataFrame:
    """``(id, hops)`` of every id reachable from ``start`` along arcs.

    Each round expands only the ids reached in the previous round.
    """
    spark = arcs.sparkSession
    arcs = cut(arcs.select("src", "dst"))
    hot_senders = cut(hot_keys(arcs, "src"))
    visited = cut(spark.range(1).select(F.lit(start).cast("bigint").alias("id"),
                                        F.lit(0).cast("bigint").alias("hops")))
    frontier, rows, k = visited, 1, 0
    while rows > 0:
        k += 1
        step = frontier.select(F.col("id").alias("src"))
        reached = (
            join_frontier(arcs, step, "src", rows, hot_senders, 8)
            .select(F.col("dst").alias("id"))
            .distinct()
        )
        frontier = cut(
            reached.join(visited.select("id"), "id", "left_anti").select(
                "id", F.lit(k).cast("bigint").alias("hops")
            )
        )
        rows = frontier.count()
        if rows:
            visited = cut(visited.unionByName(frontier))
    return visited


# --- reference SQL (DuckDB dialect) ------------------------------------------
# Each label round is unrolled as one materialised step, exactly as the jobs
# define them; the tests compare the Spark results with these statements.

_VERTICES_SQL = "SELECT DISTINCT user_id AS id FROM user_lists"
_ARCS_SQL = (
    "SELECT DISTINCT src, dst FROM "
    "(SELECT user_id AS src, UNNEST(neighbor_ids) AS dst FROM user_lists) t"
)
_INTERNAL_ARCS_SQL = f"SELECT src, dst FROM ({_ARCS_SQL}) a WHERE dst IN ({_VERTICES_SQL})"
_FRIEND_LINKS_SQL = (
    f"SELECT src, dst FROM ({_INTERNAL_ARCS_SQL}) x WHERE src <> dst "
    f"UNION SELECT dst, src FROM ({_INTERNAL_ARCS_SQL}) y WHERE src <> dst"
)
_ADJACENCY_SQL = (
    "SELECT user_id AS id, list_sort(list_distinct(flatten(list(neighbor_ids)))) AS adjacent "
    "FROM user_lists GROUP BY user_id"
)


def _label_rounds_sql(arcs_sql: str, rounds: int) -> str:
    steps = [
        f"v AS MATERIALIZED ({_VERTICES_SQL})",
        f"a AS MATERIALIZED ({arcs_sql})",
        "l0 AS MATERIALIZED (SELECT id, id AS label FROM v)",
    ]
    for k in range(1, rounds + 1):
        p = f"l{k - 1}"
        steps.append(
            f"l{k} AS MATERIALIZED (SELECT id, MIN(label) AS label FROM ("
            f"SELECT id, label FROM {p} UNION ALL "
            f"SELECT a.dst AS id, {p}.label FROM a JOIN {p} ON a.src = {p}.id) m GROUP BY id)"
        )
    return "WITH " + ",\n".join(steps)


def _neighbor_rounds_sql(rounds: int) -> str:
    steps = [
        f"a AS MATERIALIZED ({_ARCS_SQL})",
        "s1 AS MATERIALIZED (SELECT src AS id, LEAST(src, MIN(dst)) AS label FROM a GROUP BY src)",
    ]
    for k in range(2, rounds + 1):
        p = f"s{k - 1}"
        steps.append(
            f"s{k} AS MATERIALIZED (SELECT a.dst AS id, MIN({p}.label) AS label "
            f"FROM a JOIN {p} ON a.src = {p}.id "
            f"WHERE a.dst IN (SELECT id FROM {p}) GROUP BY a.dst)"
        )
    return "WITH " + ",\n".join(steps)


VERTEX_LABELS_SQL = (
    _label_rounds_sql(_INTERNAL_ARCS_SQL, LABEL_ROUNDS)
    + f",\nadj AS ({_ADJACENCY_SQL})\n"
    + "SELECT l5.label, l5.id, adj.adjacent FROM l5 JOIN adj ON adj.id = l5.id"
)

COMPONENT_SIZES_SQL = (
    _label_rounds_sql(_INTERNAL_ARCS_SQL, LABEL_ROUNDS)
    + "\nSELECT label, COUNT(*) AS size FROM l5 GROUP BY label"
)

FRIEND_GROUP_SIZES_SQL = (
    _label_rounds_sql(_FRIEND_LINKS_SQL, LABEL_ROUNDS)
    + "\nSELECT label, COUNT(*) AS size FROM l5 GROUP BY label"
)

NEIGHBOR_LABELS_SQL = _neighbor_rounds_sql(LABEL_ROUNDS) + "\nSELECT label, id FROM s5"

NEIGHBOR_COMPONENT_SIZES_SQL = (
    _neighbor_rounds_sql(LABEL_ROUNDS) + "\nSELECT label, COUNT(*) AS size FROM s5 GROUP BY label"
)

LABEL_CHANGES_SQL = (
    _label_rounds_sql(_INTERNAL_ARCS_SQL, LABEL_ROUNDS)
    + ",\nper_round AS ("
    + " UNION ALL ".join(
        [
            "SELECT 0 AS round, 0::BIGINT AS changed, COUNT(DISTINCT label) AS labels FROM l0"
        ]
        + [
            f"SELECT {k}, (SELECT COUNT(*) FROM l{k} JOIN l{k - 1} USING (id) "
            f"WHERE l{k}.label <> l{k - 1}.label), COUNT(DISTINCT label) FROM l{k}"
            for k in range(1, LABEL_ROUNDS + 1)
        ]
    )
    + ")\nSELECT CAST(round AS INTEGER) AS round, changed, labels FROM per_round"
)

# Connected groups: a recursive walk keyed by vertex that keeps, per vertex,
# the smallest id reaching it over links in either direction.
USER_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
  SELECT src, dst FROM ({_INTERNAL_ARCS_SQL}) x WHERE src <> dst
  UNION SELECT dst, src FROM ({_INTERNAL_ARCS_SQL}) y WHERE src <> dst
),
cc(id, label) USING KEY (id) AS (
  SELECT id, id FROM ({_VERTICES_SQL}) v
  UNION
  SELECT l.dst, MIN(cc.label) FROM cc JOIN links l ON l.src = cc.id
  JOIN recurring.cc r ON r.id = l.dst
  WHERE cc.label < r.label
  GROUP BY l.dst
)
"""

CONNECTED_COMPONENTS_SQL = USER_COMPONENTS_SQL + "SELECT id, label FROM cc"

COMPONENT_SIZE_HISTOGRAM_SQL = (
    USER_COMPONENTS_SQL
    + "SELECT size, COUNT(*) AS groups FROM "
    + "(SELECT label, COUNT(*) AS size FROM cc GROUP BY label) s GROUP BY size"
)

LARGEST_COMPONENTS_SQL = (
    USER_COMPONENTS_SQL
    + "SELECT CAST(ROW_NUMBER() OVER (ORDER BY size DESC, label) AS INTEGER) AS rank, label, size "
    + "FROM (SELECT label, COUNT(*) AS size FROM cc GROUP BY label) s "
    + "ORDER BY size DESC, label LIMIT 10"
)

ADJACENCY_TO_EDGES_SQL = "SELECT user_id AS src, UNNEST(neighbor_ids) AS dst FROM user_lists"

MERGED_ADJACENCY_SQL = (
    "SELECT user_id, list_sort(list_distinct(flatten(list(neighbor_ids)))) AS neighbor_ids, "
    "COUNT(*) AS lines FROM user_lists GROUP BY user_id"
)

DANGLING_NEIGHBORS_SQL = f"""
SELECT dst AS id, COUNT(*) AS arcs, COUNT(DISTINCT src) AS listers
FROM ({ADJACENCY_TO_EDGES_SQL}) e
WHERE dst NOT IN ({_VERTICES_SQL})
GROUP BY dst
"""

SYMMETRIC_EDGES_SQL = (
    f"SELECT src, dst FROM ({_ARCS_SQL}) x WHERE src <> dst "
    f"UNION SELECT dst, src FROM ({_ARCS_SQL}) y WHERE src <> dst"
)

DEGREE_DISTRIBUTION_SQL = f"""
SELECT COALESCE(d.degree, 0) AS out_degree, COUNT(*) AS users
FROM ({_VERTICES_SQL}) v
LEFT JOIN (SELECT src, COUNT(*) AS degree FROM ({_ARCS_SQL}) a WHERE src <> dst GROUP BY src) d
  ON d.src = v.id
GROUP BY 1
"""

TOP_FOLLOWED_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY followers DESC, id) AS INTEGER) AS rank, id, followers
FROM (SELECT dst AS id, COUNT(*) AS followers FROM ({_ARCS_SQL}) a WHERE src <> dst GROUP BY dst) f
ORDER BY followers DESC, id LIMIT 20
"""

HOP_DISTANCES_SQL = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({_ARCS_SQL}),
bfs(id, hops) USING KEY (id) AS (
  SELECT MIN(user_id), 0::BIGINT FROM user_lists
  UNION
  SELECT a.dst, MIN(b.hops) + 1 FROM bfs b JOIN arcs a ON a.src = b.id
  LEFT JOIN recurring.bfs r ON r.id = a.dst
  WHERE r.id IS NULL OR b.hops + 1 < r.hops
  GROUP BY a.dst
)
SELECT id, hops FROM bfs
"""
