"""Distance jobs over weighted directed roads (``road_edges``) and ``cities``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import paths as sp
from meshwork.operators.components import component_labels
from meshwork.operators.iterate import cut
from meshwork.operators.relational import sort_by_key
from meshwork.operators.routes import shortest_routes
from meshwork.operators.spanning import cheapest_network
from meshwork.schemas import ROAD_EDGES
from meshwork.session import new_work_dir
from meshwork.sources.tables import read_table, table_path
from meshwork.sources.text import read_weighted_edges, snapshot, write_tuples

SOURCE_CITY = 0
# Hub cities: the ids 0 to 11.
HUB_IDS = list(range(12))
BOUNDED_ROUNDS = 4


def _roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_edges")


def _read_roads(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(ROAD_EDGES).parquet(path)
    return read_weighted_edges(spark, path)


def run_bounded_shortest_paths(spark: SparkSession, edges_path: str, output: str) -> DataFrame:
    """The whole bounded distance job: four relaxation rounds from city 0,
    reached cities only, written as ``(id,dist)`` lines ordered by id."""
    state = sp.bounded_shortest_paths(_read_roads(spark, edges_path), SOURCE_CITY, BOUNDED_ROUNDS)
    reached = snapshot(sp.filter_reached(state), new_work_dir(spark, "bounded"), "distances")
    write_tuples(sort_by_key(reached, "id"), output)
    return reached


def bounded_shortest_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances from city 0 after exactly four rounds, reached cities only."""
    work = new_work_dir(spark, "bounded-out")
    return run_bounded_shortest_paths(spark, table_path(data_dir, "road_edges"), f"{work}/output")


def bounded_distances_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-round state after every round, unreached entries included."""
    states: list[DataFrame] = []

    def record(k: int, state: DataFrame) -> None:
        states.append(state.select(F.lit(k).cast("int").alias("round"), "id", "dist"))

    sp.bounded_shortest_paths(_roads(spark, data_dir), SOURCE_CITY, BOUNDED_ROUNDS, on_round=record)
    out = states[0]
    for s in states[1:]:
        out = out.unionByName(s)
    return cut(out)


def _sources(roads: DataFrame, ids: list[int]) -> DataFrame:
    return roads.sparkSession.createDataFrame([(i,) for i in ids], "source bigint")


def distances_from(roads: DataFrame, source: int = SOURCE_CITY) -> DataFrame:
    """Exact ``(id, dist)`` from one city."""
    return sp.shortest_paths(roads, _sources(roads, [source])).select("id", "dist")


def shortest_paths_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least total weight from city 0 to every city it reaches."""
    return distances_from(_roads(spark, data_dir))


def multi_source_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distances from every hub city to every city it reaches."""
    roads = _roads(spark, data_dir)
    return sp.shortest_paths(roads, _sources(roads, HUB_IDS)).select("source", "id", "dist")


def shortest_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest route, city by city, from city 0 to every city it reaches."""
    return shortest_routes(_roads(spark, data_dir), SOURCE_CITY)


def cheapest_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest roads that keep every city connected to all that it is
    connected to now, for deciding which roads to keep up."""
    return cheapest_network(_roads(spark, data_dir))


def hub_to_hub_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance table between different hub cities over the whole network."""
    roads = _roads(spark, data_dir)
    d = sp.shortest_paths(roads, _sources(roads, HUB_IDS))
    return d.where(F.col("id").isin(HUB_IDS) & (F.col("id") != F.col("source"))).select(
        "source", F.col("id").alias("target"), "dist"
    )


def shortest_paths_with_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances from city 0 with each reached city's name and state."""
    d = distances_from(_roads(spark, data_dir))
    cities = read_table(spark, data_dir, "cities").select(
        F.col("city_id").alias("id"), "name", "state"
    )
    return d.join(cities, "id", "left").select(
        F.col("id").alias("city_id"), "name", "state", "dist"
    )


def reached_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: listed cities, how many are reachable from city 0, and the
    largest distance among them."""
    d = distances_from(_roads(spark, data_dir)).withColumnRenamed("id", "city_id")
    cities = read_table(spark, data_dir, "cities").select("city_id", "state")
    return (
        cities.join(d, "city_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("cities"),
            F.count("dist").alias("reached"),
            F.max("dist").alias("max_dist"),
        )
    )


def unreachable_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed cities that no road path from city 0 reaches."""
    d = distances_from(_roads(spark, data_dir)).select(F.col("id").alias("city_id"))
    cities = read_table(spark, data_dir, "cities").select("city_id", "name")
    return cities.join(d, "city_id", "left_anti")


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities connected by roads in either direction, labelled by the
    smallest city id of their group."""
    return component_labels(_roads(spark, data_dir).select("src", "dst")).select("id", "label")


def dedupe_road_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cheapest road per ordered city pair, with the number of rows."""
    return sp.cheapest_roads(_roads(spark, data_dir)).select("src", "dst", "weight", "routes")


def road_degree_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road load per city: roads leaving and entering it (rows, repeats
    included) and the cheapest and total weight of the roads leaving it.
    Flags hub cities before the distance jobs run; one shuffle by city."""
    roads = _roads(spark, data_dir)
    ends = roads.select(
        F.col("src").alias("id"), F.lit(1).alias("_out"), F.lit(0).alias("_in"), "weight"
    ).unionByName(
        roads.select(
            F.col("dst").alias("id"), F.lit(0).alias("_out"), F.lit(1).alias("_in"),
            F.lit(None).cast("bigint").alias("weight"),
        )
    )
    return ends.groupBy("id").agg(
        F.sum("_out").cast("bigint").alias("out_roads"),
        F.sum("_in").cast("bigint").alias("in_roads"),
        F.min("weight").alias("min_out_weight"),
        F.sum("weight").alias("total_out_weight"),
    )


DISTANCE_QUANTILES = [0.5, 0.9, 0.99]


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the exact distance from city 0 over the other
    cities it reaches (rank error 1e-4)."""
    d = distances_from(_roads(spark, data_dir)).where(F.col("id") != F.lit(SOURCE_CITY))
    qs = d.agg(F.percentile_approx("dist", DISTANCE_QUANTILES, 10000).alias("d"))
    return qs.select(F.posexplode("d").alias("_p", "dist")).select(
        F.element_at(F.array(*[F.lit(q) for q in DISTANCE_QUANTILES]), F.col("_p") + 1).alias("q"),
        F.col("dist").cast("bigint").alias("dist"),
    )


# --- reference SQL (DuckDB dialect) ------------------------------------------


def _bounded_sql(rounds: int) -> str:
    steps = [
        "r AS MATERIALIZED (SELECT src, dst, MIN(weight) AS weight FROM road_edges GROUP BY src, dst)",
        "d0 AS MATERIALIZED (SELECT DISTINCT dst AS id, "
        "CASE WHEN dst = 0 THEN 0 ELSE 1000000 END::BIGINT AS dist FROM road_edges)",
    ]
    for k in range(1, rounds + 1):
        p = f"d{k - 1}"
        steps.append(
            f"d{k} AS MATERIALIZED (SELECT r.dst AS id, MIN(LEAST(s.dist + r.weight, t.dist)) AS dist "
            f"FROM r JOIN {p} s ON s.id = r.src JOIN {p} t ON t.id = r.dst GROUP BY r.dst)"
        )
    return "WITH " + ",\n".join(steps)


BOUNDED_DISTANCES_SQL = _bounded_sql(BOUNDED_ROUNDS) + "\nSELECT id, dist FROM d4 WHERE dist <> 1000000"

BOUNDED_BY_ROUND_SQL = (
    _bounded_sql(BOUNDED_ROUNDS)
    + "\n"
    + " UNION ALL ".join(
        f"SELECT CAST({k} AS INTEGER) AS round, id, dist FROM d{k}"
        for k in range(1, BOUNDED_ROUNDS + 1)
    )
)


def _exact_sql(sources: str) -> str:
    return f"""
WITH RECURSIVE r AS MATERIALIZED (
  SELECT src, dst, MIN(weight) AS weight FROM road_edges GROUP BY src, dst
),
sp(source, id, dist) USING KEY (source, id) AS (
  SELECT id, id, 0::BIGINT FROM (SELECT src AS id FROM road_edges UNION SELECT dst FROM road_edges) v
  WHERE id IN ({sources})
  UNION
  SELECT s.source, r.dst, MIN(s.dist + r.weight) FROM sp s JOIN r ON r.src = s.id
  LEFT JOIN recurring.sp o ON o.source = s.source AND o.id = r.dst
  WHERE o.id IS NULL OR s.dist + r.weight < o.dist
  GROUP BY s.source, r.dst
)
"""


EXACT_FROM_SOURCE_SQL = _exact_sql("0")
EXACT_FROM_HUBS_SQL = _exact_sql(", ".join(str(h) for h in HUB_IDS))

SHORTEST_PATHS_SQL = EXACT_FROM_SOURCE_SQL + "SELECT id, dist FROM sp"
MULTI_SOURCE_SQL = EXACT_FROM_HUBS_SQL + "SELECT source, id, dist FROM sp"
HUB_TO_HUB_SQL = (
    EXACT_FROM_HUBS_SQL
    + "SELECT source, id AS target, dist FROM sp WHERE id BETWEEN 0 AND 11 AND id <> source"
)
CITY_NAMES_SQL = (
    EXACT_FROM_SOURCE_SQL
    + "SELECT sp.id AS city_id, c.name, c.state, sp.dist FROM sp LEFT JOIN cities c ON c.city_id = sp.id"
)
REACHED_BY_STATE_SQL = (
    EXACT_FROM_SOURCE_SQL
    + "SELECT c.state, COUNT(*) AS cities, COUNT(sp.dist) AS reached, MAX(sp.dist) AS max_dist "
    + "FROM cities c LEFT JOIN sp ON sp.id = c.city_id GROUP BY c.state"
)
UNREACHABLE_SQL = (
    EXACT_FROM_SOURCE_SQL
    + "SELECT c.city_id, c.name FROM cities c WHERE c.city_id NOT IN (SELECT id FROM sp)"
)
ROAD_COMPONENTS_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
  SELECT src, dst FROM road_edges WHERE src <> dst UNION SELECT dst, src FROM road_edges WHERE src <> dst
),
cc(id, label) USING KEY (id) AS (
  SELECT id, id FROM (SELECT src AS id FROM road_edges UNION SELECT dst FROM road_edges) v
  UNION
  SELECT l.dst, MIN(cc.label) FROM cc JOIN links l ON l.src = cc.id
  JOIN recurring.cc r ON r.id = l.dst
  WHERE cc.label < r.label
  GROUP BY l.dst
)
SELECT id, label FROM cc
"""
CHEAPEST_ROADS_SQL = (
    "SELECT src, dst, MIN(weight) AS weight, COUNT(*) AS routes FROM road_edges GROUP BY src, dst"
)

ROAD_DEGREE_SQL = """
SELECT id, CAST(SUM(o) AS BIGINT) AS out_roads, CAST(SUM(i) AS BIGINT) AS in_roads,
       MIN(w) AS min_out_weight, CAST(SUM(w) AS BIGINT) AS total_out_weight
FROM (SELECT src AS id, 1 AS o, 0 AS i, weight AS w FROM road_edges
      UNION ALL SELECT dst, 0, 1, CAST(NULL AS BIGINT) FROM road_edges) t
GROUP BY id
"""
