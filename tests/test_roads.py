import os

import pytest

from meshwork.plans import roads as jobs
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.bounded_shortest_paths_job, jobs.BOUNDED_DISTANCES_SQL),
    (jobs.bounded_distances_by_round, jobs.BOUNDED_BY_ROUND_SQL),
    (jobs.shortest_paths_from_source, jobs.SHORTEST_PATHS_SQL),
    (jobs.multi_source_shortest_paths, jobs.MULTI_SOURCE_SQL),
    (jobs.hub_to_hub_distances, jobs.HUB_TO_HUB_SQL),
    (jobs.shortest_paths_with_city_names, jobs.CITY_NAMES_SQL),
    (jobs.reached_cities_by_state, jobs.REACHED_BY_STATE_SQL),
    (jobs.unreachable_cities, jobs.UNREACHABLE_SQL),
    (jobs.road_components, jobs.ROAD_COMPONENTS_SQL),
    (jobs.dedupe_road_edges, jobs.CHEAPEST_ROADS_SQL),
    (jobs.road_degree_by_city, jobs.ROAD_DEGREE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(sf_small, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(odd, sql))
