import os

import pytest

from meshwork.plans import graphs as jobs
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.vertex_labels_job, jobs.VERTEX_LABELS_SQL),
    (jobs.component_sizes_job, jobs.COMPONENT_SIZES_SQL),
    (jobs.friend_group_sizes, jobs.FRIEND_GROUP_SIZES_SQL),
    (jobs.neighbor_labels_job, jobs.NEIGHBOR_LABELS_SQL),
    (jobs.neighbor_component_sizes_job, jobs.NEIGHBOR_COMPONENT_SIZES_SQL),
    (jobs.label_changes_by_round, jobs.LABEL_CHANGES_SQL),
    (jobs.connected_components, jobs.CONNECTED_COMPONENTS_SQL),
    (jobs.component_size_histogram, jobs.COMPONENT_SIZE_HISTOGRAM_SQL),
    (jobs.largest_components, jobs.LARGEST_COMPONENTS_SQL),
    (jobs.adjacency_to_edges, jobs.ADJACENCY_TO_EDGES_SQL),
    (jobs.merge_adjacency_lines, jobs.MERGED_ADJACENCY_SQL),
    (jobs.dangling_neighbor_report, jobs.DANGLING_NEIGHBORS_SQL),
    (jobs.symmetrize_edges, jobs.SYMMETRIC_EDGES_SQL),
    (jobs.degree_distribution, jobs.DEGREE_DISTRIBUTION_SQL),
    (jobs.top_followed_users, jobs.TOP_FOLLOWED_SQL),
    (jobs.hop_distances_from_user, jobs.HOP_DISTANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(sf_small, sql))


@pytest.mark.parametrize("job,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(odd, sql))


def test_membership_changes_follow_the_batches(spark):
    rows = [
        ("b1", 5, [6]), ("b1", 8, [9, 9]), ("b1", 20, []), ("b1", 30, None),
        ("b2", 6, [9]), ("b2", 40, [41]), ("b2", 5, [6]),
        ("b3", 9, [2]), ("b3", 20, [7]), ("b3", 30, [31]),
    ]
    lines = spark.createDataFrame(rows, "batch string, user_id long, neighbor_ids array<long>")
    found = {tuple(r) for r in jobs.membership_changes(lines).collect()}
    assert found == {("b2", 8, 8, 5), ("b2", 9, 8, 5), *(("b3", k, 5, 2) for k in (5, 6, 8, 9)), ("b3", 20, 20, 7)}
