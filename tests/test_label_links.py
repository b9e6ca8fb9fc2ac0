"""Links to users without a line of their own change no label and need no join to drop them."""

import pytest

from meshwork.operators import graph as g
from meshwork.plans import graphs

LISTS = [(1, [2, 99]), (2, [3]), (3, [0]), (5, [99]), (6, [5, 99])]
LABELS = {(1, 1), (1, 2), (1, 3), (5, 5), (6, 6)}


def _labels(df):
    return {(r.label, r.id) for r in df.collect()}


def _rows(df):
    return {tuple(r) for r in df.collect()}


JOBS = {
    "vertex_labels_job": (_labels, LABELS),
    "resumable_vertex_labels": (_labels, LABELS),
    "label_changes_by_round": (_rows, {(0, 0, 5), (1, 2, 4), (2, 1, 3), (3, 0, 3), (4, 0, 3), (5, 0, 3)}),
    "component_sizes_job": (_rows, {(1, 3), (5, 1), (6, 1)}),
}


@pytest.mark.parametrize("job", JOBS)
def test_unlisted_users_pass_no_labels(spark, scratch_dir, monkeypatch, job):
    monkeypatch.delattr(g, "internal_arcs")
    lists = spark.createDataFrame(LISTS, "user_id bigint, neighbor_ids array<bigint>")
    lists.write.parquet(f"{scratch_dir}/user_lists.parquet")
    rows, wanted = JOBS[job]
    assert rows(getattr(graphs, job)(spark, scratch_dir)) == wanted
