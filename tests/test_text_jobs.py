"""Whole jobs run on comma-separated text inputs, checking output order and format."""

import datetime as dt
import glob
import os

from meshwork.plans import graphs, roads


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def _lines(spark, path):
    # part files of an ordered write hold consecutive ranges; read them in name order
    files = sorted(
        os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")
    )
    out = []
    for f in files:
        with open(f) as fh:
            out.extend(line.rstrip("\n") for line in fh if line.strip())
    return out


M_TEXT = ["0,0,5", "0,1,-3", "0,2,-1", "1,0,3", "1,1,-2", "1,2,4", "2,0,1", "2,2,6",
          "3,0,-4", "3,1,2", "3,2,7"]
N_TEXT = ["0,0,5", "0,1,-3", "0,2,-1", "1,0,3", "1,1,8", "1,2,-2", "2,0,9", "2,1,4"]


def test_bounded_distance_job_on_text(spark, scratch_dir):
    edges = _write(scratch_dir, "g.txt", ["0,2,1", "0,5,2", "0,6,3", "1,3,0", "1,1,2", "2,2,3",
                                           "3,3,2", "4,1,3"])
    out = os.path.join(scratch_dir, "out")
    roads.run_bounded_shortest_paths(spark, edges, out)
    assert _lines(spark, out) == ["(0,0)", "(1,2)", "(2,3)", "(3,5)"]


def test_group_size_job_writes_sorted_key_value_lines(spark, scratch_dir):
    # ten links listed both ways over vertices 0 to 9 (vertex 10 left out)
    pairs = [(0, 8), (0, 9), (1, 3), (1, 4), (1, 6), (2, 3), (2, 4), (5, 6), (6, 7)]
    adj = {v: [] for v in range(10)}
    for a, b in pairs:
        adj[a].append(b)
        adj[b].append(a)
    lists = spark.createDataFrame(list(adj.items()), "user_id bigint, neighbor_ids array<bigint>")
    path = os.path.join(scratch_dir, "user_lists.parquet")
    lists.write.parquet(path)
    out = os.path.join(scratch_dir, "out")
    sizes = graphs.run_component_sizes(spark, path, os.path.join(scratch_dir, "rounds"), out)
    assert sorted(sizes.collect()) == [(0, 3), (1, 7)]
    assert _lines(spark, out) == ["0\t3", "1\t7"]
    saved = glob.glob(os.path.join(scratch_dir, "rounds", "*", "round=*", "*", "_SUCCESS"))
    assert len(saved) == 6
    text = os.path.join(scratch_dir, "lists")
    spark.createDataFrame([(f"{v}," + ",".join(map(str, n)),) for v, n in adj.items()], "line string").write.text(text)
    sizes = graphs.run_component_sizes(spark, text, os.path.join(scratch_dir, "rounds"), f"{out}-text")
    assert sorted(sizes.collect()) == [(0, 3), (1, 7)]


def test_group_sizes_from_landed_lines(spark, scratch_dir):
    # Invented lines: one delivered twice, one damaged, one that ends at a bad id.
    lines = ["1,2", "2, 1 ,3,", "3,2", "7,8,x,1", "8", "x,1", " ", "9,50"]
    when = dt.datetime(2026, 1, 5)
    rows = [("landing/graph/batch-0000/part-0.csv", k, line, when, when) for k, line in enumerate(lines, 1)]
    schema = "path string, line_no bigint, line string, file_time timestamp, arrived_at timestamp"
    spark.createDataFrame([*rows, rows[0]], schema).write.parquet(f"{scratch_dir}/raw_lines.parquet")
    sizes = graphs.component_sizes_from_text(spark, scratch_dir)
    assert sorted(sizes.collect()) == [(1, 3), (7, 2), (9, 1)]
