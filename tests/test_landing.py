import datetime
import os
from collections import Counter

import pytest

from meshwork.plans import landing as jobs
from tests import landing_reference as ref
from tests.helpers import assert_same_rows, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines(data_dir):
    return ref.distinct_lines(data_dir)


def test_land_matrix_lines(spark, data_dir, lines):
    expected = []
    for path, no, line, ds in lines:
        if ds in ("matrix-m", "matrix-n"):
            f = ref.fields(line)
            if ref.reason(ds, f) == "ok":
                expected.append(("M" if ds == "matrix-m" else "N", path, no, int(f[0]), int(f[1]), float(f[2])))
    assert_same_rows(spark_rows(jobs.land_matrix_lines(spark, data_dir)), expected)


def test_land_matrix_lines_rerun_adds_nothing(spark, sf_tiny, scratch_dir):
    first = jobs.land_matrix_lines(spark, sf_tiny, work_dir=scratch_dir).count()
    again = jobs.land_matrix_lines(spark, sf_tiny, work_dir=scratch_dir).count()
    assert first == again > 0
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    assert quarantined > 0


def test_strict_matrix_read_fails_on_malformed(spark, data_dir):
    with pytest.raises(ValueError, match="malformed matrix line landing/matrix-"):
        jobs.strict_matrix_read(spark, data_dir)


def test_lenient_matrix_lines(spark, data_dir, lines):
    expected = []
    for path, no, line, ds in lines:
        if ds in ("matrix-m", "matrix-n"):
            f = ref.fields(line)
            if not f:
                continue
            i = f[0] if len(f) > 0 and f[0] != "" else None
            j = f[1] if len(f) > 1 and f[1] != "" else None
            v = float(f[2]) if len(f) > 2 and ref.is_dec(f[2]) else None
            expected.append(("M" if ds == "matrix-m" else "N", path, no, i, j, v))
    assert_same_rows(spark_rows(jobs.lenient_matrix_lines(spark, data_dir)), expected)


def test_land_adjacency_lines(spark, data_dir, lines):
    expected = []
    for path, no, line, ds in lines:
        if ds == "graph":
            f = ref.fields(line)
            if ref.reason(ds, f) != "ok":
                continue
            ids, cut = [], False
            for t in f[1:]:
                if not ref.is_int(t):
                    cut = True
                    break
                ids.append(int(t))
            expected.append((path, no, int(f[0]), ids, cut))
    assert_same_rows(spark_rows(jobs.land_adjacency_lines(spark, data_dir)), expected)


def test_land_road_lines(spark, data_dir, lines):
    expected = []
    for path, no, line, ds in lines:
        if ds == "roads":
            f = ref.fields(line)
            if ref.reason(ds, f) == "ok":
                expected.append((path, no, int(f[0]), int(f[1]), int(f[2])))
    assert_same_rows(spark_rows(jobs.land_road_lines(spark, data_dir)), expected)


def test_land_record_lines(spark, data_dir, lines):
    expected = []
    for path, no, line, ds in lines:
        if ds in ("employees", "departments"):
            f = ref.fields(line)
            if ref.reason(ds, f) == "ok":
                address = f[2] if ds == "employees" else None
                expected.append((ds, path, no, f[0], int(f[1]), address))
    assert_same_rows(spark_rows(jobs.land_record_lines(spark, data_dir)), expected)


def test_quarantine_report(spark, data_dir, lines):
    counts = Counter((ds, ref.reason(ds, ref.fields(line))) for _, _, line, ds in lines)
    expected = [(ds, r, n) for (ds, r), n in counts.items()]
    assert_same_rows(spark_rows(jobs.quarantine_report(spark, data_dir)), expected)


def test_dedupe_and_late_arrivals_match_sql(spark, data_dir):
    assert_same_rows(
        spark_rows(jobs.dedupe_redelivered_lines(spark, data_dir)),
        duck_rows(data_dir, jobs.FIRST_DELIVERIES_SQL),
    )
    assert_same_rows(
        spark_rows(jobs.late_arrivals_by_dataset(spark, data_dir)),
        duck_rows(data_dir, jobs.LATE_ARRIVALS_SQL),
    )


def test_a_rerun_stores_no_line_again(spark, scratch_dir):
    columns = "path string, line_no long, line string, file_time timestamp, arrived_at timestamp"
    written = datetime.datetime(2026, 1, 5)
    first = [("a", k, f"{k},", written, written + datetime.timedelta(hours=k)) for k in range(5)]
    again = [("a", 3, "3,", written, written + datetime.timedelta(days=2)), ("b", 0, "", written, written)]
    for name, rows in (("once", first), ("later", first + again)):
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/{name}/raw_lines.parquet")

    def run(name):
        found = jobs.dedupe_redelivered_lines(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/work").collect()
        stored = spark.read.parquet(f"{scratch_dir}/work/lines").count()
        return {(r["path"], r["line_no"]): r["deliveries"] for r in found}, stored

    once = {("a", k): 1 for k in range(5)}
    assert [run("once"), run("once")] == [(once, 5)] * 2
    assert [run("later"), run("later")] == [(once | {("a", 3): 2, ("b", 0): 1}, 7)] * 2


def test_untyped_matmul_from_lines(spark, data_dir, lines):
    m, n = [], []
    for path, no, line, ds in lines:
        if ds in ("matrix-m", "matrix-n"):
            f = ref.fields(line)
            if not f:
                continue
            i = f[0] if f[0] != "" else None
            j = f[1] if len(f) > 1 and f[1] != "" else None
            v = float(f[2]) if len(f) > 2 and ref.is_dec(f[2]) else None
            (m if ds == "matrix-m" else n).append((i, j, v))
    n_by_row = {}
    for k, j, v in n:
        n_by_row.setdefault(k, []).append((j, v))
    m_cols = {j for _, j, _ in m if j is not None}
    sums: dict = {}
    for i, k, mv in m:
        partners = n_by_row.get(k, []) if k is not None else []
        if not partners:
            sums.setdefault((i, None), None)
        for j, nv in partners:
            prod = mv * nv if mv is not None and nv is not None else None
            cur = sums.get((i, j))
            sums[(i, j)] = prod if cur is None else (cur if prod is None else cur + prod)
    for k, j, _ in n:
        if k is None or k not in m_cols:
            sums.setdefault((None, j), None)
    expected = [(i, j, v) for (i, j), v in sums.items()]
    assert_same_rows(spark_rows(jobs.untyped_matmul_from_lines(spark, data_dir)), expected)


SQL_CASES = [
    (jobs.land_matrix_lines, jobs.LAND_MATRIX_SQL),
    (jobs.lenient_matrix_lines, jobs.LENIENT_MATRIX_SQL),
    (jobs.land_adjacency_lines, jobs.LAND_ADJACENCY_SQL),
    (jobs.land_road_lines, jobs.LAND_ROADS_SQL),
    (jobs.land_record_lines, jobs.LAND_RECORDS_SQL),
    (jobs.quarantine_report, jobs.QUARANTINE_REPORT_SQL),
    (jobs.untyped_matmul_from_lines, jobs.UNTYPED_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))
