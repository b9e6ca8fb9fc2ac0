"""Loading landed text lines (``raw_lines``) into typed tables.

Lines land under ``landing/<dataset>/...``; a line can be delivered more than
once, so every job first keeps one row per ``(path, line_no)``. Lines are split
at commas, fields trimmed and trailing empty fields dropped; each dataset has a
field count and numeric fields that decide whether a line is ``ok``,
``blank``, ``too_few_fields`` or ``bad_number``. Valid lines become typed rows;
the others go to a quarantine table with their reason. Appends are keyed by
``(path, line_no)``, so rerunning over already loaded lines adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.text import field, integer_prefix, is_decimal, is_integer, split_fields
from meshwork.operators import matrix as mx
from meshwork.session import new_work_dir
from meshwork.sources.files import exists
from meshwork.sources.tables import read_table
from meshwork.sources.text import lenient_matrix, snapshot, write_delimited

# Per dataset folder: fields a line needs, and the fields that must be numbers
# (0-based position, type). Matrices are i,j,v; roads src,weight,dst;
# employees name,dno,address; departments name,dno; graph id,n1,n2,...
LINE_RULES: dict[str, tuple[int, list[tuple[int, str]]]] = {
    "matrix-m": (3, [(0, "bigint"), (1, "bigint"), (2, "double")]),
    "matrix-n": (3, [(0, "bigint"), (1, "bigint"), (2, "double")]),
    "roads": (3, [(0, "bigint"), (1, "bigint"), (2, "bigint")]),
    "employees": (3, [(1, "int")]),
    "departments": (2, [(1, "int")]),
    "graph": (1, [(0, "bigint")]),
}

MATRIX_DATASETS = {"matrix-m": "M", "matrix-n": "N"}
RECORD_DATASETS = ["employees", "departments"]

def dataset_of(path: Column) -> Column:
    """The folder after ``landing/`` in a landed file's path."""
    return F.regexp_extract(path, r"^landing/([^/]+)/", 1)


def _numeric_ok(text: Column, dtype: str) -> Column:
    return is_decimal(text) if dtype == "double" else is_integer(text, dtype)


def line_reason(dataset: Column, fields: Column) -> Column:
    """``blank``, ``too_few_fields``, ``bad_number`` or ``ok`` for a split line."""
    n = F.size(fields)
    need = None
    numbers_ok = None
    for name, (count, checks) in LINE_RULES.items():
        ok = F.lit(True)
        for pos, dtype in checks:
            ok = ok & _numeric_ok(field(fields, pos), dtype)
        need = (F.when(dataset == name, F.lit(count)) if need is None
                else need.when(dataset == name, F.lit(count)))
        numbers_ok = (F.when(dataset == name, ok) if numbers_ok is None
                      else numbers_ok.when(dataset == name, ok))
    return (
        F.when(n == 0, F.lit("blank"))
        .when(n < need, F.lit("too_few_fields"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(need.isNotNull(), F.lit("ok"))
    )


def distinct_lines(raw: DataFrame, datasets: list[str] | None = None) -> DataFrame:
    """One row per ``(path, line_no)`` with its dataset, for the given datasets.

    A line delivered more than once keeps the text of its first delivery.
    The dataset filter is a path-prefix predicate, which Parquet scans push down.
    """
    lines = raw.select("path", "line_no", "line", "arrived_at")
    if datasets is not None:
        cond = None
        for d in datasets:
            c = F.col("path").startswith(f"landing/{d}/")
            cond = c if cond is None else cond | c
        lines = lines.where(cond)
    first = lines.groupBy("path", "line_no").agg(
        F.min_by("line", F.struct("arrived_at", "line")).alias("line")
    )
    return first.withColumn("dataset", dataset_of(F.col("path")))


def classified(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (split, trimmed) and ``reason`` to distinct lines."""
    with_fields = lines.withColumn("fields", split_fields("line"))
    return with_fields.withColumn("reason", line_reason(F.col("dataset"), F.col("fields")))


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Non-blank lines that failed their dataset's rules."""
    return lines.where(~F.col("reason").isin("ok", "blank")).select(
        "dataset", "path", "line_no", "line", "reason"
    )


def matrix_rows(lines: DataFrame) -> DataFrame:
    f = F.col("fields")
    code = F.when(F.col("dataset") == "matrix-m", F.lit("M")).otherwise(F.lit("N"))
    return lines.where(F.col("reason") == "ok").select(
        code.alias("matrix"), "path", "line_no",
        field(f, 0).try_cast("bigint").alias("i"),
        field(f, 1).try_cast("bigint").alias("j"),
        field(f, 2).try_cast("double").alias("v"),
    )


def road_rows(lines: DataFrame) -> DataFrame:
    f = F.col("fields")
    return lines.where(F.col("reason") == "ok").select(
        "path", "line_no",
        field(f, 0).try_cast("bigint").alias("src"),
        field(f, 1).try_cast("bigint").alias("weight"),
        field(f, 2).try_cast("bigint").alias("dst"),
    )


def adjacency_rows(lines: DataFrame) -> DataFrame:
    f = F.col("fields")
    ids, truncated = integer_prefix(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0))))
    return lines.where(F.col("reason") == "ok").select(
        "path", "line_no",
        field(f, 0).try_cast("bigint").alias("user_id"),
        ids.alias("neighbor_ids"),
        truncated.alias("truncated"),
    )


def record_rows(lines: DataFrame) -> DataFrame:
    f = F.col("fields")
    return lines.where(F.col("reason") == "ok").select(
        "dataset", "path", "line_no",
        field(f, 0).alias("name"),
        field(f, 1).try_cast("int").alias("dno"),
        F.when(F.col("dataset") == "employees", field(f, 2)).alias("address"),
    )


def append_new(df: DataFrame, table: str, keys: list[str], partition_by: list[str] | None = None
               ) -> DataFrame:
    """Append the rows of ``df`` whose keys ``table`` does not hold yet, and
    return the table's content. Rerunning with the same rows adds nothing."""
    spark = df.sparkSession
    fresh = df
    if exists(spark, table):
        held = spark.read.schema(df.schema).parquet(table).select(*keys)
        fresh = df.join(held, keys, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)
    return spark.read.schema(df.schema).parquet(table)


def land(
    raw: DataFrame,
    datasets: list[str],
    to_rows: Callable[[DataFrame], DataFrame],
    typed_table: str,
    quarantine_table: str,
) -> DataFrame:
    """Classify the distinct lines of ``datasets``, append invalid ones to the
    quarantine table and valid typed rows to ``typed_table``; returns the
    typed table. The classified lines are kept for the two writes so the
    de-duplicating shuffle runs once."""
    lines = classified(distinct_lines(raw, datasets)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_new(quarantine_rows(lines), quarantine_table, ["path", "line_no"])
        return append_new(to_rows(lines), typed_table, ["path", "line_no"])
    finally:
        lines.unpersist()


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def land_matrix_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Valid landed matrix lines as typed cells (M and N), others quarantined."""
    work = work_dir or new_work_dir(spark, "land-matrix")
    return land(_raw(spark, data_dir), list(MATRIX_DATASETS), matrix_rows,
                f"{work}/cells", f"{work}/quarantine")


def strict_matrix_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed matrix lines read strictly: one malformed non-blank line fails the
    whole job before anything is returned, naming its path and line number."""
    lines = classified(distinct_lines(_raw(spark, data_dir), list(MATRIX_DATASETS)))
    bad = lines.where(~F.col("reason").isin("ok", "blank")).select(
        "path", "line_no", "reason").limit(1).collect()
    if bad:
        b = bad[0]
        raise ValueError(f"malformed matrix line {b.path}:{b.line_no} ({b.reason})")
    return matrix_rows(lines)


def lenient_matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed matrix lines with text indices; bad values become null."""
    lines = distinct_lines(_raw(spark, data_dir), list(MATRIX_DATASETS))
    code = F.when(F.col("dataset") == "matrix-m", F.lit("M")).otherwise(F.lit("N"))
    return lenient_matrix(lines.select(code.alias("matrix"), "path", "line_no", "line")).select(
        "matrix", "path", "line_no", "i", "j", "v"
    )


def land_adjacency_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None
                         ) -> DataFrame:
    """Landed adjacency lines as user and neighbour-list rows."""
    work = work_dir or new_work_dir(spark, "land-graph")
    return land(_raw(spark, data_dir), ["graph"], adjacency_rows,
                f"{work}/adjacency", f"{work}/quarantine")


def land_road_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed road lines as typed weighted edges."""
    work = work_dir or new_work_dir(spark, "land-roads")
    return land(_raw(spark, data_dir), ["roads"], road_rows, f"{work}/roads", f"{work}/quarantine")


def land_record_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None
                      ) -> DataFrame:
    """Landed employee and department records; each kind also goes to its
    own typed table."""
    work = work_dir or new_work_dir(spark, "land-records")
    raw = _raw(spark, data_dir)
    lines = classified(distinct_lines(raw, RECORD_DATASETS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_new(quarantine_rows(lines), f"{work}/quarantine", ["path", "line_no"])
        both = append_new(
            record_rows(lines), f"{work}/records", ["path", "line_no"], partition_by=["dataset"]
        )
    finally:
        lines.unpersist()
    return both.select("dataset", "path", "line_no", "name", "dno", "address")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per dataset and outcome (ok, blank, too_few_fields, bad_number)."""
    lines = classified(distinct_lines(_raw(spark, data_dir)))
    return lines.groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("lines"))


def first_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)``: its text, file time, first arrival and
    number of deliveries."""
    first = F.struct("arrived_at", "line", "file_time")
    return raw.groupBy("path", "line_no").agg(
        F.min_by("line", first).alias("line"),
        F.min_by("file_time", first).alias("file_time"),
        F.min("arrived_at").alias("first_arrived"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None
                             ) -> DataFrame:
    """Each landed line once, with first arrival and delivery count, kept in a
    table under ``work_dir``. A rerun over the same input adds nothing to it. A line
    delivered again since the last run gets one more row there, with its new
    count, which stands for it from then on."""
    work = work_dir or new_work_dir(spark, "dedupe-lines")
    rows = first_deliveries(_raw(spark, data_dir))
    kept = append_new(rows, f"{work}/lines", ["path", "line_no", "first_arrived", "deliveries"])
    known = F.struct("deliveries", "line", "file_time", "first_arrived")
    latest = kept.groupBy("path", "line_no").agg(F.max(known).alias("known"))
    return latest.select("path", "line_no", "known.line", "known.file_time", "known.first_arrived", "known.deliveries")


def late_arrivals_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: distinct lines, lines first arriving over an hour after
    their file was written, and the largest such delay in seconds."""
    firsts = first_deliveries(_raw(spark, data_dir))
    delay = (F.unix_micros("first_arrived") - F.unix_micros("file_time")) / F.lit(1e6)
    return (
        firsts.select(dataset_of(F.col("path")).alias("dataset"), delay.alias("_d"))
        .groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("_d") > 3600, 1)).alias("late_lines"),
            F.max("_d").alias("max_delay_seconds"),
        )
    )


def untyped_matmul_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of the landed M and N lines read leniently (text indices),
    with null rows for unmatched entries; also written as tab-separated text."""
    cells = lenient_matrix_lines(spark, data_dir)
    m = cells.where(F.col("matrix") == "M").select("i", "j", "v")
    n = cells.where(F.col("matrix") == "N").select("i", "j", "v")
    work = new_work_dir(spark, "untyped-matmul")
    product = snapshot(mx.matmul_outer(m, n), work, "product")
    write_delimited(product, f"{work}/output")
    return product


# --- reference SQL (DuckDB dialect) ------------------------------------------

FIRST_DELIVERIES_SQL = """
SELECT path, line_no, arg_min(line, (arrived_at, line, file_time)) AS line,
       arg_min(file_time, (arrived_at, line, file_time)) AS file_time,
       MIN(arrived_at) AS first_arrived, COUNT(*) AS deliveries
FROM raw_lines GROUP BY path, line_no
"""

LATE_ARRIVALS_SQL = """
SELECT regexp_extract(path, '^landing/([^/]+)/', 1) AS dataset, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE d > 3600) AS late_lines, MAX(d) AS max_delay_seconds
FROM (SELECT path, (epoch_us(MIN(arrived_at))
                    - epoch_us(arg_min(file_time, (arrived_at, line, file_time)))) / 1e6 AS d
      FROM raw_lines GROUP BY path, line_no) t
GROUP BY 1
"""

HOURLY_LINE_COUNTS_SQL = """
SELECT regexp_extract(path, '^landing/([^/]+)/', 1) AS dataset,
       date_trunc('hour', timezone('UTC', ft)) AS hour, COUNT(*) AS lines
FROM (SELECT path, line_no, arg_min(file_time, (arrived_at, line, file_time)) AS ft
      FROM raw_lines GROUP BY path, line_no) t
GROUP BY 1, 2
"""

# Distinct landed lines split into trimmed fields with their outcome, as the
# jobs above define them (DuckDB dialect; lists are 1-based).
_INT64 = "coalesce(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL, false)"
_INT32 = "coalesce(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL, false)"
_DEC = (
    "coalesce(regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(TRY_CAST({x} AS DOUBLE)), false)"
)
_CHECK = {"bigint": _INT64, "int": _INT32, "double": _DEC}


def _rules_sql() -> tuple[str, str]:
    need = " ".join(f"WHEN '{d}' THEN {n}" for d, (n, _) in LINE_RULES.items())
    ok = " ".join(
        f"WHEN '{d}' THEN " + " AND ".join(_CHECK[t].format(x=f"f[{p + 1}]") for p, t in checks)
        for d, (_, checks) in LINE_RULES.items()
    )
    return f"CASE dataset {need} END", f"CASE dataset {ok} END"


_NEED, _OK = _rules_sql()
CLASSIFIED_LINES_SQL = f"""
WITH firsts AS (
  SELECT path, line_no, arg_min(line, (arrived_at, line)) AS line
  FROM raw_lines GROUP BY path, line_no
),
joined AS (
  SELECT path, line_no, line, regexp_extract(path, '^landing/([^/]+)/', 1) AS dataset,
         regexp_replace(array_to_string(list_transform(string_split(line, ','),
           lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), ','), ',+$', '') AS j
  FROM firsts
),
split AS (
  SELECT path, line_no, line, dataset,
         CASE WHEN j = '' THEN []::VARCHAR[] ELSE string_split(j, ',') END AS f
  FROM joined
),
classified AS (
  SELECT *, CASE WHEN len(f) = 0 THEN 'blank'
                 WHEN len(f) < {_NEED} THEN 'too_few_fields'
                 WHEN NOT ({_OK}) THEN 'bad_number'
                 WHEN {_NEED} IS NOT NULL THEN 'ok' END AS reason
  FROM split
)
"""

LAND_MATRIX_SQL = CLASSIFIED_LINES_SQL + """
SELECT CASE dataset WHEN 'matrix-m' THEN 'M' ELSE 'N' END AS matrix, path, line_no,
       CAST(f[1] AS BIGINT) AS i, CAST(f[2] AS BIGINT) AS j, CAST(f[3] AS DOUBLE) AS v
FROM classified WHERE dataset IN ('matrix-m', 'matrix-n') AND reason = 'ok'
"""

LENIENT_MATRIX_SQL = CLASSIFIED_LINES_SQL + f"""
SELECT CASE dataset WHEN 'matrix-m' THEN 'M' ELSE 'N' END AS matrix, path, line_no,
       NULLIF(f[1], '') AS i, NULLIF(f[2], '') AS j,
       CASE WHEN {_DEC.format(x="f[3]")} THEN CAST(f[3] AS DOUBLE) END AS v
FROM classified WHERE dataset IN ('matrix-m', 'matrix-n') AND len(f) > 0
"""

LAND_ADJACENCY_SQL = CLASSIFIED_LINES_SQL + f"""
, tails AS (
  SELECT path, line_no, CAST(f[1] AS BIGINT) AS user_id, f[2:] AS tail,
         coalesce(list_position(list_transform(f[2:], lambda x: {_INT64.format(x="x")}), false), 0) AS bad
  FROM classified WHERE dataset = 'graph' AND reason = 'ok'
)
SELECT path, line_no, user_id,
       list_transform(CASE WHEN bad = 0 THEN tail ELSE tail[1:bad - 1] END, lambda x: CAST(x AS BIGINT))
         AS neighbor_ids,
       bad > 0 AS truncated
FROM tails
"""

LAND_ROADS_SQL = CLASSIFIED_LINES_SQL + """
SELECT path, line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS weight,
       CAST(f[3] AS BIGINT) AS dst
FROM classified WHERE dataset = 'roads' AND reason = 'ok'
"""

LAND_RECORDS_SQL = CLASSIFIED_LINES_SQL + """
SELECT dataset, path, line_no, f[1] AS name, CAST(f[2] AS INTEGER) AS dno,
       CASE WHEN dataset = 'employees' THEN f[3] END AS address
FROM classified WHERE dataset IN ('employees', 'departments') AND reason = 'ok'
"""

QUARANTINE_REPORT_SQL = CLASSIFIED_LINES_SQL + """
SELECT dataset, reason, COUNT(*) AS lines FROM classified GROUP BY dataset, reason
"""

UNTYPED_PRODUCT_SQL = LENIENT_MATRIX_SQL.replace(
    "SELECT CASE dataset WHEN 'matrix-m'", ", lenient AS (SELECT CASE dataset WHEN 'matrix-m'", 1
).rstrip() + """)
, m AS (SELECT i, j, v FROM lenient WHERE matrix = 'M')
, n AS (SELECT i, j, v FROM lenient WHERE matrix = 'N')
SELECT i, j, SUM(v) AS v FROM (
  SELECT m.i, n.j, m.v * n.v AS v FROM m JOIN n ON m.j = n.i
  UNION ALL
  SELECT DISTINCT m.i, CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM m
  WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.i = m.j)
  UNION ALL
  SELECT DISTINCT CAST(NULL AS VARCHAR), n.j, CAST(NULL AS DOUBLE) FROM n
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.j = n.i)
) t GROUP BY i, j
"""

LANDED_PRODUCT_SQL = LAND_MATRIX_SQL.replace(
    "SELECT CASE dataset WHEN 'matrix-m'", ", cells AS (SELECT CASE dataset WHEN 'matrix-m'", 1
).rstrip() + """)
SELECT m.i, n.j, SUM(m.v * n.v) AS v
FROM cells m JOIN cells n ON m.j = n.i AND m.matrix = 'M' AND n.matrix = 'N'
GROUP BY m.i, n.j
"""

LANDED_COMPONENT_SIZES_SQL = LAND_ADJACENCY_SQL.replace("WITH firsts", "WITH RECURSIVE firsts", 1).replace(
    "SELECT path, line_no, user_id,\n", ", adj AS (SELECT path, line_no, user_id,\n", 1
).rstrip() + """)
, links AS MATERIALIZED (SELECT user_id AS a, UNNEST(neighbor_ids) AS b FROM adj)
, und AS MATERIALIZED (
  SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b
)
, cc(id, label) USING KEY (id) AS (
  SELECT id, id FROM (SELECT user_id AS id FROM adj UNION SELECT b FROM links) v
  UNION
  SELECT u.b, MIN(cc.label) FROM cc JOIN und u ON u.a = cc.id
  JOIN recurring.cc r ON r.id = u.b
  WHERE cc.label < r.label
  GROUP BY u.b
)
SELECT label, COUNT(*) AS size FROM cc GROUP BY label
"""
