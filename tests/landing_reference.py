"""Plain-Python statement of the landed-line rules, used as a brute-force
reference for the Spark jobs."""

from __future__ import annotations

import math
import re

import duckdb

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACE = " \t\n\x0b\f\r"
RULES = {
    "matrix-m": (3, [(0, 64), (1, 64), (2, "d")]),
    "matrix-n": (3, [(0, 64), (1, 64), (2, "d")]),
    "roads": (3, [(0, 64), (1, 64), (2, 64)]),
    "employees": (3, [(1, 32)]),
    "departments": (2, [(1, 32)]),
    "graph": (1, [(0, 64)]),
}


def fields(line: str) -> list[str]:
    parts = [p.strip(SPACE) for p in line.split(",")]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def is_int(text: str, bits: int = 64) -> bool:
    if not INT_RE.fullmatch(text):
        return False
    v = int(text)
    return -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def is_dec(text: str) -> bool:
    return bool(DEC_RE.fullmatch(text)) and math.isfinite(float(text))


def reason(dataset: str, fs: list[str]) -> str:
    need, checks = RULES[dataset]
    if not fs:
        return "blank"
    if len(fs) < need:
        return "too_few_fields"
    for pos, kind in checks:
        ok = is_dec(fs[pos]) if kind == "d" else is_int(fs[pos], kind)
        if not ok:
            return "bad_number"
    return "ok"


def distinct_lines(data_dir: str) -> list[tuple[str, int, str, str]]:
    rows = duckdb.connect().execute(
        "SELECT path, line_no, arg_min(line, (arrived_at, line)) "
        f"FROM read_parquet('{data_dir}/raw_lines.parquet') GROUP BY path, line_no"
    ).fetchall()
    out = []
    for path, line_no, line in rows:
        dataset = path.split("/")[1]
        out.append((path, line_no, line, dataset))
    return out
