"""Explicit schemas of every table the jobs read or write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Stored tables.
CELLS = _struct(("i", LONG), ("j", LONG), ("v", DOUBLE))
USER_LISTS = _struct(("user_id", LONG), ("neighbor_ids", T.ArrayType(LONG, True)))
ROAD_EDGES = _struct(("src", LONG), ("weight", LONG), ("dst", LONG))
CITIES = _struct(
    ("city_id", LONG),
    ("name", STRING),
    ("state", STRING),
    ("population", LONG),
    ("lat", DOUBLE),
    ("lon", DOUBLE),
)
EMPLOYEES = _struct(("name", STRING), ("dno", INT), ("address", STRING))
DEPARTMENTS = _struct(("name", STRING), ("dno", INT))
RAW_LINES = _struct(
    ("path", STRING),
    ("line_no", LONG),
    ("line", STRING),
    ("file_time", T.TimestampType()),
    ("arrived_at", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "m_cells": CELLS,
    "n_cells": CELLS,
    "user_lists": USER_LISTS,
    "road_edges": ROAD_EDGES,
    "cities": CITIES,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "raw_lines": RAW_LINES,
}

# Shapes produced by the jobs.
UNTYPED_CELLS = _struct(("i", STRING), ("j", STRING), ("v", DOUBLE))
ADJACENCY = _struct(("id", LONG), ("adjacent", T.ArrayType(LONG, True)))
EDGES = _struct(("src", LONG), ("dst", LONG))
LABELS = _struct(("id", LONG), ("label", LONG))
DISTANCES = _struct(("id", LONG), ("dist", LONG))
