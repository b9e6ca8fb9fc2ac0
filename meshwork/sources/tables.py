"""Read the stored tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meshwork.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the schema declared for it.

    Column pruning and filters still reach the Parquet scan, because the
    schema only pins types; Catalyst narrows ``ReadSchema`` to what a plan uses.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
