"""Batch reads of the input tables stored as parquet below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("recharge_messages", "log_files", "offset_commits", "province_lines", "kv_totals")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; projections and filters reach the parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
