"""A day-partitioned fact table that KPI jobs can read instead of the raw capture.

Building it decodes, validates and de-duplicates the messages once; KPIs over
it skip the JSON parsing and the copy shuffle, and filters on ``day_key``
prune whole partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargepulse.operators.facts import ALL_FACT_COLUMNS
from chargepulse.operators.validate import MESSAGE_KEY
from chargepulse.plans.inputs import facts


def write_fact_table(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the facts of ``data_dir`` below the new folder ``path``, one partition per request day.

    Fails if ``path`` already exists: a rebuild goes to a new folder.
    """
    f = facts(spark, data_dir, ALL_FACT_COLUMNS)
    # The hint gathers a day's rows in few files, and splits a day that is too large for one task.
    f.hint("rebalance", "day_key").write.mode("errorifexists").partitionBy("day_key").parquet(path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """The fact table, with the columns in their usual order."""
    t = spark.read.parquet(path)
    return t.select(*MESSAGE_KEY, *ALL_FACT_COLUMNS)
