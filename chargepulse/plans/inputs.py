"""Loading the standard inputs of a job from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargepulse.operators.facts import message_facts
from chargepulse.session import use_utc
from chargepulse.sources.province import load_province_dim
from chargepulse.sources.tables import read_table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured messages."""
    use_utc(spark)
    return read_table(spark, data_dir, "recharge_messages")


def province_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_province_dim(read_table(spark, data_dir, "province_lines"))


def facts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The order facts of the captured messages in ``data_dir`` (``columns`` only)."""
    return message_facts(messages(spark, data_dir), province_dim(spark, data_dir), columns)
