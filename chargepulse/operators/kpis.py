"""The five recharge KPIs and the province ranking, over a fact table.

Every KPI is a keyed sum with a partial (map-side) and a final phase, so a
hot key such as one busy province is combined inside each task before the
shuffle.  The same functions serve a whole table, one micro-batch, or many
batches at once when ``batch_col`` names a batch column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargepulse.functions.measures import failure_count, success_rate, success_rate_truncated
from chargepulse.operators.facts import legacy_label
from chargepulse.schemas import MONEY

GRAIN_KEYS = {"request": "request_key", "minute": "minute_key", "hour": "hour_key", "day": "day_key"}


def _by(batch_col: str | None, *keys: str) -> list[str]:
    return ([batch_col] if batch_col else []) + list(keys)


def measure_sums() -> list[Column]:
    """orders, amount, successes and total latency of a group of orders."""
    return [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("amount"),
        F.sum("is_success").cast("bigint").alias("successes"),
        F.sum("latency_ms").cast("bigint").alias("total_latency_ms"),
    ]


def overview(facts: DataFrame, grain: str = "request", batch_col: str | None = None) -> DataFrame:
    """KPI 1.1: orders, successful amount, successes and total latency per period.

    ``grain`` is ``request`` (the 18-character request key), ``minute``,
    ``hour`` or ``day``.
    """
    key = GRAIN_KEYS[grain]
    return (
        facts.groupBy(*_by(batch_col, key))
        .agg(*measure_sums())
        .withColumnRenamed(key, "period")
    )


def orders_per_period(facts: DataFrame, grain: str = "hour", batch_col: str | None = None) -> DataFrame:
    """KPI 1.2: orders per request hour (or minute), whatever their outcome."""
    key = GRAIN_KEYS[grain]
    return (
        facts.groupBy(*_by(batch_col, key))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumnRenamed(key, "period")
    )


def province_hour_failures(facts: DataFrame, batch_col: str | None = None) -> DataFrame:
    """KPI 2: failed orders per province and request hour, zero-failure groups kept."""
    return facts.groupBy(*_by(batch_col, "province", "hour_key")).agg(
        failure_count(F.count(F.lit(1)), F.sum("is_success")).cast("bigint").alias("failures")
    )


def hourly_revenue(facts: DataFrame, batch_col: str | None = None) -> DataFrame:
    """KPI 4: per request hour, all orders and the amount of the successful ones."""
    return facts.groupBy(*_by(batch_col, "hour_key")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("amount"),
    )


def province_totals(facts: DataFrame, batch_col: str | None = None, label: str = "province") -> DataFrame:
    """Orders, amount, successes and latency per province name (codes sharing a name merge)."""
    return facts.groupBy(*_by(batch_col, label)).agg(*measure_sums())


def province_ranking(totals: DataFrame, batch_col: str | None = None, label: str = "province") -> DataFrame:
    """Provinces by orders descending, ties by name in code point order, with ``rank``.

    The ranking runs over one row per province (per batch), so its window is
    as small as the province list.
    """
    order = Window.orderBy(F.desc("orders"), F.asc(label))
    if batch_col:
        order = Window.partitionBy(batch_col).orderBy(F.desc("orders"), F.asc(label))
    return totals.withColumn("rank", F.row_number().over(order).cast("int"))


def top_provinces(facts: DataFrame, n: int = 10, batch_col: str | None = None) -> DataFrame:
    """KPI 3: the ``n`` provinces with the most orders and their success rate."""
    totals = facts.groupBy(*_by(batch_col, "province")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_success").cast("bigint").alias("successes")
    )
    ranked = province_ranking(totals, batch_col)
    return ranked.filter(F.col("rank") <= n).select(
        *_by(batch_col),
        "rank",
        "province",
        "orders",
        success_rate(F.col("successes"), F.col("orders")).alias("success_rate"),
    )


def top_provinces_legacy(facts: DataFrame, n: int = 10) -> DataFrame:
    """KPI 3 as first published: ``Some(name)``/``None`` labels and a rate truncated to 0 or 1."""
    labelled = facts.select(legacy_label().alias("label"), "is_success")
    totals = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_success").cast("bigint").alias("successes")
    )
    ranked = province_ranking(totals, label="label")
    return ranked.filter(F.col("rank") <= n).select(
        "rank",
        "label",
        "orders",
        success_rate_truncated(F.col("successes"), F.col("orders")).alias("success_rate"),
    )
