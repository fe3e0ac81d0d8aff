"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result table.

``data_dir`` holds the input tables as parquet (``recharge_messages``,
``province_lines``, ``log_files``, ``offset_commits``, ``kv_totals``).  Jobs
that write stores put them below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargepulse.operators import accounts, approx, kpis, quality, reports, settlement
from chargepulse.operators.facts import RECHARGE_FACTS_COLUMNS, message_facts, project_facts
from chargepulse.operators.validate import LINE_KEY, MESSAGE_KEY, VALID, classify, classify_messages, quarantine, quarantine_messages
from chargepulse.plans.inputs import facts, messages, province_dim
from chargepulse.session import fresh_dir, materialize, use_utc
from chargepulse.sinks.tables import KeyedTable, ParquetKeyValueStore, read_batches, write_batches
from chargepulse.sources.logs import prepare_log_lines
from chargepulse.sources.province import dimension_conflicts as _conflicts
from chargepulse.sources.province import shared_province_names as _shared
from chargepulse.sources.tables import read_table

# ---------------------------------------------------------------- decoding


def decode_recharge_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with its six KPI fields as text."""
    c = classify_messages(messages(spark, data_dir))
    cols = ["parsed", "service_name", "result_code", "charge_fee", "request_id", "notify_time", "province_code"]
    return c.select(*MESSAGE_KEY, *cols).distinct()


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with the first rule they break; written to the quarantine table."""
    q = quarantine_messages(messages(spark, data_dir))
    path = fresh_dir(spark, "quarantine")
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recharge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid completion notice: the fact table every KPI reads."""
    return facts(spark, data_dir, RECHARGE_FACTS_COLUMNS[3:])


def province_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province lookup: each code once, the last line winning."""
    use_utc(spark)
    return province_dim(spark, data_dir)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _conflicts(read_table(spark, data_dir, "province_lines"))


def shared_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _shared(province_dim(spark, data_dir))


# ---------------------------------------------------------------- the five KPIs


def overview_by_request_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.overview(facts(spark, data_dir, ["request_key", "fee", "is_success", "latency_ms"]), "request")


def overview_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.overview(facts(spark, data_dir, ["hour_key", "fee", "is_success", "latency_ms"]), "hour")


def overview_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.overview(facts(spark, data_dir, ["day_key", "fee", "is_success", "latency_ms"]), "day")


def overview_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 1.1 at minute grain (``yyyyMMddHHmm`` of the request time)."""
    return kpis.overview(facts(spark, data_dir, ["minute_key", "fee", "is_success", "latency_ms"]), "minute")


def orders_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.orders_per_period(facts(spark, data_dir, ["hour_key"]), "hour")


def orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.orders_per_period(facts(spark, data_dir, ["minute_key"]), "minute")


def province_hour_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.province_hour_failures(facts(spark, data_dir, ["province", "hour_key", "is_success"]))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.hourly_revenue(facts(spark, data_dir, ["hour_key", "fee"]))


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.province_totals(facts(spark, data_dir, ["province", "fee", "is_success", "latency_ms"]))


def province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    totals_ = kpis.province_totals(facts(spark, data_dir, ["province", "fee", "is_success", "latency_ms"]))
    return kpis.province_ranking(totals_).select("rank", "province", "orders", "successes")


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 3, the flagship: the ten provinces with the most orders and their success rate."""
    return kpis.top_provinces(facts(spark, data_dir, ["province", "is_success"]))


def top_provinces_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_provinces_legacy(facts(spark, data_dir, ["province", "province_matched", "is_success"]))


# ---------------------------------------------------------------- reports


def avg_latency_by_province_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_latency_by_province_hour(facts(spark, data_dir, ["province", "hour_key", "latency_ms"]))


def latency_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latency_quantiles_by_province(facts(spark, data_dir, ["province", "latency_ms"]))


def latency_sla_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latency_sla_by_province(facts(spark, data_dir, ["province", "day_key", "latency_ms"]))


def approx_distinct_accounts_by_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_accounts(facts(spark, data_dir, ["province", "day_key", "account_no"]))


def distinct_accounts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_accounts_by_day(facts(spark, data_dir, ["day_key", "account_no", "is_success"]))


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_code_breakdown(facts(spark, data_dir, ["province", "result_code", "is_success"]))


def channel_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed orders per sending channel and exact result code, with their share of the channel's orders."""
    return reports.channel_failure_breakdown(facts(spark, data_dir, ["channel_code", "result_code", "is_success"]))


def fee_amount_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fee_amount_mix(facts(spark, data_dir, ["fee", "is_success"]))


def province_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    f = facts(spark, data_dir, ["province", "hour_key", "is_success"])
    return reports.province_hour_grid(f, province_dim(spark, data_dir))


def kpi_rollup_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_rollup_province_day(facts(spark, data_dir, ["province", "day_key", "fee", "is_success"]))


def hourly_top_three_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_top_provinces(facts(spark, data_dir, ["hour_key", "province", "is_success"]), 3)


def negative_latency_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_latency_orders(facts(spark, data_dir, ["request_id", "province", "latency_ms"]))


def late_arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrivals_by_hour(facts(spark, data_dir, ["hour_key", "msg_ts", "request_ts"]))


def failure_rate_outlier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_rate_outlier_hours(facts(spark, data_dir, ["province", "hour_key", "is_success"]))


def day_over_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_over_day_revenue(facts(spark, data_dir, ["day_key", "fee"]))


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_daily_revenue(facts(spark, data_dir, ["province", "day_key", "fee"]))


def peak_minute_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_minute_per_day(facts(spark, data_dir, ["minute_key"]))


def top_accounts_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_accounts_by_spend(facts(spark, data_dir, ["account_no", "is_success", "fee"]))


def audit_sample_orders(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    cols = ["request_id", "hour_key", "province", "is_success", "fee", "latency_ms"]
    return reports.audit_sample(facts(spark, data_dir, cols), 0.01, seed)


def unmatched_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    f = facts(spark, data_dir, ["province_code", "province_matched"])
    return reports.unmatched_province_codes(f, province_dim(spark, data_dir))


def failed_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed recharges that the customer makes good within a day, per result code."""
    return accounts.failure_recovery(facts(spark, data_dir, ["account_no", "result_code", "request_ts", "is_success"]))


def account_retention_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.retention_by_week(facts(spark, data_dir, ["account_no", "request_ts", "is_success"]))


def channel_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["msg_ts", "request_id", "request_ts", "channel_code", "is_success", "fee"]
    return settlement.channel_settlement(facts(spark, data_dir, cols))


def approx_top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = approx.heavy_hitters(facts(spark, data_dir, ["province"]), "province", 10)
    return hh.select("rank", "province", F.col("estimate").alias("orders_estimate"))


# ---------------------------------------------------------------- data quality


def duplicate_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_request_ids(messages(spark, data_dir))


def duplicate_message_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_message_rows(messages(spark, data_dir))


def service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.service_mix(messages(spark, data_dir))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reject_reason_summary(quarantine_messages(messages(spark, data_dir)))


def partition_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.partition_hourly_volume(messages(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.control_totals(messages(spark, data_dir), province_dim(spark, data_dir))


# ---------------------------------------------------------------- offsets


# ---------------------------------------------------------------- landed logs


def landed_log_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue KPI over landed log lines; invalid lines go to a quarantine table.

    The lines are decoded once and kept in memory for both outputs.
    """
    use_utc(spark)
    lines = prepare_log_lines(read_table(spark, data_dir, "log_files"))
    root = fresh_dir(spark, "landed-logs")
    classified = classify(lines, F.col("text"), LINE_KEY).persist()
    try:
        quarantine(classified, LINE_KEY, []).write.mode("overwrite").parquet(f"{root}/quarantine")
        valid = classified.filter(F.col("status") == F.lit(VALID))
        f = project_facts(valid, LINE_KEY).select(*LINE_KEY, "hour_key", "fee", "is_success").distinct()
        out = f.groupBy("hour_key").agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
            F.sum("is_success").cast("bigint").alias("successes"),
        ).withColumn("failures", F.col("orders") - F.col("successes"))
        out.write.mode("overwrite").parquet(f"{root}/hourly_revenue")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{root}/hourly_revenue")


def backfill_missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue with the orders that only the landed log files hold.

    Both sides are decoded once; the missing orders and the invalid lines are kept as tables.
    """
    known = materialize(facts(spark, data_dir, ["request_id", "hour_key", "fee"]), "topic-orders")
    lines = prepare_log_lines(read_table(spark, data_dir, "log_files"))
    checked = materialize(classify(lines, F.col("text"), LINE_KEY), "landed-lines")
    materialize(quarantine(checked, LINE_KEY, []), "landed-quarantine")
    landed = project_facts(checked.filter(F.col("status") == VALID), LINE_KEY)
    missing = materialize(settlement.missing_orders(landed, known), "missing-orders")
    return settlement.restated_revenue(known, missing)


def log_replay_publish(spark: SparkSession, data_dir: str, topic: str = "recharge-notify") -> DataFrame:
    """Publish every landed line as a keyless message; returns the messages read back."""
    from chargepulse.sinks.topic import publish_to_folder, replay_messages

    use_utc(spark)
    lines = read_table(spark, data_dir, "log_files")
    path = fresh_dir(spark, "topic")
    publish_to_folder(replay_messages(lines, topic), path)
    back = spark.read.parquet(path)
    return back.select("topic", F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- sinks


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    write_batches(df, path)
    return read_batches(spark, path, df.schema).select(*df.columns)


# ---------------------------------------------------------------- models
