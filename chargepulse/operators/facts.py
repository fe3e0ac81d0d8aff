"""The order fact table: one row per valid completion notice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargepulse.functions.measures import recognised_fee, success_flag
from chargepulse.functions.timefmt import compact_timestamp, latency_ms, time_key
from chargepulse.operators.joins import lookup
from chargepulse.operators.validate import LINE_KEY, MESSAGE_KEY, VALID, classify, classify_messages
from chargepulse.schemas import UNKNOWN_PROVINCE

FACT_COLUMNS = [
    "request_id",
    "request_key",
    "minute_key",
    "hour_key",
    "day_key",
    "request_ts",
    "notify_ts",
    "latency_ms",
    "is_success",
    "fee",
    "province_code",
]
# Carried along for reports; pruned by the optimizer where unused.
DETAIL_COLUMNS = ["result_code", "account_no", "channel_code"]
ALL_FACT_COLUMNS = ["msg_ts", *FACT_COLUMNS, *DETAIL_COLUMNS, "province", "province_matched"]
PROVINCE_COLUMNS = ("province", "province_matched")
# Columns of the published fact table.
RECHARGE_FACTS_COLUMNS = [
    *MESSAGE_KEY,
    "request_id",
    "request_key",
    "minute_key",
    "hour_key",
    "day_key",
    "request_ts",
    "notify_ts",
    "latency_ms",
    "is_success",
    "fee",
    "province_code",
    "province",
]


def project_facts(valid: DataFrame, keys: list[str]) -> DataFrame:
    """Keys, time keys, outcome, fee and latency of valid notices."""
    request_id = F.col("request_id")
    request_ts = compact_timestamp(request_id)
    notify_ts = compact_timestamp(F.col("notify_time"))
    return valid.select(
        *keys,
        request_id.alias("request_id"),
        time_key(request_id, "request").alias("request_key"),
        time_key(request_id, "minute").alias("minute_key"),
        time_key(request_id, "hour").alias("hour_key"),
        time_key(request_id, "day").alias("day_key"),
        request_ts.alias("request_ts"),
        notify_ts.alias("notify_ts"),
        latency_ms(request_ts, notify_ts).alias("latency_ms"),
        success_flag(F.col("result_code")).alias("is_success"),
        recognised_fee(F.col("result_code"), F.col("charge_fee")).alias("fee"),
        F.col("province_code"),
        *DETAIL_COLUMNS,
    )


def attach_province(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``province`` (looked-up name, else UNKNOWN) and ``province_matched``.

    A many-to-one left join on the exact code: the lookup has one row per code,
    so the number of orders never changes.  The planner broadcasts the lookup
    after checking its size (see :func:`lookup`).
    """
    names = lookup(dim.select(F.col("code").alias("_code"), F.col("name").alias("_name")))
    joined = facts.join(names, facts["province_code"] == F.col("_code"), "left")
    matched = F.col("_code").isNotNull()
    return joined.select(
        *facts.columns,
        F.when(matched, F.col("_name")).otherwise(F.lit(UNKNOWN_PROVINCE)).alias("province"),
        matched.alias("province_matched"),
    )


def legacy_label():
    """The wrapped province label ``Some(name)``, or ``None`` for an unknown code."""
    wrapped = F.concat(F.lit("Some("), F.col("province"), F.lit(")"))
    return F.when(F.col("province_matched"), wrapped).otherwise(F.lit("None"))


def message_facts(messages: DataFrame, dim: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Facts of captured messages; copies of one (topic, partition, offset) count once.

    ``columns`` lists the fact columns the caller reads (all by default); the
    message key is always kept.  Copies are identical rows, so they are removed
    with a hash aggregation over the key and these few derived columns: the
    shuffle carries narrow fact rows, never the raw JSON values.  The province
    lookup runs after de-duplication.
    """
    wanted = ALL_FACT_COLUMNS if columns is None else list(columns)
    base = [c for c in wanted if c not in PROVINCE_COLUMNS]
    if any(c in PROVINCE_COLUMNS for c in wanted) and "province_code" not in base:
        base.append("province_code")
    classified = classify_messages(messages)
    valid = classified.filter(F.col("status") == F.lit(VALID))
    facts = project_facts(valid, MESSAGE_KEY + ["msg_ts"]).select(*MESSAGE_KEY, *base).distinct()
    if any(c in PROVINCE_COLUMNS for c in wanted):
        facts = attach_province(facts, dim)
    return facts.select(*MESSAGE_KEY, *wanted)


def line_facts(prepared_lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts of prepared log lines (``file_path, line_no, text``), one per line."""
    classified = classify(prepared_lines, F.col("text"), LINE_KEY)
    valid = classified.filter(F.col("status") == F.lit(VALID))
    return attach_province(project_facts(valid, LINE_KEY).distinct(), dim)
