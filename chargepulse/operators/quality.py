"""Data-quality reports over captured messages and their validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargepulse.functions.json_fields import is_notice_service
from chargepulse.functions.measures import recognised_fee, success_flag
from chargepulse.functions.timefmt import compact_timestamp, latency_ms
from chargepulse.operators.joins import lookup
from chargepulse.operators.validate import MESSAGE_KEY, REJECT_REASONS, VALID, classify_messages
from chargepulse.schemas import MONEY


def duplicate_message_rows(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset) keys held by more than one row, and whether the rows agree.

    Values are compared by their SHA-256 digests, which keeps raw values out of the shuffle.
    """
    per_key = messages.withColumn("value", F.sha2("value", 256)).groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("value").alias("nv"),
        F.min("value").alias("v_lo"),
        F.max("value").alias("v_hi"),
        F.min("msg_ts").alias("t_lo"),
        F.max("msg_ts").alias("t_hi"),
    )
    same = ((F.col("nv") == 0) | ((F.col("nv") == F.col("copies")) & (F.col("v_lo") == F.col("v_hi")))) & (
        F.col("t_lo") == F.col("t_hi")
    )
    return per_key.filter(F.col("copies") > 1).select(*MESSAGE_KEY, "copies", same.alias("same_value"))


def notice_messages(messages: DataFrame) -> DataFrame:
    """Messages that are completion notices, valid or not: request id and digest of the value."""
    classified = classify_messages(messages)
    notices = classified.filter(F.col("parsed") & is_notice_service(F.col("service_name")))
    return notices.select(*MESSAGE_KEY, "msg_ts", F.sha2("value", 256).alias("value"), "request_id")


def duplicate_request_ids(messages: DataFrame) -> DataFrame:
    """Request ids carried by two or more distinct notices: copies, partitions, arrival span.

    Aggregated in two levels, per (request id, topic, partition) and then per
    request id, so even a request id repeated very often is combined map-side.
    Copies of one (topic, partition, offset) are removed first.
    """
    notices = notice_messages(messages).filter(F.col("request_id").isNotNull())
    distinct_msgs = notices.groupBy(*MESSAGE_KEY).agg(
        F.first("request_id").alias("request_id"),
        F.min("msg_ts").alias("msg_ts"),
        F.min("value").alias("value"),
    )
    per_part = distinct_msgs.groupBy("request_id", "topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("msg_ts").alias("t_lo"),
        F.max("msg_ts").alias("t_hi"),
        F.min("value").alias("v_lo"),
        F.max("value").alias("v_hi"),
    )
    per_id = per_part.groupBy("request_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("partitions"),
        F.min("t_lo").alias("first_msg_ts"),
        F.max("t_hi").alias("last_msg_ts"),
        F.min("v_lo").alias("v_lo"),
        F.max("v_hi").alias("v_hi"),
    )
    return per_id.filter(F.col("copies") >= 2).select(
        "request_id",
        "copies",
        "partitions",
        "first_msg_ts",
        "last_msg_ts",
        (F.col("v_lo") == F.col("v_hi")).alias("identical"),
    )


def service_mix(messages: DataFrame) -> DataFrame:
    """Distinct JSON messages per service name as written, and whether the notice filter keeps it."""
    classified = classify_messages(messages).filter(F.col("parsed"))
    distinct_msgs = classified.select(*MESSAGE_KEY, "service_name").distinct()
    return distinct_msgs.groupBy("service_name").agg(F.count(F.lit(1)).alias("messages")).select(
        "service_name",
        "messages",
        F.coalesce(is_notice_service(F.col("service_name")), F.lit(False)).alias("kept"),
    )


def reject_reason_summary(quarantined: DataFrame) -> DataFrame:
    """Rejected messages per UTC arrival day and reason."""
    return quarantined.groupBy(F.to_date("msg_ts").alias("arrival_day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )


def partition_hourly_volume(messages: DataFrame) -> DataFrame:
    """Distinct messages and value bytes per topic partition and UTC arrival hour."""
    slim = messages.select(
        *MESSAGE_KEY,
        F.date_trunc("hour", "msg_ts").alias("hour_start"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("bytes"),
    ).distinct()
    return slim.groupBy("topic", "partition", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def control_totals(messages: DataFrame, dim_codes: DataFrame) -> DataFrame:
    """One row reconciling rows, messages, notices, rejections, orders, amount and latency.

    One pass: every row is classified and reduced to a few numbers, copies are
    collapsed per message key with a hash aggregation, and one global
    aggregation (combined in every task first) produces the row.
    """
    c = classify_messages(messages)
    valid = F.col("status") == F.lit(VALID)
    slim = c.select(
        *MESSAGE_KEY,
        F.coalesce(F.col("parsed") & is_notice_service(F.col("service_name")), F.lit(False))
        .cast("int")
        .alias("notice"),
        F.col("status").isin(*REJECT_REASONS).cast("int").alias("rejected"),
        valid.cast("int").alias("order"),
        F.when(valid, success_flag(F.col("result_code"))).alias("is_success"),
        F.when(valid, recognised_fee(F.col("result_code"), F.col("charge_fee"))).alias("fee"),
        F.when(
            valid,
            latency_ms(compact_timestamp(F.col("request_id")), compact_timestamp(F.col("notify_time"))),
        ).alias("latency_ms"),
        F.when(valid, F.col("province_code")).alias("province_code"),
    )
    per_msg = slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("copies"))
    codes = lookup(dim_codes.select(F.col("code").alias("_code")))
    with_known = per_msg.join(codes, F.col("province_code") == F.col("_code"), "left")
    return with_known.agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("notice").cast("bigint").alias("notices"),
        F.sum("rejected").cast("bigint").alias("rejected"),
        F.sum("order").cast("bigint").alias("orders"),
        F.coalesce(F.sum("is_success"), F.lit(0)).cast("bigint").alias("successes"),
        (F.sum("order") - F.coalesce(F.sum("is_success"), F.lit(0))).cast("bigint").alias("failures"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("amount"),
        F.coalesce(F.sum("latency_ms"), F.lit(0)).cast("bigint").alias("total_latency_ms"),
        F.count(F.when(F.col("latency_ms") < 0, 1)).alias("negative_latency"),
        F.count(F.when((F.col("order") == 1) & F.col("_code").isNull(), 1)).alias("unknown_province"),
    )
