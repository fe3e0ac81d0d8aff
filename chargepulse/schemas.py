"""Schemas of the inputs and of the fact table."""

from __future__ import annotations

from pyspark.sql import types as T

# A captured topic message, as a message-queue source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("msg_ts", T.TimestampType(), False),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One line of a landed log file.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# A consumer group's commit: the next offset to read.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("until_offset", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

# Wire names of the JSON fields the KPIs read, with our column names.
# The wire spelling (including "bussinessRst") is the senders' and must be kept.
NOTICE_FIELDS = (
    ("serviceName", "service_name"),
    ("bussinessRst", "result_code"),
    ("chargefee", "charge_fee"),
    ("requestId", "request_id"),
    ("receiveNotifyTime", "notify_time"),
    ("provinceCode", "province_code"),
)

# Further fields some reports read; they are decoded only when asked for.
EXTRA_FIELDS = (
    ("accountNo", "account_no"),
    ("channelCode", "channel_code"),
)

MONEY = T.DecimalType(18, 2)

# Reject reasons, in the order the checks apply.
REJECT_REASONS = (
    "malformed_json",
    "missing_service",
    "missing_result",
    "bad_fee",
    "bad_request_id",
    "bad_notify_time",
)

UNKNOWN_PROVINCE = "UNKNOWN"
