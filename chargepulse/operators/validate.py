"""Message validation: decode once, tag each message with the first rule it breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargepulse.functions.json_fields import decoded_fields, is_notice_service, json_struct
from chargepulse.functions.measures import SUCCESS_CODE, fee_amount
from chargepulse.functions.timefmt import compact_timestamp, is_compact_time
from chargepulse.schemas import EXTRA_FIELDS, NOTICE_FIELDS, REJECT_REASONS

MESSAGE_KEY = ["topic", "partition", "offset"]
LINE_KEY = ["file_path", "line_no"]

VALID = "valid"
OTHER_SERVICE = "other_service"
DECODED_FIELDS = tuple(name for _, name in NOTICE_FIELDS + EXTRA_FIELDS)


def status_of(parsed: Column, c=F.col) -> Column:
    """The first rule a decoded message breaks, ``other_service`` or ``valid``.

    Checks, in order: malformed JSON; no ``serviceName``; not a completion
    notice (dropped, not rejected); no ``bussinessRst``; a success without a
    decimal fee; a request id that is missing, shorter than 18 characters or
    does not start with a real ``yyyyMMddHHmmssSSS`` time; a completion time
    that is not exactly 17 digits forming a real time.
    """
    request_id = c("request_id")
    return (
        F.when(~parsed, F.lit(REJECT_REASONS[0]))
        .when(c("service_name").isNull(), F.lit(REJECT_REASONS[1]))
        .when(~is_notice_service(c("service_name")), F.lit(OTHER_SERVICE))
        .when(c("result_code").isNull(), F.lit(REJECT_REASONS[2]))
        .when(
            (c("result_code") == F.lit(SUCCESS_CODE)) & fee_amount(c("charge_fee")).isNull(),
            F.lit(REJECT_REASONS[3]),
        )
        .when(
            request_id.isNull()
            | (F.length(request_id) < 18)
            | compact_timestamp(request_id).isNull(),
            F.lit(REJECT_REASONS[4]),
        )
        .when(~is_compact_time(c("notify_time")), F.lit(REJECT_REASONS[5]))
        .otherwise(F.lit(VALID))
    )


def decode_messages(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Columns ``keep`` plus ``parsed`` and the decoded fields of ``text``.

    The JSON text is parsed and its fields are derived exactly once per row: they come
    out of a one-element generator as plain columns, so the optimizer never copies their
    expressions into the later filters and projections that read them.
    """
    fields = NOTICE_FIELDS + EXTRA_FIELDS
    decoded = F.transform(F.array(json_struct(text, fields)), lambda json: F.struct(*decoded_fields(text, json, fields)))
    return df.select(*keep, F.inline(decoded))


def classify(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Decoded messages with their ``status`` (a reject reason, other_service or valid)."""
    decoded = decode_messages(df, text, keep)
    return decoded.withColumn("status", status_of(F.col("parsed")))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Classify captured messages (``topic, partition, offset, msg_ts, value``)."""
    return classify(
        messages,
        F.col("value").cast("string"),
        ["topic", "partition", "offset", "msg_ts", "value"],
    )


def quarantine(classified: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """One row per rejected message: its key, ``carry`` columns and ``reject_reason``."""
    rejected = classified.filter(F.col("status").isin(*REJECT_REASONS))
    out = rejected.select(*keys, *carry, F.col("status").alias("reject_reason"))
    return out.dropDuplicates(keys)


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Rejected captured messages with their reason and unchanged value."""
    q = quarantine(classify_messages(messages), MESSAGE_KEY, ["msg_ts", "value"])
    return q.select(*MESSAGE_KEY, "msg_ts", "reject_reason", "value")
