"""Money statements: daily settlement per sales channel, revenue restated after an outage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargepulse.operators.validate import MESSAGE_KEY
from chargepulse.schemas import MONEY


def channel_settlement(facts: DataFrame) -> DataFrame:
    """Successful orders per channel and booking day, with the channel's running balance.

    A request id is booked once, on the arrival day of its earliest message.  Orders
    requested on another day are also shown as adjustments.  A missing channel code
    forms a channel of its own.
    """
    earliest = F.min(F.struct("msg_ts", *MESSAGE_KEY, "channel_code", "fee", "request_ts"))
    booked = facts.filter(F.col("is_success") == 1).groupBy("request_id").agg(earliest.alias("o")).select("o.*")
    adjusted = F.to_date("request_ts") != F.to_date("msg_ts")
    days = booked.groupBy("channel_code", F.to_date("msg_ts").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("fee").cast(MONEY).alias("amount"),
        F.count_if(adjusted).alias("adjustment_orders"),
        F.sum(F.when(adjusted, F.col("fee")).otherwise(0)).cast(MONEY).alias("adjustment_amount"),
    )
    so_far = Window.partitionBy("channel_code").orderBy("booking_date")
    return days.withColumn("balance", F.sum("amount").over(so_far).cast(MONEY))


def missing_orders(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Landed orders whose request id is not among the ``known`` orders.

    Of lines that share a request id the first one counts, by file path and line number.
    """
    first = F.min(F.struct("file_path", "line_no", "hour_key", "is_success", "fee"))
    orders = landed.groupBy("request_id").agg(first.alias("o")).select("request_id", "o.*")
    return orders.join(known.select("request_id"), "request_id", "left_anti")


def restated_revenue(known: DataFrame, missing: DataFrame) -> DataFrame:
    """Hourly orders and revenue of the ``known`` orders with the ``missing`` ones added."""
    both = known.select("hour_key", "fee", F.lit(False).alias("missing")).unionByName(
        missing.select("hour_key", "fee", F.lit(True).alias("missing"))
    )
    return both.groupBy("hour_key").agg(
        F.count_if(~F.col("missing")).alias("topic_orders"),
        F.count_if("missing").alias("missing_orders"),
        F.sum("fee").cast(MONEY).alias("amount"),
        F.sum(F.when(F.col("missing"), F.col("fee")).otherwise(0)).cast(MONEY).alias("missing_amount"),
    )
