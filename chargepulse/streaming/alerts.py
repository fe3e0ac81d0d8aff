"""Alerts for provinces whose recharges keep failing.

An alert opens at the fifth failed order in a row and closes at the next success.
Orders may arrive in any sequence, and a late success splits a run in two, so runs
are not followed order by order.  Each province and minute is summed up by the few
pieces of runs that reach beyond it; chaining the pieces of a province gives its runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargepulse.sinks.tables import write_batches
from chargepulse.streaming.outputs import ChangeLog, run_available

OPENS_AT = 5
ORDER_KEY = ["msg_ts", "topic", "partition", "offset"]
MINUTES = """province string, minute timestamp, pieces array<struct<piece: bigint, failures: bigint,
    first: struct<msg_ts: timestamp, topic: string, partition: int, offset: bigint>,
    early: array<timestamp>, closed_at: timestamp>>, updated bigint, batch_id bigint"""


def run_pieces(minutes: DataFrame, opens_at: int = OPENS_AT) -> DataFrame:
    """One row per (province, minute) with its ``pieces``, from all ``orders`` of that minute.

    A piece is a row of failures up to and including the next success.  The first and the
    last piece may belong to longer runs; of the others only those that are alerts are kept.
    """
    minute = ["province", "minute"]
    earlier = Window.partitionBy(*minute).orderBy(*ORDER_KEY).rowsBetween(Window.unboundedPreceding, -1)
    orders = minutes.select(*minute, F.inline("orders")).withColumn("piece", F.coalesce(F.sum("is_success").over(earlier), F.lit(0)))
    placed = orders.withColumn("place", F.row_number().over(Window.partitionBy(*minute, "piece").orderBy(*ORDER_KEY)))
    failed = F.col("is_success") == 0
    pieces = placed.groupBy(*minute, "piece").agg(
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.struct(*ORDER_KEY))).alias("first"),
        F.collect_list(F.when(failed & (F.col("place") <= opens_at), F.col("msg_ts"))).alias("early"),
        F.max(F.when(~failed, F.col("msg_ts"))).alias("closed_at"),
    )
    needed = pieces.filter((F.col("piece") == 0) | F.col("closed_at").isNull() | (F.col("failures") >= opens_at))
    return needed.groupBy(*minute).agg(F.collect_list(F.struct("piece", "failures", "first", "early", "closed_at")).alias("pieces"))


def chained_alerts(minutes: DataFrame, opens_at: int = OPENS_AT) -> DataFrame:
    """The alerts of all provinces, from the pieces of their minutes.

    ``updated`` is the last batch that brought an order of any minute the run touches.
    """
    earlier = Window.partitionBy("province").orderBy("minute", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = minutes.select("province", "minute", "updated", F.inline("pieces"))
    runs = pieces.withColumn("run", F.coalesce(F.count("closed_at").over(earlier), F.lit(0)))
    alerts = runs.groupBy("province", "run").agg(
        F.min("first").alias("first"),
        F.get(F.array_sort(F.flatten(F.collect_list("early"))), F.lit(opens_at - 1)).alias("opened_at"),
        F.min("closed_at").alias("closed_at"),
        F.sum("failures").alias("failures"),
        F.max("updated").alias("updated"),
    )
    first = [F.col(f"first.{c}").alias(c) for c in ("topic", "partition", "offset")]
    return alerts.filter(F.col("failures") >= opens_at).select(
        "province", *first, F.col("first.msg_ts").alias("started_at"), "opened_at", "closed_at", "failures", "updated"
    )


def failure_alerts(spark: SparkSession, facts: DataFrame, root: str, opens_at: int = OPENS_AT) -> DataFrame:
    """Follow runs of failed orders per province; returns the alerts after all input.

    Orders count in the sequence of ``msg_ts``, then topic, partition and offset,
    however they are delivered.  After each batch the alerts that it opened, changed or
    closed are written to ``alerts`` below ``root``, with a null ``closed_at`` while the run
    goes on.  Repeated copies of a message count once.  The state holds a short row per
    order, grouped by province and minute, so that a busy province is spread over tasks.
    """
    orders = facts.groupBy("province", F.date_trunc("minute", "msg_ts").alias("minute")).agg(
        F.collect_set(F.struct(*ORDER_KEY, "is_success")).alias("orders")
    )
    log = ChangeLog(spark, f"{root}/minutes", ["province", "minute"], MINUTES)

    def report(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(int(batch_id)).cast("bigint")
        log.write(run_pieces(batch, opens_at).withColumn("updated", number), batch_id)
        changed = chained_alerts(log.current(), opens_at).filter(F.col("updated") == number)
        write_batches(changed.withColumnRenamed("updated", "batch_id"), f"{root}/alerts")

    run_available(orders.writeStream.outputMode("update").foreachBatch(report), f"{root}/checkpoint")
    return chained_alerts(log.current(), opens_at).drop("updated")
