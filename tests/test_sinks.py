"""Replay safety of the writers: writing a batch again leaves one copy."""

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from chargepulse.session import fresh_dir
from chargepulse.sinks.tables import KeyedTable, read_batches, write_batches
from chargepulse.sinks.topic import publish_to_folder, replay_messages


def _rows(spark, data):
    data = [(b, h, o, Decimal(a)) for b, h, o, a in data]
    return spark.createDataFrame(data, "batch_id bigint, hour_key string, orders bigint, amount decimal(18,2)")


def test_rewriting_a_batch_replaces_its_rows(spark):
    path = fresh_dir(spark, "t-batches")
    write_batches(_rows(spark, [(1, "h1", 2, 1), (2, "h1", 3, 1)]), path)
    write_batches(_rows(spark, [(2, "h1", 3, 1), (2, "h2", 1, 1)]), path)
    got = sorted(tuple(r) for r in read_batches(spark, path).select("batch_id", "hour_key", "orders").collect())
    assert got == [(1, "h1", 2), (2, "h1", 3), (2, "h2", 1)]


def test_keyed_merge_adds_and_skips_replays(spark):
    table = KeyedTable(spark, fresh_dir(spark, "t-keyed"), ["hour_key"], ["orders", "amount"])
    day1 = _rows(spark, [(20260301, "h1", 2, 10), (20260301, "h2", 1, 5)])
    day2 = _rows(spark, [(20260302, "h1", 3, 7)])
    table.merge(day1)
    table.merge(day2)
    table.merge(day2)
    got = sorted(tuple(r) for r in table.current().select("hour_key", "orders", "amount", "last_batch_id").collect())
    assert [(h, o, float(a), b) for h, o, a, b in got] == [("h1", 5, 17.0, 20260302), ("h2", 1, 5.0, 20260301)]


def test_replayed_lines_keep_order_and_multiset(spark):
    lines = spark.createDataFrame(
        [("a", 2, "second"), ("a", 1, "first"), ("b", 1, "x"), ("b", 1, "x")], "file_path string, line_no bigint, line string"
    )
    path = fresh_dir(spark, "t-topic")
    publish_to_folder(replay_messages(lines, "recharge-notify", partitions=4), path)
    back = spark.read.parquet(path)
    assert sorted(r[0] for r in back.select(F.col("value").cast("string")).collect()) == ["first", "second", "x", "x"]
    assert back.filter(F.col("key").isNotNull()).count() == 0
    assert back.groupBy("file_path").agg(F.countDistinct("partition")).filter("`count(DISTINCT partition)` > 1").count() == 0


def test_merge_computes_its_increments_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(orders):
        seen.add(1)
        return orders

    rows = _rows(spark, [(1, "h1", 2, 1), (2, "h1", 3, 1), (2, "h2", 1, 1)])
    rows = rows.withColumn("orders", F.udf(counted, "long")("orders"))
    table = KeyedTable(spark, fresh_dir(spark, "t-once"), ["hour_key"], ["orders"])
    table.merge(rows)
    assert seen.value == 3
    assert {r.hour_key: r.orders for r in table.current().collect()} == {"h1": 5, "h2": 1}
