"""Failure alerts over made-up orders, delivered in several batch splits and sequences."""

import datetime as dt
import os
import random
import time

import pytest

from chargepulse.session import fresh_dir
from chargepulse.streaming.alerts import failure_alerts

SCHEMA = "province string, topic string, partition int, offset bigint, msg_ts timestamp, is_success int"
T0 = dt.datetime(2026, 3, 1, 10)


def _stream(spark, batches):
    folder = fresh_dir(spark, "t-orders")
    for i, rows in enumerate(batches):
        sub = f"{folder}/b{i:03d}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(sub)
        for name in os.listdir(sub):
            os.utime(os.path.join(sub, name), (time.time() - 1000 + 10 * i,) * 2)
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder + "/*/*.parquet")


def _plain_alerts(orders):
    out = []
    for province in {o[0] for o in orders}:
        run = []
        for o in sorted({o for o in orders if o[0] == province}, key=lambda o: (o[4], *o[1:4])) + [None]:
            if o and not o[5]:
                run.append(o)
                continue
            if len(run) >= 5:
                out.append((province, *run[0][1:5], run[4][4], o and o[4], len(run)))
            run = []
    return sorted(out, key=str)


def _rows(alerts):
    return sorted((tuple(r) for r in alerts.collect()), key=str)


@pytest.fixture(scope="module")
def orders():
    rng = random.Random(3)
    made = [("ab"[i % 3 == 0], "t", i % 2, i, T0 + dt.timedelta(seconds=7 * (i // 2)), int(rng.random() < 0.15)) for i in range(240)]
    return made + made[50:60]


@pytest.mark.parametrize("split", ["one batch", "in sequence", "reversed", "shuffled"])
def test_alerts_do_not_depend_on_batches_or_delivery(spark, orders, split):
    rows = list(orders)
    if split == "reversed":
        rows.reverse()
    elif split == "shuffled":
        random.Random(1).shuffle(rows)
    size = len(rows) if split == "one batch" else 90
    stream = _stream(spark, [rows[i : i + size] for i in range(0, len(rows), size)])
    want = _plain_alerts(orders)
    assert len(want) > 5 and _rows(failure_alerts(spark, stream, fresh_dir(spark, "t-alerts"))) == want


def test_an_alert_is_reported_before_its_run_ends(spark):
    made = [("a", "t", 0, i, T0 + dt.timedelta(seconds=20 * i), int(i == 8)) for i in range(9)]
    root = fresh_dir(spark, "t-alerts")
    failure_alerts(spark, _stream(spark, [made[:4], made[4:6], made[6:]]), root)
    reports = spark.read.parquet(f"{root}/alerts").select("batch_id", "opened_at", "closed_at", "failures").orderBy("batch_id").collect()
    assert [tuple(r) for r in reports] == [(1, made[4][4], None, 6), (2, made[4][4], made[8][4], 8)]


def test_batches_without_orders_give_no_alerts(spark):
    made = [("a", "t", 0, i, T0, 0) for i in range(6)]
    late = _stream(spark, [made[:2], made[2:]]).filter("offset >= 2")
    assert _rows(failure_alerts(spark, late, fresh_dir(spark, "t-alerts"))) == []
    none = _stream(spark, [made]).filter("offset > 9")
    assert _rows(failure_alerts(spark, none, fresh_dir(spark, "t-alerts"))) == []
