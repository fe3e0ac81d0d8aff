"""Hand-worked cases of account and settlement reports; all orders are made up."""

import datetime as dt
from decimal import Decimal

from chargepulse.operators.accounts import failure_recovery, retention_by_week
from chargepulse.operators.settlement import channel_settlement

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
MS, HOUR, DAY = dt.timedelta(milliseconds=1), dt.timedelta(hours=1), dt.timedelta(days=1)


def test_a_failure_is_recovered_by_a_later_success_within_a_day(spark):
    rows = [
        ("a", "in time", 0, NOON),
        ("a", "0000", 1, NOON + DAY),
        ("a", "same moment", 0, NOON + DAY),
        ("b", "too late", 0, NOON),
        ("b", "0000", 1, NOON + DAY + MS),
        ("c", "next hour", 0, NOON - MS),
        ("c", "next hour", 0, NOON - HOUR),
        ("c", "0000", 1, NOON),
        ("c", "0000", 1, NOON + HOUR),
        (None, "no account", 0, NOON),
    ]
    orders = spark.createDataFrame(rows, "account_no string, result_code string, is_success int, request_ts timestamp")
    got = {r[0]: tuple(r)[1:] for r in failure_recovery(orders).collect()}
    assert got == {
        "in time": (1, 1, 1.0, 86_400_000.0),
        "same moment": (1, 0, 0.0, None),
        "too late": (1, 0, 0.0, None),
        "next hour": (2, 2, 1.0, 1_800_000.5),
    }


def test_accounts_belong_to_the_week_of_their_first_success(spark):
    rows = [("a", 1, NOON), ("a", 1, NOON + HOUR), ("a", 1, NOON + 14 * DAY), ("b", 0, NOON - 7 * DAY), ("b", 1, NOON + 6 * DAY)]
    orders = spark.createDataFrame(rows, "account_no string, is_success int, request_ts timestamp")
    monday = dt.date(2026, 3, 2)
    assert sorted(tuple(r) for r in retention_by_week(orders).collect()) == [(monday, 0, 2, 2, 1.0), (monday, 2, 2, 1, 0.5)]


def test_a_request_is_settled_once_on_its_first_arrival(spark):
    rows = [
        ("t", 0, 1, NOON + DAY, "r1", NOON, "x", 1, Decimal(10)),
        ("t", 0, 2, NOON + 2 * DAY, "r1", NOON, "y", 1, Decimal(10)),
        ("t", 0, 3, NOON + 2 * DAY, "r2", NOON + 2 * DAY, "x", 1, Decimal(5)),
        ("t", 0, 4, NOON, "r3", NOON, None, 1, Decimal(1)),
        ("t", 0, 5, NOON, "r4", NOON, "x", 0, Decimal(0)),
    ]
    schema = "topic string, partition int, offset long, msg_ts timestamp, request_id string, request_ts timestamp, channel_code string, is_success int, fee decimal(18,2)"
    got = {(r[0], r[1]): tuple(r)[2:] for r in channel_settlement(spark.createDataFrame(rows, schema)).collect()}
    first, second, third = (dt.date(2026, 3, d) for d in (2, 3, 4))
    assert got == {(None, first): (1, 1, 0, 0, 1), ("x", second): (1, 10, 1, 10, 10), ("x", third): (1, 5, 0, 0, 15)}
