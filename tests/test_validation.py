import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargepulse.functions.measures import fee_amount
from chargepulse.functions.timefmt import compact_timestamp
from chargepulse.operators.validate import classify_messages
from chargepulse.schemas import MESSAGE_SCHEMA
from chargepulse.sources.logs import prepare_log_lines
from chargepulse.sources.province import load_province_dim
from tests import golden

BASE = {
    "serviceName": "reChargeNotifyReq",
    "bussinessRst": "0000",
    "chargefee": "1000",
    "requestId": "202401011000000001001",
    "receiveNotifyTime": "20240101100001500",
    "provinceCode": "100",
}


def _json(fields):
    import json

    return json.dumps(fields).encode()


def _without(key):
    return {k: v for k, v in BASE.items() if k != key}


def _with(**kw):
    return {**BASE, **kw}


# Each case alters one made-up notice; expected status after validation.
CASES = [
    (b'{"serviceName":"reChargeNotifyReq"', "malformed_json"),
    (b"", "malformed_json"),
    (None, "malformed_json"),
    (b"\xff\xfe{}", "malformed_json"),
    (b"[1, 2]", "malformed_json"),
    (_json({"serviceName": "x"}) + b"] xyz", "malformed_json"),
    (_json({"serviceName": "x"}) + b"],[{}", "malformed_json"),
    (_json({"serviceName": "x"}) + b"," + _json({"serviceName": "x"}) + b"] xyz", "malformed_json"),
    (_json({"serviceName": "x", "list": [1, 2]}), "other_service"),
    (b"ping", "malformed_json"),
    (_json(_without("serviceName")), "missing_service"),
    (_json({"serviceName": "otherService"}), "other_service"),
    (_json(_with(serviceName=" reChargeNotifyReq")), "other_service"),
    (_json(_with(serviceName="rechargenotifyreq")), "valid"),
    (_json(_without("bussinessRst")), "missing_result"),
    (_json(_without("chargefee")), "bad_fee"),
    (_json(_with(chargefee="N/A")), "bad_fee"),
    (_json(_with(bussinessRst="9999", chargefee="N/A")), "valid"),
    (_json(_with(bussinessRst="0000 ", chargefee=None)), "valid"),
    (_json(_without("requestId")), "bad_request_id"),
    (_json(_with(requestId="20240101100000000")), "bad_request_id"),
    (_json(_with(requestId="202413011000000001001")), "bad_request_id"),
    (_json(_with(requestId="202402301000000001001")), "bad_request_id"),
    (_json(_without("receiveNotifyTime")), "bad_notify_time"),
    (_json(_with(receiveNotifyTime="2024010110000150")), "bad_notify_time"),
    (_json(_with(receiveNotifyTime="202401011000015000")), "bad_notify_time"),
    (_json(_with(receiveNotifyTime="2024-01-01 10:00:01.500")), "bad_notify_time"),
    (_json(_without("provinceCode")), "valid"),
]


def test_reject_reasons_in_order(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("t", 0, i, ts, v) for i, (v, _) in enumerate(CASES)], MESSAGE_SCHEMA)
    got = {r["offset"]: r["status"] for r in classify_messages(df).select("offset", "status").collect()}
    assert [got[i] for i in range(len(CASES))] == [s for _, s in CASES]


def test_bare_numbers_decode_as_text(spark):
    rows = [
        (0, b'{"serviceName":"x","chargefee":50.125,"provinceCode":101}'),
        (1, b'{"serviceName":"x","chargefee":50.00,"provinceCode":101}'),
    ]
    df = spark.createDataFrame(rows, "offset long, value binary")
    df = df.selectExpr("'t' topic", "0 partition", "offset", "current_timestamp() msg_ts", "value")
    got = {r["offset"]: (r["charge_fee"], r["province_code"]) for r in classify_messages(df).collect()}
    assert got == {0: ("50.125", "101"), 1: ("50.00", "101")}


def test_text_that_is_not_an_object_has_no_fields(spark):
    # Made-up notices: one with a byte that is no UTF-8, one cut off, none at all, and a good one.
    texts = [b'{"serviceName":"x","provinceCode":"\xff"}', b'{"serviceName":"x"', None, b'{"serviceName":"x","chargefee":5.10}']
    df = spark.createDataFrame([("t", 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(texts)], MESSAGE_SCHEMA)
    got = classify_messages(df).orderBy("offset").select("parsed", "service_name", "charge_fee", "province_code").collect()
    assert [tuple(r) for r in got] == [(False, None, None, None)] * 3 + [(True, "x", "5.10", None)]


NOTICE = _json(_with()).decode()


@pytest.mark.parametrize(
    "text",
    [NOTICE + " xyz", NOTICE + NOTICE, NOTICE + "," + NOTICE, NOTICE.replace('"', "'"), '{"chargefee": NaN}', "[" + NOTICE + "]", "5", "null", ""],
)
def test_text_that_is_not_one_object_is_malformed(spark, text):
    rows = spark.createDataFrame([(text.encode(),)], "value binary")
    df = rows.selectExpr("'t' topic", "0 partition", "0L offset", "current_timestamp() msg_ts", "value")
    assert classify_messages(df).first()["status"] == "malformed_json"


def test_fee_with_a_line_break_is_no_number(spark):
    assert spark.createDataFrame([("10\n",)], "fee string").select(fee_amount(F.col("fee"))).first()[0] is None


@pytest.mark.parametrize(
    "text,expected",
    [("50", "50.00"), ("49.90", "49.90"), ("50.125", "50.13"), ("0.145", "0.15"), ("N/A", None), ("1,000", None)],
)
def test_fee_rounds_half_away_from_zero(spark, text, expected):
    got = spark.createDataFrame([(text,)], "c string").select(fee_amount(F.col("c"))).first()[0]
    assert got == (Decimal(expected) if expected else None)


def test_compact_timestamp_is_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        vals = ["20260301114259305", "20261301114259305", "20260229000000000", "20260301240000000"]
        df = spark.createDataFrame([(v,) for v in vals], "c string")
        got = [r[0] for r in df.select(F.unix_millis(compact_timestamp(F.col("c")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1772365379305, None, None, None]


def test_province_lines_odd_tokens(spark):
    lines = ["code name", "124  Morulul", "117 Fenhol ", "111 Ullin (old)", "105 Ulven", "105 Ulven"]
    dim = load_province_dim(golden.province_lines(spark, lines))
    got = sorted(tuple(r) for r in dim.select("code", "name").collect())
    assert got == [("105", "Ulven"), ("111", "Ullin"), ("117", "Fenhol"), ("124", ""), ("code", "name")]


def test_province_line_without_name_fails(spark):
    dim = load_province_dim(golden.province_lines(spark, ["100 Alpha", "200"]))
    with pytest.raises(Exception, match="line 2"):
        dim.collect()


def test_log_line_preparation(spark):
    # Made-up landed lines: a byte-order mark, a comment, blanks and a carriage return.
    rows = [
        ("f", 1, "\ufeff# rotated"),
        ("f", 2, "  {\"a\":1}\r"),
        ("f", 3, "   "),
        ("f", 4, "\ufeff{\"b\":2}"),
        ("f", 4, "\ufeff{\"b\":2}"),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = sorted(tuple(r) for r in prepare_log_lines(df).distinct().collect())
    assert got == [("f", 2, '{"a":1}'), ("f", 4, '{"b":2}')]
