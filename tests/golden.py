"""A small hand-made capture: eight notices in two arrival days, plus a province list.

All values are made up for the tests.  The province list repeats a code
(the later line wins), has an extra token and two codes sharing a name.
"""

from __future__ import annotations

import datetime as dt

from chargepulse.schemas import MESSAGE_SCHEMA

PROVINCE_LINES = ["100 Alpha", "200 Old", "200 Beta extra", "300 Alpha"]

DAY0 = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000","requestId":"202401011000000001001","receiveNotifyTime":"20240101100001500","provinceCode":"100"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":500,"requestId":"202401011000000001002","receiveNotifyTime":"20240101100000250","provinceCode":"300"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","chargefee":"2000","requestId":"202401011059599002003","receiveNotifyTime":"20240101110000100","provinceCode":"200"}',
    '{"serviceName":"otherService"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"300","requestId":"202401011130000003004","receiveNotifyTime":"20240101112959900","provinceCode":"999"}',
]
DAY1 = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"700","requestId":"202401011015000004005","receiveNotifyTime":"20240101101502000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"700","requestId":"202401011015000004005","receiveNotifyTime":"20240101101502000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","requestId":"202401012359599995006","receiveNotifyTime":"20240102000000001","provinceCode":"200"}',
]


def messages(spark, copies: bool = True):
    rows = []
    for day, values in ((1, DAY0), (2, DAY1)):
        for v in values:
            off = len(rows)
            ts = dt.datetime(2024, 1, day, 12, 0, off, tzinfo=dt.timezone.utc)
            rows.append(("t", 0, off, ts, v.encode("utf-8")))
    if copies:
        rows.append(rows[0])
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def province_lines(spark, lines=PROVINCE_LINES):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")
