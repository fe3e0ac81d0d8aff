from decimal import Decimal

from pyspark.sql import functions as F

from chargepulse.operators import kpis
from chargepulse.operators.facts import message_facts
from chargepulse.sources.province import load_province_dim
from tests import golden


def facts(spark):
    return message_facts(golden.messages(spark), load_province_dim(golden.province_lines(spark)))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_province_lookup_last_line_wins(spark):
    dim = load_province_dim(golden.province_lines(spark))
    assert rows(dim, "code", "name", "line_no") == [("100", "Alpha", 1), ("200", "Beta", 3), ("300", "Alpha", 4)]


def test_overview_by_request_key(spark):
    out = kpis.overview(facts(spark), "request")
    assert rows(out, "period", "orders", "amount", "successes", "total_latency_ms") == [
        ("202401011000000001", 2, Decimal("1500.00"), 2, 1750),
        ("202401011015000004", 2, Decimal("1400.00"), 2, 4000),
        ("202401011059599002", 1, Decimal("0.00"), 0, 200),
        ("202401011130000003", 1, Decimal("300.00"), 1, -100),
        ("202401012359599995", 1, Decimal("0.00"), 0, 2),
    ]


def test_orders_per_hour(spark):
    out = kpis.orders_per_period(facts(spark), "hour")
    assert rows(out, "period", "orders") == [("2024010110", 5), ("2024010111", 1), ("2024010123", 1)]


def test_legacy_top_provinces(spark):
    out = kpis.top_provinces_legacy(facts(spark))
    assert rows(out, "rank", "label", "orders", "success_rate") == [
        (1, "Some(Beta)", 4, 0),
        (2, "Some(Alpha)", 2, 1),
        (3, "None", 1, 1),
    ]


def test_copies_of_one_offset_count_once_and_join_keeps_rows(spark):
    f = facts(spark)
    assert f.count() == 7
    assert f.filter(F.col("province") == "UNKNOWN").count() == 1


def test_laws_orders_equal_successes_plus_failures(spark):
    f = facts(spark)
    t = f.agg(F.count("*").alias("n"), F.sum("is_success").alias("ok")).first()
    failures = kpis.province_hour_failures(f).agg(F.sum("failures")).first()[0]
    assert t.n == t.ok + failures
