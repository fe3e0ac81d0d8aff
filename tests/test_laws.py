"""Jobs whose output is approximate, sampled or learned: checked against exact
computations over the same facts."""

import math
from pyspark.sql import functions as F

from chargepulse.operators import approx
from chargepulse.plans import inputs, queries


def test_approx_top_provinces_error_bounds(spark, mid_dir):
    f = inputs.facts(spark, mid_dir, ["province"])
    exact = {r[0]: r[1] for r in f.groupBy("province").count().collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = queries.approx_top_provinces(spark, mid_dir).collect()
    assert len(got) <= 10
    reported = {r["province"] for r in got}
    for r in got:
        assert abs(r["orders_estimate"] - exact[r["province"]]) <= 0.001 * n
        assert exact[r["province"]] >= tenth - 0.002 * n
    for p, c in exact.items():
        if c > tenth + 0.002 * n:
            assert p in reported


def test_heavy_hitters_with_few_counters_stay_within_bound(spark):
    # Made-up skewed column: one value holds a third of the rows.
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("k"))
    exact = {r[0]: r[1] for r in df.groupBy("k").count().collect()}
    got = approx.heavy_hitters(df.repartition(4), "k", top=3, counters=50).collect()
    assert got[0]["k"] == "hot"
    for r in got:
        assert abs(exact[r["k"]] - r["estimate"]) <= 30000 / 51


def test_latency_quantiles_rank_error(spark, mid_dir):
    f = inputs.facts(spark, mid_dir, ["province", "latency_ms"])
    lat = {}
    for r in f.collect():
        lat.setdefault(r["province"], []).append(r["latency_ms"])
    for r in queries.latency_quantiles_by_province(spark, mid_dir).collect():
        xs = sorted(lat[r["province"]])
        n = len(xs)
        assert r["orders"] == n and r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"]
        for q, v in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approx_distinct_accounts_error(spark, mid_dir):
    f = inputs.facts(spark, mid_dir, ["province", "day_key", "account_no"]).filter(F.col("account_no").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in f.groupBy("province", "day_key").agg(F.countDistinct("account_no")).collect()}
    got = queries.approx_distinct_accounts_by_province_day(spark, mid_dir).collect()
    assert len(got) == len(exact)
    errs = [abs(r["accounts"] - exact[(r["province"], r["day_key"])]) / exact[(r["province"], r["day_key"])] for r in got]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_audit_sample_is_reproducible_and_sized(spark, mid_dir):
    a = queries.audit_sample_orders(spark, mid_dir, seed=7)
    b = queries.audit_sample_orders(spark, mid_dir, seed=7)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    n = queries.recharge_facts(spark, mid_dir).count()
    assert abs(len(ra) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    facts = queries.recharge_facts(spark, mid_dir)
    assert a.join(facts, ["topic", "partition", "offset", "request_id", "hour_key", "province", "is_success", "fee", "latency_ms"]).count() == len(ra)


def test_hourly_top_three_never_exceeds_three(spark, mid_dir):
    out = queries.hourly_top_three_provinces(spark, mid_dir)
    assert out.groupBy("hour_key").count().agg(F.max("count")).first()[0] <= 3


def test_sessions_split_exactly_at_ten_minutes(spark):
    import datetime as dt

    # Made-up attempts of two accounts: gaps of exactly 10 minutes and just under.
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a", t0, 1), ("a", t0 + dt.timedelta(minutes=10), 0),
        ("b", t0, 0), ("b", t0 + dt.timedelta(minutes=10, milliseconds=-1), 1),
    ]
    df = spark.createDataFrame(rows, "account_no string, request_ts timestamp, is_success int")
    from chargepulse.streaming.jobs import SESSION_GAP

    s = df.groupBy("account_no", F.session_window("request_ts", SESSION_GAP)).agg(F.count("*").alias("n"))
    assert sorted((r[0], r[2]) for r in s.collect()) == [("a", 1), ("a", 1), ("b", 2)]


def test_overview_grains_agree(spark, mid_dir):
    def totals(df):
        return df.agg(F.sum("orders"), F.sum("amount"), F.sum("successes"), F.sum("total_latency_ms")).first()

    key = totals(queries.overview_by_request_key(spark, mid_dir))
    assert totals(queries.overview_by_hour(spark, mid_dir)) == key
    assert totals(queries.overview_by_day(spark, mid_dir)) == key
    assert queries.orders_per_minute(spark, mid_dir).agg(F.sum("orders")).first()[0] == key[0]


def test_joining_the_lookup_keeps_the_order_count(spark, mid_dir):
    plain = inputs.facts(spark, mid_dir, ["is_success"]).count()
    joined = inputs.facts(spark, mid_dir, ["province"]).count()
    unknown = queries.unmatched_province_codes(spark, mid_dir).agg(F.sum("orders")).first()[0]
    totals = {r["province"]: r["orders"] for r in queries.province_totals(spark, mid_dir).collect()}
    assert plain == joined == sum(totals.values()) and totals.get("UNKNOWN", 0) == unknown
