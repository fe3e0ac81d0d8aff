"""Analytic reports over the order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargepulse.operators.joins import lookup
from chargepulse.schemas import MONEY

SLA_TARGET_MS = 5000
LATE_AFTER_MS = 3_600_000


def _money_sum(col: str = "fee"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def avg_latency_by_province_hour(facts: DataFrame) -> DataFrame:
    """Orders and mean latency (failed and negative included) per province and hour."""
    return facts.groupBy("province", "hour_key").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("latency_ms") / F.count(F.lit(1))).cast("double").alias("avg_latency_ms"),
    )


def latency_quantiles_by_province(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th latency percentiles per province, approximated.

    ``percentile_approx`` keeps a mergeable quantile summary per province, so
    a province holding a large share of all orders is summarised inside each
    task; the rank error is at most ``1 / accuracy`` of the province's orders.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return facts.groupBy("province").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "province",
        "orders",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p95_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def latency_sla_by_province(facts: DataFrame, target_ms: int = SLA_TARGET_MS) -> DataFrame:
    """Per province and day, orders completed within ``target_ms`` and those beyond it."""
    within = F.sum(F.when(F.col("latency_ms") <= target_ms, 1).otherwise(0)).cast("bigint")
    agg = facts.groupBy("province", "day_key").agg(
        F.count(F.lit(1)).alias("orders"), within.alias("within_target")
    )
    return agg.select(
        "province",
        "day_key",
        "orders",
        "within_target",
        (F.col("orders") - F.col("within_target")).alias("slow_orders"),
        (F.col("within_target") / F.col("orders")).cast("double").alias("within_share"),
    )


def approx_distinct_accounts(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per province and day (HyperLogLog++ sketches)."""
    return (
        facts.filter(F.col("account_no").isNotNull())
        .groupBy("province", "day_key")
        .agg(F.approx_count_distinct("account_no", rsd).cast("bigint").alias("accounts"))
    )


def distinct_accounts_by_day(facts: DataFrame) -> DataFrame:
    """Exact distinct accounts, and paying accounts, per request day.

    Two aggregation levels instead of two distinct aggregates: first one row per
    (day, account) with its orders and whether any succeeded, then per day.
    Both levels combine map-side, so a very busy account stays cheap.
    """
    per_account = facts.groupBy("day_key", "account_no").agg(
        F.count(F.lit(1)).alias("n"), F.max("is_success").alias("paid")
    )
    return per_account.groupBy("day_key").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.count("account_no").alias("accounts"),
        F.count(F.when((F.col("paid") == 1) & F.col("account_no").isNotNull(), 1)).alias(
            "paying_accounts"
        ),
    )


def failure_code_breakdown(facts: DataFrame) -> DataFrame:
    """Failed orders per province and exact result code, with their share of the province's orders."""
    per_code = facts.groupBy("province", "result_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_success").alias("ok")
    )
    province_orders = F.sum("n").over(Window.partitionBy("province"))
    return (
        per_code.withColumn("province_orders", province_orders)
        .filter(F.col("ok") == 0)
        .select(
            "province",
            "result_code",
            F.col("n").alias("failures"),
            (F.col("n") / F.col("province_orders")).cast("double").alias("share"),
        )
    )


def channel_failure_breakdown(facts: DataFrame) -> DataFrame:
    """Failed orders per channel (``none`` when absent) and result code, with their share of the channel."""
    by_channel = facts.withColumn("channel", F.coalesce("channel_code", F.lit("none")))
    per_code = by_channel.groupBy("channel", "result_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_success").alias("ok")
    )
    channel_orders = F.sum("n").over(Window.partitionBy("channel"))
    return (
        per_code.withColumn("channel_orders", channel_orders)
        .filter(F.col("ok") == 0)
        .select(
            "channel",
            "result_code",
            F.col("n").alias("failures"),
            (F.col("n") / F.col("channel_orders")).cast("double").alias("share"),
        )
    )


def fee_amount_mix(facts: DataFrame) -> DataFrame:
    """Successful orders per distinct fee, the amount they bring and their revenue share.

    The grand total is a scalar subquery, evaluated once and broadcast.
    """
    ok = facts.filter(F.col("is_success") == 1)
    total = ok.agg(F.sum("fee").alias("t")).scalar()
    per_fee = ok.groupBy("fee").agg(F.count(F.lit(1)).alias("orders"))
    amount = (F.col("fee") * F.col("orders")).cast(MONEY)
    return per_fee.select(
        "fee",
        "orders",
        amount.alias("amount"),
        F.try_divide(amount.cast("double"), total.cast("double")).alias("revenue_share"),
    )


def _hour_ts(hour_key):
    """The UTC start of an hour key ``yyyyMMddHH``."""
    return F.to_timestamp(F.concat(hour_key, F.lit("Z")), "yyyyMMddHHX")


def province_hour_grid(facts: DataFrame, dim: DataFrame, unknown: str = "UNKNOWN") -> DataFrame:
    """Every (province, hour) cell between the first and last order hour, zeros filled.

    Provinces are the names of the lookup plus UNKNOWN; their list is bounded
    by the province list and travels as one array that each hour row explodes.
    """
    cells = facts.groupBy("province", "hour_key").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.count(F.lit(1)) - F.sum("is_success")).cast("bigint").alias("failures"),
    )
    names = dim.agg(
        F.array_sort(F.array_union(F.collect_set("name"), F.array(F.lit(unknown)))).alias("n")
    ).scalar()
    span = facts.agg(F.min("hour_key").alias("lo"), F.max("hour_key").alias("hi"))
    hours = span.select(
        F.explode(F.sequence(_hour_ts(F.col("lo")), _hour_ts(F.col("hi")), F.expr("INTERVAL 1 HOUR"))).alias("h")
    ).select(F.date_format("h", "yyyyMMddHH").alias("hour_key"))
    grid = hours.select("hour_key", F.explode(names).alias("province"))
    return grid.join(cells, ["province", "hour_key"], "left").select(
        "province",
        "hour_key",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )


def kpi_rollup_province_day(facts: DataFrame) -> DataFrame:
    """Orders, amount and successes by (province, day), province, day and in total."""
    cube = facts.cube("province", "day_key").agg(
        F.grouping_id().alias("g"),
        F.count(F.lit(1)).alias("orders"),
        _money_sum().alias("amount"),
        F.sum("is_success").cast("bigint").alias("successes"),
    )
    level = (
        F.when(F.col("g") == 0, "province_day")
        .when(F.col("g") == 1, "province")
        .when(F.col("g") == 2, "day")
        .otherwise("total")
    )
    return cube.select(level.alias("level"), "province", "day_key", "orders", "amount", "successes")


def hourly_top_provinces(facts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest provinces of every request hour, ranked within the hour."""
    per = facts.groupBy("hour_key", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_success").cast("bigint").alias("successes")
    )
    w = Window.partitionBy("hour_key").orderBy(F.desc("orders"), F.asc("province"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("hour_key", "rank", "province", "orders", "successes")
    )


def negative_latency_orders(facts: DataFrame) -> DataFrame:
    """Orders completed before they were requested (latency below 0)."""
    return facts.filter(F.col("latency_ms") < 0).select(
        "topic", "partition", "offset", "request_id", "province", "latency_ms"
    )


def late_arrivals_by_hour(facts: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per request hour: orders, those arriving more than an hour late, and the largest delay."""
    delay = F.unix_millis("msg_ts") - F.unix_millis("request_ts")
    return (
        facts.select("hour_key", delay.alias("delay"))
        .groupBy("hour_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("delay") > late_after_ms, 1)).alias("late_orders"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def failure_rate_outlier_hours(facts: DataFrame, min_orders: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Province-hours whose failure rate exceeds the province's mean by ``z_limit`` deviations."""
    per = (
        facts.groupBy("province", "hour_key")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_success").alias("ok"))
        .filter(F.col("orders") >= min_orders)
        .withColumn("failures", (F.col("orders") - F.col("ok")).cast("bigint"))
        .withColumn("rate", F.col("failures") / F.col("orders"))
    )
    w = Window.partitionBy("province")
    scored = per.withColumn("mean", F.avg("rate").over(w)).withColumn("sd", F.stddev_pop("rate").over(w))
    flagged = scored.filter((F.col("sd") > 0) & (F.col("rate") > F.col("mean") + z_limit * F.col("sd")))
    return flagged.select(
        "province",
        "hour_key",
        "orders",
        "failures",
        F.col("rate").cast("double").alias("failure_rate"),
        ((F.col("rate") - F.col("mean")) / F.col("sd")).cast("double").alias("z"),
    )


def day_over_day_revenue(facts: DataFrame) -> DataFrame:
    """Daily orders and amount with the change against the previous calendar day."""
    daily = facts.groupBy("day_key").agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount"))
    prev = daily.select(
        F.date_format(
            F.date_add(F.to_date("day_key", "yyyyMMdd"), 1), "yyyyMMdd"
        ).alias("day_key"),
        F.col("amount").alias("prev_amount"),
    )
    out = daily.join(prev, "day_key", "left")
    change = F.when(
        F.col("prev_amount").isNotNull() & (F.col("prev_amount") != 0),
        ((F.col("amount") - F.col("prev_amount")) / F.col("prev_amount")).cast("double"),
    )
    return out.select("day_key", "orders", "amount", "prev_amount", change.alias("change"))


def cumulative_daily_revenue(facts: DataFrame) -> DataFrame:
    """Month-to-date successful amount and orders per province, day by day."""
    daily = facts.groupBy("province", "day_key").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("amount")
    )
    w = (
        Window.partitionBy("province", F.substring("day_key", 1, 6))
        .orderBy("day_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "province",
        "day_key",
        "amount",
        F.sum("amount").over(w).cast(MONEY).alias("cumulative_amount"),
        F.sum("orders").over(w).cast("bigint").alias("cumulative_orders"),
    )


def peak_minute_per_day(facts: DataFrame) -> DataFrame:
    """For each request day, the busiest minute (earliest on ties) and the day's orders."""
    per_minute = facts.groupBy("minute_key").agg(F.count(F.lit(1)).alias("n"))
    per_minute = per_minute.withColumn("day_key", F.substring("minute_key", 1, 8))
    w = Window.partitionBy("day_key").orderBy(F.desc("n"), F.asc("minute_key"))
    return (
        per_minute.withColumn("rn", F.row_number().over(w))
        .withColumn("day_orders", F.sum("n").over(Window.partitionBy("day_key")))
        .filter(F.col("rn") == 1)
        .select(
            "day_key",
            F.col("minute_key").alias("peak_minute"),
            F.col("n").alias("peak_orders"),
            F.col("day_orders").cast("bigint").alias("day_orders"),
        )
    )


def top_accounts_by_spend(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the largest successful amount."""
    per = (
        facts.filter((F.col("is_success") == 1) & F.col("account_no").isNotNull())
        .groupBy("account_no")
        .agg(_money_sum().alias("amount"), F.count(F.lit(1)).alias("orders"))
    )
    top = per.orderBy(F.desc("amount"), F.desc("orders"), F.asc("account_no")).limit(n)
    w = Window.orderBy(F.desc("amount"), F.desc("orders"), F.asc("account_no"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_no", "amount", "orders")


def audit_sample(facts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of orders.

    Each order is kept when a seeded hash of its message key falls below
    ``fraction``; the choice depends only on the order, not on partitioning or
    task order, so the same seed on the same input gives the same rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(1 << 30)) / float(1 << 30)
    return facts.filter(u < fraction).select(
        "topic", "partition", "offset", "request_id", "hour_key", "province", "is_success", "fee", "latency_ms"
    )


def unmatched_province_codes(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Codes on valid orders unknown to the lookup, with orders and whether trimming would match."""
    unmatched = facts.filter(~F.col("province_matched")).groupBy("province_code").agg(
        F.count(F.lit(1)).alias("orders")
    )
    codes = lookup(dim.select(F.col("code").alias("_code")))
    joined = unmatched.join(codes, F.trim(F.col("province_code")) == F.col("_code"), "left")
    return joined.groupBy("province_code", "orders").agg(
        F.coalesce(F.max(F.col("_code").isNotNull()), F.lit(False)).alias("trimmed_match")
    )
