"""What customers do after a recharge: repeat a failed one, come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def failure_recovery(facts: DataFrame, within_ms: int = 24 * HOUR_MS) -> DataFrame:
    """Per result code, how many failed orders the same account made good in time.

    A failed order is recovered by the account's next successful order, if that was
    requested at most ``within_ms`` later.  The next success is looked for within the
    hour first and then in the first success of each later hour, so no window holds
    all orders of a very active account.  Orders without an account are left out.
    """
    orders = facts.filter(F.col("account_no").isNotNull()).select(
        "account_no", "result_code", "is_success", F.unix_millis("request_ts").alias("at")
    )
    orders = orders.withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    success = F.when(F.col("is_success") == 1, F.col("at"))
    # Backwards in time, so that the frames grow row by row.
    after = Window.partitionBy("account_no", "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_hours = Window.partitionBy("account_no").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = orders.groupBy("account_no", "hour").agg(F.min(success).alias("first"))
    hours = hours.select("account_no", "hour", F.min("first").over(later_hours).alias("later"))
    failed = orders.withColumn("soon", F.min(success).over(after)).filter(F.col("is_success") == 0)
    wait = F.coalesce("soon", "later") - F.col("at")
    waits = failed.join(hours, ["account_no", "hour"]).select("result_code", F.when(wait <= within_ms, wait).alias("wait"))
    return waits.groupBy("result_code").agg(
        F.count(F.lit(1)).alias("failed_orders"),
        F.count("wait").alias("recovered_orders"),
        (F.count("wait") / F.count(F.lit(1))).alias("recovery_rate"),
        F.avg("wait").alias("avg_wait_ms"),
    )


def retention_by_week(facts: DataFrame) -> DataFrame:
    """Accounts by the week of their first successful order, and how many order again in later weeks.

    Weeks start on Monday.  Orders are reduced to one row per account and week first.
    """
    ordered = facts.filter((F.col("is_success") == 1) & F.col("account_no").isNotNull())
    weeks = ordered.select("account_no", F.to_date(F.date_trunc("week", "request_ts")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("account_no"))
    active = (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    own_week = F.when(F.col("weeks_later") == 0, F.col("active_accounts"))
    sized = active.withColumn("cohort_accounts", F.max(own_week).over(Window.partitionBy("cohort_week")))
    retention = F.col("active_accounts") / F.col("cohort_accounts")
    return sized.select("cohort_week", "weeks_later", "cohort_accounts", "active_accounts", retention.alias("retention"))
