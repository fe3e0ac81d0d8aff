"""Approximate heavy hitters with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = 2000


def heavy_hitters(df: DataFrame, column: str, top: int = 10, counters: int = COUNTERS) -> DataFrame:
    """``rank``, value and ``estimate`` of the ``top`` most frequent values of ``column``.

    Spark's frequent-items sketch tracks at most ``counters`` values in a task,
    whatever the number of different ones.
    """
    found = df.agg(F.expr(f"approx_top_k({column}, {top}, {counters})").alias("found"))
    order = F.expr("array_sort(found, (a, b) -> CASE WHEN a.count <> b.count THEN int(sign(b.count - a.count)) WHEN a.item < b.item THEN -1 ELSE 1 END)")
    rows = found.select(F.posexplode(order).alias("at", "one"))
    return rows.select((F.col("at") + 1).alias("rank"), F.col("one.item").alias(column), F.col("one.count").cast("bigint").alias("estimate"))
