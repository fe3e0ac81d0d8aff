"""Consecutive numbers in a global order, without bringing any group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargepulse.session import materialize


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``at`` (0, 1, 2 ... within ``group``) and ``of``, the size of the group.

    Rows are sorted by ``group`` and ``order`` into ranges, so that a large group lies in
    many of them.  Each range counts its own rows; only the counts of the ranges are added up.
    A null group is a group.  Ties have any order, so ``order`` should leave none that matter.
    """
    by = [F.col(group), *order]
    rows = materialize(rows, "unsorted-rows")  # read twice: to find the ranges, and to sort
    placed = materialize(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id()), "sorted-rows"
    ).withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy("range", group).agg(F.min("place").alias("start"), F.count("*").alias("n"))
    so_far, whole = Window.partitionBy(group).orderBy("range"), Window.partitionBy(group)
    shifts = ranges.select(
        F.col("range").alias("of range"), F.col(group).alias("of group"),
        (F.sum("n").over(so_far) - F.col("n") - F.col("start")).alias("shift"), F.sum("n").over(whole).alias("of"),
    )
    same = (F.col("range") == F.col("of range")) & F.col(group).eqNullSafe(F.col("of group"))
    return placed.join(shifts, same).select(*rows.columns, (F.col("place") + F.col("shift")).alias("at"), "of")
