"""Join helpers: lookups of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(df: DataFrame) -> DataFrame:
    """A small lookup side of a join, left to the planner's size check.

    Spark broadcasts a join side only when its estimated size (from the
    scanned files) is below ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution re-plans with the sizes measured at run time.  A
    lookup that outgrows the threshold is joined by a shuffle instead, so no
    unchecked broadcast is forced here.
    """
    return df

