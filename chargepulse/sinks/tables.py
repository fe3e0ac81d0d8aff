"""File-table sinks: per-batch tables, keyed merge tables and key-value totals."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargepulse.session import materialize


def write_batches(df: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Write rows partitioned by ``batch_col``, replacing only the batches present.

    Dynamic partition overwrite makes a rerun of a batch replace its rows
    instead of appending them again, and leaves other batches untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int, batch_col: str = "batch_id") -> None:
    """Write the rows of one batch into the table of :func:`write_batches`, replacing what it held of that batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{batch_col}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_batches`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class KeyedTable:
    """A table keyed by ``keys`` into which batches of increments are merged.

    Each merge writes a complete new version folder, then appends the merged
    batch ids with that version number to a log.  Readers take the largest
    logged version, so a merge that stops half-way is never seen; batches
    already in the log are skipped, so merging a batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], sums: list[str], batch_col: str = "batch_id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.sums = sums
        self.batch_col = batch_col
        self.log_path = f"{self.path}/merged_batches"

    def merged_batches(self) -> DataFrame | None:
        """The merge log (``batch_col``, ``version``), or None before the first merge."""
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise  # the log may exist: merging without it would lose what is stored
            return None

    def version(self) -> int | None:
        log = self.merged_batches()
        return None if log is None else log.agg(F.max("version")).first()[0]

    def current(self) -> DataFrame | None:
        v = self.version()
        return None if v is None else self.spark.read.parquet(f"{self.path}/versions/v={v}")

    def merge(self, increments: DataFrame) -> int | None:
        """Merge increments (``batch_col``, keys, sums); returns the version now current.

        Batches are applied together in one step, which equals applying them
        one by one in batch order: sums add up and ``last_<batch_col>``
        records the latest batch that touched a key.
        """
        increments = materialize(increments, "merged-increments")  # read several times below
        log = self.merged_batches()
        if log is not None:
            increments = increments.join(log.select(self.batch_col), self.batch_col, "left_anti")
        if increments.isEmpty():
            return self.version()
        last = f"last_{self.batch_col}"
        new = increments.groupBy(*self.keys).agg(
            *[F.sum(c).cast(increments.schema[c].dataType).alias(c) for c in self.sums], F.max(self.batch_col).alias(last)
        )
        cur = self.current()
        if cur is not None:
            new = cur.alias("o").join(new.alias("n"), self.keys, "full_outer").select(
                *self.keys,
                *[
                    (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0)))
                    .cast(cur.schema[c].dataType)
                    .alias(c)
                    for c in self.sums
                ],
                F.greatest(F.col(f"o.{last}"), F.col(f"n.{last}")).alias(last),
            )
        prev = self.version()
        version = 0 if prev is None else prev + 1
        new.write.mode("overwrite").parquet(f"{self.path}/versions/v={version}")
        merged_ids = increments.select(self.batch_col).distinct().withColumn("version", F.lit(version))
        merged_ids.write.mode("append").parquet(self.log_path)
        return version


class ParquetKeyValueStore:
    """Key-value totals kept as a table of ``store_key, field, value`` text rows.

    It is the file-based counterpart of a hash store: writes set absolute
    values per key and field, never increments, so replaying a batch is safe.
    """

    SCHEMA = "store_key string, field string, value string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame) -> None:
        rows.select("store_key", "field", "value").write.mode("overwrite").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


def write_key_values_with(rows: DataFrame, client_factory) -> None:
    """Set absolute ``store_key, field, value`` rows in an external store.

    ``client_factory()`` is called once per task and must return an object
    with ``set(store_key, field, value)`` and ``close()``; field null means a
    plain counter.  Setting absolute values keeps replays harmless.
    """

    def write_partition(it):
        client = client_factory()
        try:
            for r in it:
                client.set(r["store_key"], r["field"], r["value"])
        finally:
            client.close()

    rows.select("store_key", "field", "value").foreachPartition(write_partition)
