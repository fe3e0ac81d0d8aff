"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC_CONF = "spark.sql.session.timeZone"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Day and hour keys of arrival times (``msg_ts``) and the rendering of
    timestamps are defined in UTC, so every job calls this first.
    """
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")
    if spark.conf.get("spark.sql.adaptive.enabled", "true") != "true":
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that all executors and the
    driver see.  The session's setting is used as given; only when it is
    unset (a local session, as in tests) a private temporary folder is
    created and registered as the context's checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    ctx = spark.sparkContext
    if not root:
        root = ctx.getCheckpointDir()
    if not root and not ctx.master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="chargepulse-")
        ctx.setCheckpointDir(root)
    elif ctx.getCheckpointDir() is None:
        ctx.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a parquet table below the checkpoint root and read it back.

    Used before multi-pass work (model fitting, repeated scalar lookups): later
    passes read the written columns instead of recomputing the plan, and the
    lineage is cut, so a lost executor costs a re-read of shared files.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


SHUFFLE_CONF = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streaming queries inside this block with ``n`` state partitions.

    A stateful stream fixes its number of state partitions at its first
    start (it is kept in the checkpoint).  By default it is twice the
    cluster's cores; the session's own setting is restored on exit.
    """
    n = n or 2 * spark.sparkContext.defaultParallelism
    old = spark.conf.get(SHUFFLE_CONF)
    spark.conf.set(SHUFFLE_CONF, str(n))
    try:
        yield n
    finally:
        spark.conf.set(SHUFFLE_CONF, old)


BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, most: int = 4 << 20):
    """Hand Python functions about ``most`` bytes at once, as long as this block runs.

    A batch is held several times, by the JVM and by Python, for every task of an
    executor.  By default it may have 64 MB, which long texts or binary columns reach.
    """
    old = spark.conf.get(BATCH_BYTES_CONF, None)
    spark.conf.set(BATCH_BYTES_CONF, str(most))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(BATCH_BYTES_CONF)
        else:
            spark.conf.set(BATCH_BYTES_CONF, old)


BLOOM_CONF = "spark.sql.optimizer.runtime.bloomFilter."


@contextmanager
def filtered_before_joins(spark: SparkSession, keys: int = 20_000_000):
    """Joins planned inside this block drop most rows without a partner before they shuffle.

    For joins of wide rows with the ids that a filter selects, where neither side is small
    enough to be sent around.  Spark collects the ids in a Bloom filter of 8 MB, whatever
    their number.  Far above ``keys`` ids it lets more rows through; the join then removes them.
    """
    values = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        f"{BLOOM_CONF}enabled": "true",
        f"{BLOOM_CONF}applicationSideScanSizeThreshold": "0",
        f"{BLOOM_CONF}creationSideThreshold": "1t",
        f"{BLOOM_CONF}expectedNumItems": str(keys),
        f"{BLOOM_CONF}maxNumItems": str(keys),
        f"{BLOOM_CONF}numBits": str(1 << 26),
    }
    old = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in old.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
