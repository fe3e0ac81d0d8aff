"""Streaming KPI jobs over the recharge topic and the landing folder.

Every job takes a streaming DataFrame of messages (from Kafka or from a
replayed capture) and a work folder for its checkpoint and outputs, runs
until the input available now is processed, and returns its result table.
Restarting a job on the same folder continues after the last finished batch.
"""

from __future__ import annotations

from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargepulse.operators import kpis, totals
from chargepulse.operators.facts import attach_province, project_facts
from chargepulse.operators.validate import MESSAGE_KEY, VALID, classify_messages
from chargepulse.schemas import MONEY
from chargepulse.sinks.tables import read_batches, write_batch, write_batches, write_key_values_with
from chargepulse.streaming.outputs import ChangeLog, overwrite_table, run_available

# Session gap: orders less than 10 minutes apart belong to one session.  Spark
# joins windows that touch, so the gap is one microsecond short of 10 minutes.
SESSION_GAP = "599999999 microseconds"


def stream_facts(messages: DataFrame, dim: DataFrame, dedupe_copies: bool = True, in_order: bool = False) -> DataFrame:
    """Order facts of a message stream, with the province attached (stream-static join).

    A replayed capture may hold copies of one (topic, partition, offset); with
    ``dedupe_copies`` they are dropped with the message key kept in state, after
    decoding, so that raw values are not shuffled.  A Kafka source never delivers
    copies, so the state can be skipped there.  A source that delivers each partition
    ``in_order`` of its offsets has the copies of a message in one batch; they are then
    dropped there, without state.
    """
    if dedupe_copies and in_order:
        messages, dedupe_copies = once_per_batch(messages), False
    classified = classify_messages(messages)
    valid = classified.filter(F.col("status") == F.lit(VALID))
    facts = project_facts(valid, MESSAGE_KEY + ["msg_ts"])
    return attach_province(facts.dropDuplicates(MESSAGE_KEY) if dedupe_copies else facts, dim)


def once_per_batch(messages: DataFrame) -> DataFrame:
    """A message stream without the copies that a micro-batch holds of a message.

    ``dropDuplicates`` would keep every key of a stream in state.  Here the copies of a
    message are brought into one task, which keeps the keys of its batch only.  This also
    deals the messages of a single file to all cores before they are decoded.
    """

    def first_copies(batches):
        seen = set()
        for rows in batches:
            keys = zip(*(rows.column(c).to_pylist() for c in MESSAGE_KEY), strict=True)
            yield rows.filter(pa.array([not (k in seen or seen.add(k)) for k in keys], pa.bool_()))

    dealt = messages.repartition(messages.sparkSession.sparkContext.defaultParallelism, *MESSAGE_KEY)
    return dealt.mapInArrow(first_copies, messages.schema)


def hourly_event_windows(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Tumbling request-time hours with unlimited lateness, updated after each batch.

    No watermark: the state of every hour is kept, so a late notice still
    counts towards its request hour.
    """
    agg = facts.groupBy(F.window("request_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(MONEY).alias("amount"),
        F.sum("is_success").cast("bigint").alias("successes"),
    )
    rows = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "amount", "successes")
    log = ChangeLog(spark, f"{root}/out", ["window_start"])
    run_available(rows.writeStream.outputMode("update").foreachBatch(log.write), f"{root}/checkpoint")
    return log.current()


def running_province_totals(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Totals per province in checkpointed state, never expired; changed rows emitted per batch."""
    agg = facts.groupBy("province").agg(*kpis.measure_sums())
    log = ChangeLog(spark, f"{root}/out", ["province"])
    run_available(agg.writeStream.outputMode("update").foreachBatch(log.write), f"{root}/checkpoint")
    return log.current()


def arrival_delays(spark: SparkSession, facts: DataFrame, root: str, accuracy: int = 10_000) -> DataFrame:
    """How late orders arrive on each topic partition, to choose a lateness limit from.

    The delay is arrival minus request time in milliseconds.  Quantiles come from a
    sketch of bounded size per partition, kept in state; their rank is off by at most
    ``1 / accuracy`` of the orders.  ``orders`` and ``max_delay_ms`` are exact.
    """
    delay = F.unix_millis("msg_ts") - F.unix_millis("request_ts")
    agg = facts.withColumn("delay", delay).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.max("delay").alias("max_delay_ms"),
    )
    quantiles = [F.col("q")[i].alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))]
    rows = agg.select("topic", "partition", "orders", *quantiles, "max_delay_ms")
    log = ChangeLog(spark, f"{root}/out", ["topic", "partition"])
    run_available(rows.writeStream.outputMode("update").foreachBatch(log.write), f"{root}/checkpoint")
    return log.current()


def request_key_totals(spark: SparkSession, facts: DataFrame, prior: DataFrame, root: str, client_factory=None) -> DataFrame:
    """Absolute totals per request key, written after each batch for the keys it touched.

    The stream's own sums are checkpointed state; ``prior`` holds the totals of
    earlier runs (see ``totals.stored_hash_totals``) and is added to each.  As totals
    are set and not increased, a batch that runs again writes the same values.
    With ``client_factory`` they also go to a key-value store.  Returns all writes.
    """
    out = f"{root}/out"
    sums = facts.groupBy(F.col("request_key").alias("period")).agg(*kpis.measure_sums())

    def write(batch: DataFrame, batch_id: int) -> None:
        now = totals.add_hash_totals(prior, batch, how="right")
        write_batch(now, out, batch_id)
        if client_factory is not None:
            written = spark.read.schema(now.schema).parquet(f"{out}/batch_id={batch_id}")
            write_key_values_with(totals.hash_rows(written), client_factory)

    # One state partition per core: what a small batch costs is mostly the files of its partitions.
    cores = spark.sparkContext.defaultParallelism
    run_available(sums.writeStream.outputMode("update").foreachBatch(write), f"{root}/checkpoint", cores)
    schema = "period string, orders bigint, amount decimal(18,2), successes bigint, total_latency_ms bigint, batch_id bigint"
    return read_batches(spark, out, schema).select("batch_id", "period", "orders", "amount", "successes", "total_latency_ms")


def cumulative_top_provinces(spark: SparkSession, facts: DataFrame, root: str, n: int = 10) -> DataFrame:
    """The top-``n`` ranking over all orders so far, rewritten after every batch.

    The per-province totals are the streaming state (one row per province);
    after each batch the ranking of the complete totals replaces the table.
    """
    agg = facts.groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_success").cast("bigint").alias("successes")
    )
    out = f"{root}/out"

    def rank(batch: DataFrame, batch_id: int) -> None:
        ranked = kpis.province_ranking(batch).filter(F.col("rank") <= n)
        overwrite_table(
            ranked.select("rank", "province", "orders", (F.col("successes") / F.col("orders")).cast("double").alias("success_rate")),
            out,
        )

    run_available(agg.writeStream.outputMode("complete").foreachBatch(rank), f"{root}/checkpoint")
    return spark.read.parquet(out)


def watermarked_hourly(spark: SparkSession, facts: DataFrame, root: str, lateness: str = "6 hours") -> DataFrame:
    """Hourly orders over request time with a lateness limit; closed hours are emitted once.

    Hours whose end falls behind the watermark (latest request time minus
    ``lateness``) are written once and their state is dropped; notices for an
    hour already closed are not counted.  Hours still open when the input
    ends stay in state until later input moves the watermark past them.
    """
    agg = (
        facts.withWatermark("request_ts", lateness)
        .groupBy(F.window("request_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_success").cast("bigint").alias("successes"))
    )
    rows = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "successes")
    out = f"{root}/out"
    run_available(rows.writeStream.outputMode("append").format("parquet").option("path", out), f"{root}/checkpoint")
    return spark.read.schema("window_start timestamp, window_end timestamp, orders bigint, successes bigint").parquet(out)


def deduplicated_notices(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Hourly orders counting each request id once; the earliest-arriving copy counts.

    State holds one row per request id seen: its number of copies and the
    outcome and fee of the copy with the smallest (msg_ts, topic, partition,
    offset).
    """
    first = F.struct("msg_ts", "topic", "partition", "offset")
    agg = facts.groupBy("hour_key", "request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("is_success", "fee"), first).alias("kept"),
    )
    rows = agg.select("hour_key", "request_id", "copies", F.col("kept.is_success").alias("is_success"), F.col("kept.fee").alias("fee"))
    log = ChangeLog(spark, f"{root}/out", ["hour_key", "request_id"])
    run_available(rows.writeStream.outputMode("update").foreachBatch(log.write), f"{root}/checkpoint")
    per_id = log.current()
    return per_id.groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_success") == 1, F.col("fee"))), F.lit(0)).cast(MONEY).alias("amount"),
        F.sum("is_success").cast("bigint").alias("successes"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("retries_dropped"),
    )


def sliding_success_rate(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Success rate over sliding 3-hour request-time windows advancing by one hour."""
    agg = facts.groupBy(F.window("request_ts", "3 hours", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("is_success").cast("bigint").alias("successes")
    )
    rows = agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "orders",
        "successes",
        (F.col("successes") / F.col("orders")).cast("double").alias("success_rate"),
    )
    log = ChangeLog(spark, f"{root}/out", ["window_start"])
    run_available(rows.writeStream.outputMode("update").foreachBatch(log.write), f"{root}/checkpoint")
    return log.current()


def account_sessions(spark: SparkSession, facts: DataFrame, root: str, lateness: str | None = None) -> DataFrame:
    """Sessions of one account's recharge attempts: each less than 10 minutes after the previous.

    Session windows merge in the streaming state as attempts arrive, so a late
    attempt can join two sessions.  Without ``lateness`` every session stays
    in state and the complete set is rewritten after each batch (exact for
    any arrival order).  With ``lateness`` a watermark closes sessions that
    end before it, emits each once and frees its state; attempts later than
    the watermark are then not counted.
    """
    with_account = facts.filter(F.col("account_no").isNotNull())
    if lateness:
        with_account = with_account.withWatermark("request_ts", lateness)
    agg = with_account.groupBy("account_no", F.session_window("request_ts", SESSION_GAP).alias("s")).agg(
        F.min("request_ts").alias("session_start"),
        F.max("request_ts").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"),
        (F.count(F.lit(1)) - F.sum("is_success")).cast("bigint").alias("failures"),
        (F.max("is_success") == 1).alias("succeeded"),
    )
    rows = agg.select("account_no", "session_start", "session_end", "attempts", "failures", "succeeded")
    out = f"{root}/out"
    with local_session_merge(spark):
        if lateness:
            writer = rows.writeStream.outputMode("append").format("parquet").option("path", out)
            run_available(writer, f"{root}/checkpoint")
            return spark.read.schema(rows.schema).parquet(out)

        def replace(batch: DataFrame, batch_id: int) -> None:
            overwrite_table(batch, out)

        run_available(rows.writeStream.outputMode("complete").foreachBatch(replace), f"{root}/checkpoint")
    return spark.read.parquet(out)


LOCAL_SESSION_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


@contextmanager
def local_session_merge(spark: SparkSession):
    """Merge session windows inside each input partition before the shuffle.

    A very active account then sends one partial session per task instead of
    every attempt, the same map-side combining keyed sums get.
    """
    old = spark.conf.get(LOCAL_SESSION_MERGE, "false")
    spark.conf.set(LOCAL_SESSION_MERGE, "true")
    try:
        yield
    finally:
        spark.conf.set(LOCAL_SESSION_MERGE, old)


def batch_offset_ranges(spark: SparkSession, messages: DataFrame, root: str, dedupe_copies: bool = True, in_order: bool = False) -> DataFrame:
    """Per micro-batch and partition: first and last offset read and the messages taken.

    The batch size is bounded by the source (``maxOffsetsPerTrigger`` for
    Kafka, ``maxFilesPerTrigger`` for a landing folder of offset blocks);
    this job records what every batch received, as its progress trail.
    ``dedupe_copies`` counts the copies of a message once and keeps all keys in state
    for it.  A source that delivers each partition ``in_order`` of its offsets has
    the copies of a message in one batch, so it needs no state.
    """
    m = messages.dropDuplicates(MESSAGE_KEY) if dedupe_copies and not in_order else messages
    taken = F.count_distinct("offset") if dedupe_copies and in_order else F.count(F.lit(1))
    out = f"{root}/out"

    def record(batch: DataFrame, batch_id: int) -> None:
        ranges = batch.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            taken.alias("messages"),
        )
        write_batch(ranges, out, batch_id)

    run_available(m.writeStream.foreachBatch(record), f"{root}/checkpoint")
    schema = "topic string, partition int, first_offset bigint, last_offset bigint, messages bigint, batch_id bigint"
    return spark.read.schema(schema).parquet(out).select("batch_id", "topic", "partition", "first_offset", "last_offset", "messages")


def landed_file_counts(spark: SparkSession, lines: DataFrame, dim: DataFrame, root: str) -> DataFrame:
    """Hourly orders and successes of landed log files, kept current as files arrive.

    Per micro-batch the new files' lines are cleaned, validated (invalid lines
    go to the quarantine table with file, line number and reason) and counted
    per request hour; the hour table is the sum of the batch increments.
    """
    from chargepulse.operators.facts import line_facts
    from chargepulse.operators.validate import LINE_KEY, classify, quarantine
    from chargepulse.sources.logs import prepare_log_lines

    def process(batch: DataFrame, batch_id: int) -> None:
        prepared = prepare_log_lines(batch).persist()
        tag = F.lit(int(batch_id)).cast("bigint")
        q = quarantine(classify(prepared, F.col("text"), LINE_KEY), LINE_KEY, [])
        write_batches(q.withColumn("batch_id", tag), f"{root}/quarantine")
        f = line_facts(prepared, dim)
        inc = f.groupBy("hour_key").agg(F.count(F.lit(1)).alias("orders"), F.sum("is_success").cast("bigint").alias("successes"))
        write_batches(inc.withColumn("batch_id", tag), f"{root}/hour_increments")
        prepared.unpersist()

    run_available(lines.writeStream.foreachBatch(process), f"{root}/checkpoint")
    inc = spark.read.parquet(f"{root}/hour_increments")
    return inc.groupBy("hour_key").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("successes").cast("bigint").alias("successes")
    )
