"""Runnable streaming jobs over the captured topic in a data folder.

The capture (``recharge_messages``) is replayed as a stream: with one file
it becomes one micro-batch, with a landing folder of files one batch per
trigger.  Each job works below a fresh folder of the checkpoint root.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargepulse.operators.validate import MESSAGE_KEY
from chargepulse.plans.inputs import province_dim
from chargepulse.session import fresh_dir, materialize, use_utc
from chargepulse.sinks.jdbc import JdbcKpiWriter
from chargepulse.sources.streams import capture_stream
from chargepulse.sources.tables import read_table, table_path
from chargepulse.streaming import jobs
from chargepulse.streaming.alerts import failure_alerts
from chargepulse.streaming.kpi_job import KpiStreamJob


def static_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province lookup, read once at start and kept in memory for every batch.

    It is written first, so that the few rows lie in few partitions: each output of
    each batch reads them all.
    """
    dim = materialize(province_dim(spark, data_dir), "provinces").persist()
    dim.count()
    return dim


def _run_on_capture(spark: SparkSession, data_dir: str, job, name: str, dedupe_copies: bool = True) -> DataFrame:
    """Run ``job(spark, facts_stream, root)`` over the capture; release the lookup afterwards."""
    use_utc(spark)
    dim = static_dim(spark, data_dir)
    try:
        stream = capture_stream(spark, table_path(data_dir, "recharge_messages"))
        return job(spark, jobs.stream_facts(stream, dim, dedupe_copies), fresh_dir(spark, name))
    finally:
        dim.unpersist()


def stream_hourly_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_on_capture(spark, data_dir, jobs.hourly_event_windows, "hourly-windows")


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_on_capture(spark, data_dir, jobs.running_province_totals, "running-totals")


def stream_top_provinces_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_on_capture(spark, data_dir, jobs.cumulative_top_provinces, "cumulative-top")


def stream_watermarked_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_on_capture(spark, data_dir, jobs.watermarked_hourly, "watermarked-hourly")


def stream_dedup_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_on_capture(spark, data_dir, jobs.deduplicated_notices, "dedup-notices")


def stream_sliding_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_on_capture(spark, data_dir, jobs.sliding_success_rate, "sliding-rate")


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_on_capture(spark, data_dir, jobs.account_sessions, "account-sessions")


def stream_late_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_on_capture(spark, data_dir, jobs.arrival_delays, "arrival-delays")


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of five or more failed orders per province; the job itself counts copies once."""
    return _run_on_capture(spark, data_dir, failure_alerts, "failure-alerts", dedupe_copies=False)


def run_kpi_stream(
    spark: SparkSession,
    messages: DataFrame,
    data_dir: str,
    root: str,
    trigger: dict | None = None,
    dedupe_copies: bool = True,
    in_order: bool = False,
    **stores,
):
    """Start the main job on ``messages`` with the province list of ``data_dir``.

    ``dedupe_copies`` drops repeated (topic, partition, offset) rows of a
    replayed capture, keeping the keys in streaming state; a Kafka source
    never repeats an offset, so pass False there.  A capture that is replayed
    ``in_order`` of the offsets needs no such state.  ``stores`` are the outputs of
    :class:`KpiStreamJob` beside its tables: ``jdbc``, ``kv_client_factory`` and
    ``prior_kv``, the totals that earlier runs left; ``outputs`` names the tables to write.
    """
    use_utc(spark)
    job = KpiStreamJob(spark, root, static_dim(spark, data_dir), **stores)
    return job, job.run(messages, trigger, dedupe_copies=dedupe_copies, in_order=in_order)


def rank_live(spark: SparkSession, messages: DataFrame, data_dir: str, root: str, url: str) -> DataFrame:
    """The ten busiest provinces of every micro-batch, appended to the SQL table at ``url``.

    Invalid notices are quarantined and the next offset of each partition is saved
    after each batch.  Returns the SQL table.
    """
    writer = JdbcKpiWriter(spark, url)
    job, _ = run_kpi_stream(spark, messages, data_dir, root, jdbc=writer, outputs=("quarantine", "top_provinces", "progress"))
    job.dim.unpersist()
    return writer.read("top_provinces")


def run_strictly(spark: SparkSession, messages: DataFrame, data_dir: str, root: str) -> DataFrame:
    """Run the main job until the first micro-batch with an invalid message.

    Returns the messages to mend, why each is invalid, and the offset at which its
    partition resumes; no rows if the whole input was valid.  Other failures are raised.
    """
    use_utc(spark)
    job = KpiStreamJob(spark, root, static_dim(spark, data_dir), strict=True)
    try:
        job.run(messages, dedupe_copies=True)
    except StreamingQueryException:
        if job.invalid_messages().isEmpty():
            raise
    finally:
        job.dim.unpersist()
    return job.invalid_messages().select("batch_id", *MESSAGE_KEY, "reject_reason", "restart_offset")


def recharge_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job over the whole capture; returns the per-request-key totals store."""
    use_utc(spark)
    stream = capture_stream(spark, table_path(data_dir, "recharge_messages"))
    kv = read_table(spark, data_dir, "kv_totals")
    job, _ = run_kpi_stream(spark, stream, data_dir, fresh_dir(spark, "kpi-stream"), prior_kv=kv)
    job.dim.unpersist()
    return job.request_totals()
