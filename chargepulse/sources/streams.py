"""Streaming sources: the recharge topic and the landing folder of log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargepulse.schemas import MESSAGE_SCHEMA


def kafka_options(
    bootstrap_servers: str,
    topics: list[str] | None = None,
    assign_offsets: dict[str, dict[str, int]] | None = None,
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of Spark's Kafka source for the recharge topics.

    Subscribes to ``topics`` from the earliest offset, or, with
    ``assign_offsets`` (``{topic: {partition: offset}}``), reads only those
    partitions from the given offsets.  ``max_offsets_per_trigger`` bounds
    one micro-batch (a total over all partitions).  Messages that expired before
    they were read stop the stream, unless ``fail_on_data_loss`` is off.
    """
    import json

    opts = {"kafka.bootstrap.servers": bootstrap_servers, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if assign_offsets:
        opts["assign"] = json.dumps({t: sorted(int(p) for p in parts) for t, parts in assign_offsets.items()})
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in assign_offsets.items()}
        )
    else:
        opts["subscribe"] = ",".join(topics or [])
        opts["startingOffsets"] = "earliest"
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def kafka_message_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Recharge messages from Kafka as ``topic, partition, offset, msg_ts, value``.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("msg_ts"), "value")


def as_glob(path: str) -> str:
    """``dir/name`` as the one-entry glob ``dir/{name}``.

    The file source accepts a single file (not only a folder) when it is
    named by a glob; the glob matches a folder just as well.
    """
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}" if tail and "{" not in tail else path


def capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured topic (parquet files with the message columns) replayed as a stream.

    New files below ``path`` become new micro-batches; each file is read once.
    ``max_files_per_trigger`` bounds one micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def landed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed log files as a stream of lines: ``file_path, line_no, line``.

    Each file is read whole and exactly once by the file source; its lines are
    numbered from 1 in file order.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(landing_dir).select(F.col("_metadata.file_path").alias("file_path"), "value")
    lines = files.select("file_path", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    return lines.select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def resuming_kafka_options(bootstrap_servers: str, topics: list[str], latest: DataFrame, group_id: str, **options) -> dict[str, str]:
    """Options to start a group on live topics: from its saved offsets, or all of ``topics`` on its first run.

    ``latest`` is the output of ``operators.offsets.latest_commits``; ``options`` are those of :func:`kafka_options`.
    """
    saved = assign_offsets_from_commits(latest, group_id)
    return kafka_options(bootstrap_servers, topics, assign_offsets=saved, group_id=group_id, **options)


def assign_offsets_from_commits(latest: DataFrame, group_id: str) -> dict[str, dict[int, int]]:
    """``{topic: {partition: next_offset}}`` of a group's latest commits, for ``kafka_options``.

    ``latest`` is the output of ``operators.offsets.latest_commits``; it has
    one row per committed partition, which the driver hands to the source anyway.
    Topic names are kept whole, hyphens included.
    """
    out: dict[str, dict[int, int]] = {}
    for r in latest.filter(F.col("group_id") == group_id).select("topic", "partition", "until_offset").collect():
        out.setdefault(r["topic"], {})[int(r["partition"])] = int(r["until_offset"])
    return out
