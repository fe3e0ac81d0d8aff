"""Publishing log lines as keyless topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay_messages(lines: DataFrame, topic: str, partitions: int | None = None) -> DataFrame:
    """One keyless message per log line, its value the line's UTF-8 text unchanged.

    All lines of one file go to the same topic partition and are ordered by
    line number, so a consumer reads each file's lines in order.
    """
    part = F.pmod(F.xxhash64("file_path"), F.lit(partitions)).cast("int") if partitions else F.lit(None).cast("int")
    msgs = lines.select(
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
        "file_path",
        "line_no",
    )
    return msgs.repartition("file_path").sortWithinPartitions("file_path", "line_no")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send messages to a Kafka cluster (needs the Spark Kafka connector on the classpath)."""
    cols = ["topic", "key", "value"] + (["partition"] if "partition" in messages.columns else [])
    (
        messages.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append messages to a message folder with the Kafka record columns (a file-backed topic)."""
    messages.select("topic", "partition", "key", "value", "file_path", "line_no").write.mode("append").parquet(path)
