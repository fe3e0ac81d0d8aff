"""Connector adapters that need no server: Kafka options and the key-value writer."""

import json
import os

from chargepulse.session import fresh_dir
from chargepulse.sinks.tables import write_key_values_with
from chargepulse.sources.streams import as_glob, kafka_options


def test_kafka_subscribe_options():
    o = kafka_options("broker:9092", topics=["recharge-notify", "recharge-notify-dr"], max_offsets_per_trigger=8000)
    assert o["subscribe"] == "recharge-notify,recharge-notify-dr"
    assert o["startingOffsets"] == "earliest" and o["maxOffsetsPerTrigger"] == "8000"


def test_kafka_assign_keeps_hyphenated_topics_whole():
    o = kafka_options("broker:9092", assign_offsets={"recharge-notify-dr": {0: 52, 1: 182}})
    assert json.loads(o["assign"]) == {"recharge-notify-dr": [0, 1]}
    assert json.loads(o["startingOffsets"]) == {"recharge-notify-dr": {"0": 52, "1": 182}}


def test_glob_of_a_single_table_file():
    assert as_glob("/data/sf/recharge_messages.parquet") == "/data/sf/{recharge_messages.parquet}"


class FileClient:
    """A made-up key-value client that appends each set to a file of its task."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")
        self.f = open(self.path, "a")

    def set(self, key, field, value):
        self.f.write(json.dumps([key, field, value]) + "\n")

    def close(self):
        self.f.close()


def test_key_value_writer_sets_absolute_values(spark):
    folder = fresh_dir(spark, "t-kv")
    os.makedirs(folder)
    rows = spark.createDataFrame(
        [("202603010000000001", "count", "2"), ("2026030100", None, "7")], "store_key string, field string, value string"
    )
    write_key_values_with(rows, lambda: FileClient(folder))
    write_key_values_with(rows, lambda: FileClient(folder))
    seen = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            for line in f:
                k, fld, v = json.loads(line)
                seen[(k, fld)] = v
    assert seen == {("202603010000000001", "count"): "2", ("2026030100", None): "7"}


def test_redis_client_needs_the_package():
    import pytest

    from chargepulse.sinks import kv

    if kv.redis is not None:
        pytest.skip("redis package present; no server to test against")
    with pytest.raises(RuntimeError):
        kv.redis_totals_factory("localhost")()
