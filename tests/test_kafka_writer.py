"""The broker-topic writer's per-task logic, against an in-memory stand-in client.

The stand-in below is made up for the test: a list per partition plays the
topic, so the skip from the task's own end-offset read and the check of
acknowledged offsets can be exercised without a broker.
"""

from __future__ import annotations

import sys
import types

import pytest

from oncelog.operators.delivery import DeliveryError
from oncelog.sinks import kafka
from oncelog.sources.configs import IngestConfig
from oncelog.sources.files import append_files
from oncelog.streaming.job import run_ingest_to_broker


def _fake_client(log: dict[int, list[str]], shift: int = 0):
    mod = types.ModuleType("confluent_kafka")

    class TopicPartition:
        def __init__(self, topic, partition):
            self.topic, self.partition = topic, partition

    class Consumer:
        def __init__(self, conf):
            pass

        def get_watermark_offsets(self, tp, timeout=None):
            return 0, len(log.setdefault(tp.partition, []))

        def close(self):
            pass

    class Msg:
        def __init__(self, offset):
            self._o = offset

        def offset(self):
            return self._o

    class Producer:
        def __init__(self, conf):
            assert conf["enable.idempotence"] and conf["acks"] == "all"
            self.queue = []

        def produce(self, topic, value, key, partition, on_delivery):
            records = log.setdefault(partition, [])
            records.append(value)
            self.queue.append((on_delivery, len(records) - 1 + shift))

        def __len__(self):
            return len(self.queue)

        def poll(self, timeout):
            # Acknowledges nothing until it is waited for.
            if timeout:
                self.flush()

        def flush(self):
            for cb, off in self.queue:
                cb(None, Msg(off))
            self.queue = []

    mod.TopicPartition, mod.Consumer, mod.Producer = TopicPartition, Consumer, Producer
    return mod


def _rows(partition, start, values):
    return [{"partition": partition, "offset": start + i, "value": v} for i, v in enumerate(values)]


def test_task_sends_only_what_the_partition_lacks(monkeypatch):
    log = {0: ["a", "b"]}
    monkeypatch.setitem(sys.modules, "confluent_kafka", _fake_client(log))
    writer = kafka.PlannedTopicWriter({"topic": "t", "bootstrap.servers": "x"})
    msg = writer.write(iter(_rows(0, 0, ["a", "b", "c", "d"])))
    assert (msg.skipped, msg.sent) == (2, 2) and log[0] == ["a", "b", "c", "d"]
    again = writer.write(iter(_rows(0, 0, ["a", "b", "c", "d"])))
    assert (again.skipped, again.sent) == (4, 0) and log[0] == ["a", "b", "c", "d"]


def test_task_fails_when_an_offset_differs_from_the_plan(monkeypatch):
    log = {1: []}
    monkeypatch.setitem(sys.modules, "confluent_kafka", _fake_client(log, shift=1))
    writer = kafka.PlannedTopicWriter({"topic": "t", "bootstrap.servers": "x"})
    with pytest.raises(DeliveryError):
        writer.write(iter(_rows(1, 0, ["a", "b"])))


def test_speculation_is_refused(spark, monkeypatch):
    plan = spark.createDataFrame([("t", 0, 0, None, "{}")], "topic string, partition int, offset bigint, key string, value string")
    monkeypatch.setattr(kafka, "speculation_enabled", lambda s: True)
    with pytest.raises(DeliveryError):
        kafka.deliver_to_topic(plan, "t", "x", 1)


def test_task_refuses_a_topic_that_ends_before_the_batch(monkeypatch):
    log = {0: ["a"]}
    monkeypatch.setitem(sys.modules, "confluent_kafka", _fake_client(log))
    writer = kafka.PlannedTopicWriter({"topic": "t", "bootstrap.servers": "x"})
    with pytest.raises(DeliveryError, match="before the batch's start"):
        writer.write(iter(_rows(0, 5, ["b"])))
    assert log == {0: ["a"]}


def test_streaming_job_to_a_broker_topic(spark, scratch, monkeypatch):
    log = {0: ["old"], 1: []}
    monkeypatch.setitem(sys.modules, "confluent_kafka", _fake_client(log))
    stop_after: list[int | None] = [2]

    def send(plan, topic, servers, n):
        """Runs each partition's task in this process, where the stand-in client is."""
        for p in range(n):
            rows = [r.asDict() for r in plan.where(f"partition = {p}").orderBy("offset").collect()]
            kafka.PlannedTopicWriter({"topic": topic, "bootstrap.servers": servers}).write(iter(rows[: stop_after[0]]))
        if stop_after[0] is not None:
            raise RuntimeError("stopped part-way")

    monkeypatch.setattr(kafka, "deliver_to_topic", send)
    config = IngestConfig(
        config_id=1, name="t", source_format="parquet", options={"path": f"{scratch}/source"},
        explicit_infer_schema=True, id_column="id", target_topic="t", bootstrap_servers="x",
        checkpoint_dir=f"{scratch}/checkpoint",
    )
    topics = spark.createDataFrame([("t", 2)], "topic string, partitions int")
    append_files(spark.range(20), config.path, 2)
    with pytest.raises(Exception, match="stopped part-way"):
        run_ingest_to_broker(spark, config, topics)
    assert [len(log[0]), len(log[1])] == [3, 2]
    stop_after[0] = None
    run_ingest_to_broker(spark, config, topics)
    expected = sorted(f'{{"id":{i}}}' for i in range(20))
    assert sorted(log[0][1:] + log[1]) == expected and log[0][0] == "old"
    run_ingest_to_broker(spark, config, topics)
    assert len(log[0]) + len(log[1]) == 21
    # The topic is recreated after a batch's starts were stored.
    append_files(spark.range(20, 30), config.path, 1)
    stop_after[0] = 1
    with pytest.raises(Exception, match="stopped part-way"):
        run_ingest_to_broker(spark, config, topics)
    log[0], log[1], stop_after[0] = [], [], None
    with pytest.raises(Exception, match="below the pinned start"):
        run_ingest_to_broker(spark, config, topics)
    assert log == {0: [], 1: []}
