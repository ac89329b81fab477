"""A message-broker topic as the target, through a Spark Python data source.

The plan is the same as for the log table: every record has a planned
partition and offset.  The writer differs in where the skip happens: a
broker topic can be appended to only by sending, and a retried Spark task
must not resend what its earlier attempt already sent.  So each write task
owns one topic partition, reads that partition's end offset itself when it
starts, drops the planned records below it, sends the rest in offset order
with idempotent, one-in-flight, all-replica acknowledgement, and checks that
every acknowledged offset equals the planned one.

The client is ``confluent_kafka`` if it can be imported.  Nothing here runs
without one and a reachable broker.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from oncelog.operators.delivery import DeliveryError

# Producer settings that keep a partition's records in order and sent once.
ORDERED_PRODUCER = {
    "enable.idempotence": True,
    "acks": "all",
    "max.in.flight.requests.per.connection": 1,
    "retries": 5,
}

# How many sends may wait for acknowledgement at a time.
UNCONFIRMED_SENDS = 100


def kafka_client():
    """The client module, or an error naming what is missing."""
    try:
        import confluent_kafka
    except ImportError as e:
        raise RuntimeError("delivering to a broker topic needs the confluent_kafka package") from e
    return confluent_kafka


def broker_ends(topic: str, servers: str, partitions: Iterable[int], **client_options: str) -> dict[int, int]:
    """The next offset of each partition, as the broker reports it."""
    ck = kafka_client()
    consumer = ck.Consumer({"bootstrap.servers": servers, "group.id": "oncelog-end-offsets",
                            "enable.auto.commit": False, **client_options})
    try:
        return {p: consumer.get_watermark_offsets(ck.TopicPartition(topic, p), timeout=60)[1] for p in partitions}
    finally:
        consumer.close()


@dataclass
class PartitionSent(WriterCommitMessage):
    partition: int
    skipped: int
    sent: int


class PlannedTopicWriter(DataSourceWriter):
    """Sends one task's planned records (one topic partition) from its end offset."""

    def __init__(self, options: dict[str, str]):
        self.topic = options["topic"]
        self.servers = options["bootstrap.servers"]
        self.client_options = {k[len("kafka."):]: v for k, v in options.items() if k.startswith("kafka.")}

    def write(self, iterator):
        rows = iter(iterator)
        first = next(rows, None)
        if first is None:
            return PartitionSent(-1, 0, 0)
        partition = int(first["partition"])
        end = broker_ends(self.topic, self.servers, [partition], **self.client_options)[partition]
        if end < int(first["offset"]):
            raise DeliveryError(f"{self.topic}/{partition}: the topic ends at {end}, before the batch's start")
        producer = kafka_client().Producer(
            {"bootstrap.servers": self.servers, **ORDERED_PRODUCER, **self.client_options}
        )
        misplaced: list[str] = []

        def check(planned: int, error, message) -> None:
            if error is not None:
                misplaced.append(f"sending {planned} failed: {error}")
            elif message.offset() != planned:
                misplaced.append(f"the record planned at {planned} landed at {message.offset()}")

        skipped = sent = 0
        for row in chain([first], rows):
            offset = int(row["offset"])
            if int(row["partition"]) != partition:
                raise DeliveryError("a write task received records of two partitions")
            if offset < end:
                skipped += 1
                continue
            producer.produce(self.topic, value=row["value"], key=None, partition=partition,
                             on_delivery=partial(check, offset))
            sent += 1
            # Acknowledgements are checked as they come in, and none may lag far behind.
            producer.poll(0)
            while len(producer) >= UNCONFIRMED_SENDS and not misplaced:
                producer.poll(1)
            if misplaced:
                break
        producer.flush()
        if misplaced:
            raise DeliveryError(f"{self.topic}/{partition}: {misplaced[0]}")
        return PartitionSent(partition, skipped, sent)


class PlannedTopicSource(DataSource):
    """``format("oncelog-topic")``: write planned records to a broker topic."""

    @classmethod
    def name(cls) -> str:
        return "oncelog-topic"

    def schema(self) -> str:
        return "topic string, partition int, offset bigint, key string, value string"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return PlannedTopicWriter(self.options)


def speculation_enabled(spark: SparkSession) -> bool:
    return spark.sparkContext.getConf().get("spark.speculation", "false").strip().lower() == "true"


def deliver_to_topic(plan: DataFrame, topic: str, bootstrap_servers: str, n: int, **client_options) -> None:
    """Send a batch's plan to a broker topic, one in-order writer per partition.

    Refuses to run with speculative execution: two attempts of one task would
    both read the same end offset and both send.
    """
    spark: SparkSession = plan.sparkSession
    if speculation_enabled(spark):
        raise DeliveryError("speculative execution would send records twice; turn spark.speculation off")
    kafka_client()
    spark.dataSource.register(PlannedTopicSource)
    aligned = plan.select("topic", "partition", "offset", "key", "value").repartitionById(n, "partition")
    (
        aligned.sortWithinPartitions("partition", "offset")
        .write.format("oncelog-topic")
        .option("topic", topic)
        .option("bootstrap.servers", bootstrap_servers)
        .options(**{f"kafka.{k}": str(v) for k, v in client_options.items()})
        .mode("append")
        .save()
    )
