"""The exactly-once streaming sink, a ``foreachBatch`` function.

For micro-batch ``b`` it pins the batch's starts in the ledger (captured from
the log's end offsets on the first attempt, read back on every retry), then
delivers the batch with :func:`oncelog.sinks.delivery.deliver_batch`.  Spark
commits the batch only after the function returns, and replays a failed batch
with the same id and rows, so a crash anywhere leads to a retry that appends
only the missing records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.operators.delivery import DeliveryError, check_resume_point
from oncelog.operators.placement import encode_rows, keep_smallest_value, plan_encoded
from oncelog.sinks import kafka
from oncelog.sinks.delivery import BatchResult, LogPosition, deliver_prepared, prepare_plan
from oncelog.sinks.ledger import Ledger
from oncelog.sinks.log_table import LogTable, collect_offsets, end_offsets


def check_schema(ledger: Ledger, topic: str, batch_id: int, batch: DataFrame) -> None:
    """Refuse a retried batch whose source schema changed since its first attempt."""
    if ledger.pin_schema(topic, batch_id, batch.schema.json()) != batch.schema.json():
        raise DeliveryError(
            f"batch {batch_id} of {topic} was first planned with another source schema; "
            "its records would be encoded differently"
        )


class ExactlyOnceSink:
    """``foreachBatch`` target delivering each micro-batch to one topic.

    ``partitions`` is the topic's current partition count, used when a batch
    captures its starts; a retry takes the count its stored starts list, so a
    topic that grew between a crash and its retry keeps the batch's routing.
    ``dedup`` keeps one row per key in each batch (the smallest value) before
    planning.  ``only`` is a condition on the encoded ``value``; other rows are
    left out.  Records have the key ``record_key``, by default none.
    ``write_filter`` narrows each append; tests use it to stop a write part-way.
    """

    def __init__(
        self,
        log: LogTable,
        ledger: Ledger,
        topic: str,
        key: str,
        partitions: int,
        topics: DataFrame | None = None,
        dedup: bool = False,
        exclude: tuple[str, ...] = (),
        write_filter: Callable[[DataFrame], DataFrame] | None = None,
        after_write: Callable[[BatchResult], None] | None = None,
        only: Column | None = None,
        record_key: str | None = None,
    ):
        self.log = log
        self.ledger = ledger
        self.topic = topic
        self.key = key
        self.partitions = partitions
        self.topics = topics
        self.dedup = dedup
        self.exclude = exclude
        self.write_filter = write_filter
        self.after_write = after_write
        self.only = only
        self.record_key = record_key
        self.results: list[BatchResult] = []
        # Where this run's last read or write left the topic.
        self.position: LogPosition | None = None

    def _topics(self, spark: SparkSession) -> DataFrame:
        if self.topics is not None:
            return self.topics
        return spark.createDataFrame([(self.topic, self.partitions)], "topic string, partitions int")

    def capture(self, spark: SparkSession, batch_id: int) -> dict[int, int]:
        """The log's end offsets now, for every partition of the topic.

        They are where the previous batch left the topic, unless someone else
        has appended since.  Then the log is read; that batch's stored starts
        bound every end from below, so the scan skips older files.
        """
        segments = self.log.segment_count(self.topic)
        if self.position is None and batch_id > 0:
            stored = self.ledger.position(self.topic, batch_id - 1)
            if stored is not None and len(stored[1]) == self.partitions:
                self.position = LogPosition(*stored)
        if self.position is None or self.position.segments != segments:
            previous = self.ledger.read(self.topic, batch_id - 1) if batch_id > 0 else None
            ends = end_offsets(self.log.records(self.topic), self._topics(spark), self.topic, previous)
            self.position = LogPosition(segments, collect_offsets(ends, "end_offset"))
        return {p: self.position.ends.get(p, 0) for p in range(self.partitions)}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.deliver(batch, batch_id, *self.pin(batch, batch_id))

    def pin(self, batch: DataFrame, batch_id: int) -> tuple[dict[int, int], str]:
        """The batch's starts, and whether they were ``stored`` or ``captured``."""
        spark = batch.sparkSession
        pinned = self.ledger.pin(self.topic, batch_id, lambda: self.capture(spark, batch_id))
        check_schema(self.ledger, self.topic, batch_id, batch)
        return pinned

    def encode(self, batch: DataFrame) -> DataFrame:
        """The rows of the batch that go to the topic, with their keys."""
        if not self.dedup and self.only is None:
            return encode_rows(batch, self.key, self.exclude, defer=True)
        encoded = encode_rows(batch, self.key, self.exclude)
        if self.only is not None:
            encoded = encoded.where(self.only)
        return keep_smallest_value(encoded) if self.dedup else encoded

    def deliver(self, batch: DataFrame, batch_id: int, starts: dict[int, int], origin: str) -> None:
        """Append what the topic lacks of the batch from its pinned ``starts``."""
        plan = plan_encoded(self.encode(batch), self.topic, starts)
        if self.record_key is not None:
            plan = plan.withColumn("key", F.lit(self.record_key))
        prepared = prepare_plan(plan, self.topic, batch_id, starts)
        try:
            position = self.position if origin == "captured" else None
            result = deliver_prepared(prepared, self.log, origin, self.write_filter, position)
        finally:
            prepared.release()
        # A retried batch may know fewer partitions than the topic has by now.
        self.position = result.position if len(starts) == self.partitions else None
        if result.complete:
            self.ledger.store_position(self.topic, batch_id, result.segments, result.ends_after)
        self.results.append(result)
        if self.after_write is not None:
            self.after_write(result)


class BrokerSink:
    """``foreachBatch`` target delivering each micro-batch to a message broker's topic.

    A batch's starts are the broker's end offsets at its first attempt.  If the
    topic ends before them later on, as after it was recreated, the batch
    is refused before anything is sent.
    """

    def __init__(self, ledger: Ledger, topic: str, key: str, partitions: int, servers: str, exclude: tuple[str, ...] = ()):
        self.ledger, self.topic, self.key, self.partitions = ledger, topic, key, partitions
        self.servers, self.exclude = servers, exclude

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        starts, _ = self.ledger.pin(
            self.topic, batch_id, lambda: kafka.broker_ends(self.topic, self.servers, range(self.partitions))
        )
        check_schema(self.ledger, self.topic, batch_id, batch)
        check_resume_point(starts, kafka.broker_ends(self.topic, self.servers, starts))
        plan = plan_encoded(encode_rows(batch, self.key, self.exclude, defer=True), self.topic, starts)
        kafka.deliver_to_topic(plan, self.topic, self.servers, len(starts))


def appended_since(log: LogTable, topic: str, before: dict[int, int]) -> DataFrame:
    """Records of ``topic`` at or past the given per-partition ends.

    ``before`` lists every partition of the topic as it was before a run;
    partitions it does not list count from offset 0.
    """
    from oncelog.operators.placement import offsets_lookup

    since = F.coalesce(offsets_lookup(before), F.lit(0))
    return log.records(topic).where(F.col("offset") >= since).select(
        "topic", "partition", "offset", "key", "value"
    )
