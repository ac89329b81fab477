"""Delivery of a feed whose oversized records go to a topic of their own.

A record that is too large for its topic would fail its batch for ever.  Here
it is appended to ``<topic>.rejected`` instead, unchanged, and the rest of the
batch goes on.  A batch commits only when both topics are complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oncelog.functions.codec import value_bytes
from oncelog.sinks.delivery import BatchResult
from oncelog.sinks.ledger import Ledger
from oncelog.sinks.log_table import LogTable
from oncelog.sources.configs import IngestConfig
from oncelog.streaming.job import checkpoint_location, open_stream, topic_partition_count
from oncelog.streaming.sink import ExactlyOnceSink

TOO_LARGE = "too_large"


def rejected_topic(topic: str) -> str:
    return f"{topic}.rejected"


def run_ingest_with_rejects(
    spark: SparkSession,
    config: IngestConfig,
    log: LogTable,
    topics: DataFrame,
    limit: int,
    after_rejected: Callable[[BatchResult], None] | None = None,
) -> None:
    """Drain the job's input; values longer than ``limit`` UTF-8 bytes are rejected.

    Rejected records have the key ``too_large`` and share one partition, so
    they can be read in the order in which they came up.  ``after_rejected`` is called
    when a batch's rejected records are written and its others aren't yet.
    """
    if not config.checkpoint_dir:
        raise ValueError(f"config {config.config_id} has no checkpoint_dir")
    topic, stream = config.target_topic, open_stream(spark, config)
    ledger, key, too_large = Ledger(spark, config.checkpoint_dir), config.key_column(stream.columns), value_bytes("value") > limit
    rejected = ExactlyOnceSink(
        log, ledger, rejected_topic(topic), key, 1, after_write=after_rejected, only=too_large, record_key=TOO_LARGE
    )
    accepted = ExactlyOnceSink(log, ledger, topic, key, topic_partition_count(topics, topic), topics, only=~too_large)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # Both topics' starts are stored before either gets a record.
        pinned = [(sink, sink.pin(batch, batch_id)) for sink in (rejected, accepted)]
        for sink, starts in pinned:
            sink.deliver(batch, batch_id, *starts)

    query = stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_location(config))
    query.trigger(availableNow=True).start().awaitTermination()
