"""The delivery job: a configured source streamed exactly once into a topic.

``run_ingest`` opens the source as a stream (with the schema of a batch read
of the same files when the settings ask for it), attaches the exactly-once
sink, runs until the input available at start is drained
(``Trigger.AvailableNow``, honouring ``maxFilesPerTrigger``) and stops.  Spark's
checkpoint under the job's checkpoint directory records which files each
batch took and which batches committed; the ledger next to it records each
batch's starts.  A rerun therefore continues where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oncelog.sinks.delivery import BatchResult
from oncelog.sinks.ledger import Ledger
from oncelog.sinks.log_table import LogTable
from oncelog.sinks.storage import newest_number
from oncelog.sources.configs import IngestConfig
from oncelog.streaming.sink import BrokerSink, ExactlyOnceSink, appended_since

# Spark skips files dated this long before the newest one it has seen.  Restored
# and copied files keep their old dates, so no file may count as too old.
MAX_FILE_AGE = "36500d"


@dataclass
class IngestRun:
    """What one run of the job did."""

    config: IngestConfig
    topic: str
    partitions: int
    ends_before: dict[int, int] = field(default_factory=dict)
    ends_after: dict[int, int] = field(default_factory=dict)
    batches: list[BatchResult] = field(default_factory=list)
    progress: list[dict] = field(default_factory=list)


def source_schema(spark: SparkSession, config: IngestConfig) -> StructType:
    """The schema of a batch read of the job's source."""
    return batch_source(spark, config).schema


def batch_source(spark: SparkSession, config: IngestConfig) -> DataFrame:
    """The job's source read as a bounded table."""
    opts = {k: v for k, v in config.reader_options().items() if k not in ("maxFilesPerTrigger", "maxFileAge", "latestFirst")}
    return spark.read.format(config.source_format).options(**opts).load(config.path)


def open_stream(
    spark: SparkSession, config: IngestConfig, schema: StructType | None = None
) -> DataFrame:
    """The job's source as a stream, with ``schema`` or an inferred one.

    The schema is inferred from a batch read unless the settings say
    ``explicit_infer_schema = false`` (the source then supplies its own); a
    file source cannot stream without one.
    """
    if schema is None and config.explicit_infer_schema is not False:
        schema = source_schema(spark, config)
    options = {"maxFileAge": MAX_FILE_AGE} | config.reader_options()
    reader = spark.readStream.format(config.source_format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(config.path)


def checkpoint_location(config: IngestConfig) -> str:
    """Spark's own checkpoint for the job's stream, inside its checkpoint dir."""
    return f"{config.checkpoint_dir.rstrip('/')}/stream"


def files_by_batch(spark: SparkSession, config: IngestConfig) -> DataFrame:
    """``batch_id, path`` of the source files each micro-batch took, empty files included.

    They come from the log that a file stream keeps in its checkpoint.
    """
    log = spark.read.text(f"{checkpoint_location(config)}/sources/0")
    entries = log.select(F.from_json("value", "batchId bigint, path string").alias("entry"))
    # Compacting the log repeats entries.
    return entries.where("entry.path is not null").select(F.col("entry.batchId").alias("batch_id"), "entry.path").distinct()


def topic_partition_count(topics: DataFrame, topic: str) -> int:
    row = topics.where(topics["topic"] == topic).select("partitions").first()
    if row is None:
        raise ValueError(f"unknown topic {topic!r}")
    return int(row["partitions"])


def run_ingest(
    spark: SparkSession,
    config: IngestConfig,
    log: LogTable,
    topics: DataFrame,
    schema: StructType | None = None,
    dedup: bool = False,
    exclude: tuple[str, ...] = (),
    write_filter: Callable[[DataFrame], DataFrame] | None = None,
    after_write: Callable[[BatchResult], None] | None = None,
) -> IngestRun:
    """Run the job until the available input is drained, then stop.

    A failing batch stops the run with the batch's error; the next run
    replays that batch from its stored starts.
    """
    if not config.checkpoint_dir:
        raise ValueError(f"config {config.config_id} has no checkpoint_dir")
    topic = config.target_topic
    n = topic_partition_count(topics, topic)
    stream = open_stream(spark, config, schema)
    key = config.key_column(stream.columns)
    ledger = Ledger(spark, config.checkpoint_dir)
    run = IngestRun(config, topic, n)
    sink = ExactlyOnceSink(
        log, ledger, topic, key, n, topics, dedup, exclude, write_filter, after_write
    )
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_location(config))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        run.batches = sink.results
        run.progress = [p for p in query.recentProgress]
    if run.batches and run.batches[-1].ends_after:
        # Batches found these ends and verified those, so the topic isn't read again.
        run.ends_before, run.ends_after = run.batches[0].ends_before, run.batches[-1].ends_after
    else:
        run.ends_after = sink.capture(spark, newest_number(spark, f"{checkpoint_location(config)}/commits") + 1)
        run.ends_before = run.batches[0].ends_before if run.batches else run.ends_after
    return run


def run_ingest_to_broker(spark: SparkSession, config: IngestConfig, topics: DataFrame) -> None:
    """:func:`run_ingest` with the topic on the broker at the job's ``bootstrap_servers``."""
    if not config.checkpoint_dir:
        raise ValueError(f"config {config.config_id} has no checkpoint_dir")
    topic, stream = config.target_topic, open_stream(spark, config)
    sink = BrokerSink(
        Ledger(spark, config.checkpoint_dir),
        topic,
        config.key_column(stream.columns),
        topic_partition_count(topics, topic),
        config.bootstrap_servers,
    )
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_location(config))
    query.trigger(availableNow=True).start().awaitTermination()


def appended_by(run: IngestRun, log: LogTable) -> DataFrame:
    """The records a run appended: everything at or past its starting ends."""
    return appended_since(log, run.topic, run.ends_before)


def write_stream_table(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run a stream into a Parquet table until the available input is drained.

    The file sink commits each batch through its own log, so the table holds
    every batch exactly once, also across restarts on the same checkpoint.
    """
    query = (
        stream.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
