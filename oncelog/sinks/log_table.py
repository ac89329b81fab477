"""The log table: a partitioned, append-only log stored as Parquet.

Layout: ``<root>/topic=<topic>/segment=<id>/partition=<p>/part-*.parquet`` with
columns ``offset, key, value, timestamp``.  A topic's partitions hold
consecutive 64-bit offsets.  Each append makes a new segment, so what one
append wrote can be read without the topic's history.  A segment is written
beside the topics and then moved into its topic as a whole, so after a crash a
topic holds all records of an append or none, however many tasks wrote
them.  That is what makes skip-by-offset safe on a retry.  It relies on a file
system that renames folders in one step; elsewhere a retry finds the hole and
refuses to go on.

Topic metadata (``topic, partitions, cleanup_policy, max_message_bytes``)
comes with the log as a separate small table, because an empty partition has
no rows to count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.sinks.storage import count_entries, has_files, list_entries, make_dirs, remove_empty, rename

LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
LOG_SCHEMA = (
    "offset bigint, key string, value string, timestamp timestamp, topic string, segment string, partition int"
)
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value"]


class LogTable:
    """Append-only log of records under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def create(self) -> LogTable:
        make_dirs(self.spark, self.root)
        return self

    def topic_dir(self, topic: str) -> str:
        return f"{self.root}/topic={topic}"

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(LOG_SCHEMA).option("basePath", self.root)
        return reader.parquet(*paths).select(*LOG_COLUMNS)

    def records(self, topic: str | None = None) -> DataFrame:
        """Every record, or those of one topic (only its folder is listed)."""
        path = self.root if topic is None else self.topic_dir(topic)
        if has_files(self.spark, path):
            return self._read(path)
        return self.spark.createDataFrame([], LOG_SCHEMA).select(*LOG_COLUMNS)

    def segment_count(self, topic: str) -> int:
        """How many appends the topic has had, from a listing of one folder."""
        return count_entries(self.spark, self.topic_dir(topic))

    def segment_records(self, topic: str, segment: str) -> DataFrame:
        """The topic's records that one append wrote."""
        return self._read(f"{self.topic_dir(topic)}/segment={segment}")

    def append(self, records: DataFrame) -> str:
        """Append records as a new segment and return its id.

        Every task writes its rows in ``(topic, partition, offset)`` order, one
        file per topic partition it has records of.  Partitions with no records
        get no file, and topics with none get no segment.
        """
        segment = uuid.uuid4().hex
        cols = records.columns
        ts = F.col("timestamp") if "timestamp" in cols else F.current_timestamp()
        out = records.select(
            F.col("topic").cast("string"),
            F.col("partition").cast("int"),
            F.col("offset").cast("bigint"),
            F.col("key").cast("string"),
            F.col("value").cast("string"),
            ts.cast("timestamp").alias("timestamp"),
        ).sortWithinPartitions("topic", "partition", "offset")
        # Readers pass over folders whose names begin with an underscore.
        written = f"{self.root}/_{segment}"
        (
            out.write.option("maxRecordsPerFile", 0)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .partitionBy("topic", "partition")
            .parquet(written)
        )
        for topic in list_entries(self.spark, written):
            make_dirs(self.spark, f"{self.root}/{topic}")
            if not rename(self.spark, f"{written}/{topic}", f"{self.root}/{topic}/segment={segment}"):
                raise RuntimeError(f"could not add segment {segment} to {topic}")
        remove_empty(self.spark, written)
        return segment


def topic_partitions(topics: DataFrame, topic: str | None = None) -> DataFrame:
    """``topic, partition`` for every partition 0..N-1 of every topic."""
    if topic is not None:
        topics = topics.where(F.col("topic") == F.lit(topic))
    return topics.select(
        "topic",
        F.explode(
            F.when(F.col("partitions") > 0, F.sequence(F.lit(0), F.col("partitions") - 1)).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("partition"),
    )


def end_offsets(
    records: DataFrame,
    topics: DataFrame,
    topic: str | None = None,
    floors: dict[int, int] | None = None,
) -> DataFrame:
    """Next offset of every partition of every topic, 0 for an empty partition.

    Only ``topic, partition, offset`` are read; filtering on the topic prunes
    the log to its directories.  ``floors`` (for one ``topic``) are earlier
    ends of its partitions, such as the previous batch's starts.  The log only
    grows, so offsets below the smallest floor are not read at all (Parquet
    statistics skip older files) and a partition ends no lower than its floor.
    """
    parts = topic_partitions(topics, topic)
    recs = records.select("topic", "partition", "offset")
    if topic is not None:
        recs = recs.where(F.col("topic") == F.lit(topic))
    if floors:
        recs = recs.where(F.col("offset") >= F.lit(min(floors.values())))
    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    out = parts.join(ends, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("end_offset", F.lit(0)).cast("bigint").alias("end_offset")
    )
    if floors:
        floor = F.coalesce(
            F.element_at(F.create_map(*[F.lit(x) for kv in sorted(floors.items()) for x in kv]),
                         F.col("partition")),
            F.lit(0),
        )
        out = out.withColumn("end_offset", F.greatest("end_offset", floor.cast("bigint")))
    return out


def collect_offsets(offsets: DataFrame, column: str) -> dict[int, int]:
    """An N-row offset table as ``{partition: offset}`` on the driver."""
    return {r["partition"]: r[column] for r in offsets.select("partition", column).collect()}
