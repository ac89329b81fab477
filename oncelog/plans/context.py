"""Resolving a data set's source, its topic and their offsets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.functions.offset_docs import explode_offsets, parse_offset_documents
from oncelog.sinks.log_table import collect_offsets, end_offsets
from oncelog.sources.configs import configs_for_source, load_configs
from oncelog.sources.feed import default_source, source_rows
from oncelog.sources.tables import Tables

DELIVERY_POLICY = "delete"


@dataclass
class SourceContext:
    """One source folder and the delivery topic its jobs write to."""

    tables: Tables
    folder: str
    topic: str
    partitions: int
    max_message_bytes: int

    def rows(self, keep_file_id: bool = False) -> DataFrame:
        return source_rows(self.tables.feed_rows, self.tables.source_files, self.folder, keep_file_id)

    def ends(self) -> dict[int, int]:
        """The topic's current end offsets (N entries)."""
        t = self.tables
        return collect_offsets(end_offsets(t.log_records, t.log_topics, self.topic), "end_offset")

    def latest_stored_starts(self) -> tuple[int, dict[int, int]]:
        """The topic's parsable offset document with the highest batch id."""
        entries = explode_offsets(parse_offset_documents(self.tables.offset_files)).where(
            F.col("topic") == F.lit(self.topic)
        )
        top = entries.agg(F.max("batch_id").alias("b")).first()
        if top is None or top["b"] is None:
            raise ValueError(f"no stored starts for {self.topic}")
        b = top["b"]
        rows = entries.where(F.col("batch_id") == F.lit(b)).select("partition", "start_offset").collect()
        return b, {r["partition"]: r["start_offset"] for r in rows}


def source_topic(t: Tables, folder: str, topics: list | None = None) -> str:
    """The delivery (``delete``-policy) topic that the folder's jobs target."""
    rows = topics if topics is not None else t.log_topics.collect()
    delivery = {r["topic"] for r in rows if r["cleanup_policy"] == DELIVERY_POLICY}
    for c in configs_for_source(load_configs(t.ingest_configs), folder):
        if c.target_topic in delivery:
            return c.target_topic
    raise ValueError(f"no delivery topic is configured for source {folder}")


def source_context(spark: SparkSession, tables_dir: str, folder: str | None = None) -> SourceContext:
    """The source folder (by default the first), its delivery topic and the topic's limits.

    The topics table is one row per topic and is read once.
    """
    t = Tables(spark, tables_dir)
    folder = folder or default_source(t.source_files)
    topics = t.log_topics.select("topic", "partitions", "cleanup_policy", "max_message_bytes").collect()
    topic = source_topic(t, folder, topics)
    row = next(r for r in topics if r["topic"] == topic)
    return SourceContext(t, folder, topic, int(row["partitions"]), int(row["max_message_bytes"]))


def delivery_topics(topics: DataFrame, prefix: str = "feed.records.") -> list[str]:
    """Topics a delivery job writes to, by name."""
    return [r["topic"] for r in topics.where(F.col("topic").startswith(prefix)).orderBy("topic").collect()]
