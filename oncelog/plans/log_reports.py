"""Jobs over the log's records, its topics and the stored offset documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.functions.offset_docs import explode_offsets, parse_offset_documents
from oncelog.operators import ledger_audit, log_audit
from oncelog.operators.placement import offsets_lookup
from oncelog.plans.context import delivery_topics
from oncelog.sinks.ledger import Ledger
from oncelog.sinks.log_table import LOG_COLUMNS, end_offsets
from oncelog.sinks.storage import work_dir
from oncelog.sources.tables import Tables

log = logging.getLogger(__name__)


def _topics_with_policy(t: Tables, policy: str) -> DataFrame:
    return t.log_topics.where(F.col("cleanup_policy") == F.lit(policy)).select("topic")


def _records_of(t: Tables, topics: list[str]) -> DataFrame:
    return t.log_records.where(F.col("topic").isin(topics))


def log_scan(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Every retained record of a topic (default: of every known topic), unchanged."""
    t = Tables(spark, tables_dir)
    names = [topic] if topic else [r["topic"] for r in t.log_topics.select("topic").collect()]
    return _records_of(t, names).select(*LOG_COLUMNS)


def log_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset of every partition of every topic, empty partitions included."""
    t = Tables(spark, tables_dir)
    return end_offsets(t.log_records, t.log_topics)


def log_partition_end_offset(
    spark: SparkSession, tables_dir: str, topic: str | None = None, partition: int = 1
) -> DataFrame:
    """Next offset of one partition (default: partition 1 of every delivery topic)."""
    t = Tables(spark, tables_dir)
    names = [topic] if topic else delivery_topics(t.log_topics)
    ends = end_offsets(t.log_records.where(F.col("partition") == F.lit(partition)), t.log_topics)
    return ends.where(F.col("topic").isin(names) & (F.col("partition") == F.lit(partition)))


def offsets_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's end offsets as a starting-offsets document."""
    t = Tables(spark, tables_dir)
    return ledger_audit.offsets_to_json(end_offsets(t.log_records, t.log_topics))


def offsets_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offset documents as rows; documents that do not parse are reported."""
    t = Tables(spark, tables_dir)
    rows, rejected = ledger_audit.offsets_from_json(t.offset_files)
    for r in rejected.select("path").collect():
        log.warning("offset document does not parse: %s", r["path"])
    return rows


def log_offset_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return log_audit.log_offset_integrity(t.log_records, t.log_topics)


def foreign_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in ``delete``-policy topics that a delivery job did not write."""
    t = Tables(spark, tables_dir)
    recs = t.log_records.join(_topics_with_policy(t, "delete"), "topic", "left_semi")
    return log_audit.foreign_records(recs)


def log_latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return log_audit.log_latest_by_key(_records_of(t, delivery_topics(t.log_topics)))


def compact_topic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    recs = t.log_records.join(_topics_with_policy(t, "compact"), "topic", "left_semi")
    return log_audit.compact_topic_snapshot(recs)


def log_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return log_audit.log_schema_drift(t.log_records)


def decode_json(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Record values of delivery topics parsed back into feed columns."""
    t = Tables(spark, tables_dir)
    names = [topic] if topic else delivery_topics(t.log_topics)
    return log_audit.decode_records(_records_of(t, names))


def materialize_log_table(
    spark: SparkSession, tables_dir: str, topic: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write a typed table of a topic's feed rows and a quarantine of the rest.

    Both tables are written under ``out_dir`` (by default a new folder under
    the session's checkpoint root) as ``decoded`` and ``quarantine``; the
    decoded table is read back and returned.
    """
    t = Tables(spark, tables_dir)
    names = [topic] if topic else delivery_topics(t.log_topics)
    good, bad = log_audit.split_decodable(_records_of(t, names))
    out = out_dir or work_dir(spark, "materialized")
    good.write.mode("errorifexists").partitionBy("topic").parquet(f"{out}/decoded")
    bad.write.mode("errorifexists").partitionBy("topic").parquet(f"{out}/quarantine")
    decoded = spark.read.parquet(f"{out}/decoded")
    return decoded.select(*good.columns)


def log_range_scan(
    spark: SparkSession,
    tables_dir: str,
    topic: str | None = None,
    start: dict[int, int] | None = None,
    stop: dict[int, int] | None = None,
) -> DataFrame:
    """Records between two offset documents (default: a topic's first and last parsable one).

    ``start`` and ``stop`` replace those documents' offsets for one ``topic``.
    """
    t = Tables(spark, tables_dir)
    entries = explode_offsets(parse_offset_documents(t.offset_files))
    span = entries.groupBy("topic").agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    bounds = entries.join(span, "topic").groupBy("topic", "partition").agg(
        F.min(F.when(F.col("batch_id") == F.col("first"), F.col("start_offset"))).alias("lo"),
        F.min(F.when(F.col("batch_id") == F.col("last"), F.col("start_offset"))).alias("hi"),
    )
    if topic is None:
        if start is not None or stop is not None:
            raise ValueError("offsets are given for one topic: name it")
        records = t.log_records.join(span.select("topic"), "topic", "left_semi")
    else:
        records = t.log_records.where(F.col("topic") == F.lit(topic))
        partitions = records.select("topic", "partition").distinct()
        bounds = partitions.join(bounds, ["topic", "partition"], "left").select(
            "topic",
            "partition",
            (F.col("lo") if start is None else offsets_lookup(start)).alias("lo"),
            (F.col("hi") if stop is None else offsets_lookup(stop)).alias("hi"),
        )
    return log_audit.range_scan(records.select(*LOG_COLUMNS), bounds)


def ledger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger_audit.ledger_history(t.offset_files, end_offsets(t.log_records, t.log_topics))


def ledger_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger_audit.ledger_validation(t.offset_files, t.log_topics)


def partition_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger_audit.partition_count_check(t.offset_files, t.log_topics)


def batch_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    history = ledger_audit.ledger_history(t.offset_files, end_offsets(t.log_records, t.log_topics))
    return ledger_audit.batch_throughput(history, t.offset_files)


def pin_batch_offsets(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Each topic's starts for its highest batch id: stored, or captured and stored.

    A document that parses is returned as ``stored``.  Otherwise the topic's
    end offsets are captured and stored as a complete document in the ledger
    under ``ledger_dir`` (a new folder under the checkpoint root by default)
    before being returned as ``captured``.
    """
    t = Tables(spark, tables_dir)
    latest = ledger_audit.latest_documents(t.offset_files).join(t.log_topics.select("topic"), "topic", "left_semi")
    latest = latest.where(F.col("batch_id").isNotNull())
    entries = explode_offsets(parse_offset_documents(t.offset_files)).join(latest, ["topic", "batch_id"], "left_semi")
    stored = entries.select("topic", "batch_id", "partition", "start_offset", F.lit("stored").alias("origin"))
    absent = latest.join(entries, ["topic", "batch_id"], "left_anti")
    batches = {r["topic"]: r["batch_id"] for r in absent.collect()}
    if not batches:
        return stored
    # One pass over the log finds the ends of every topic that needs them.
    topics = t.log_topics.where(F.col("topic").isin(list(batches)))
    found: dict[str, dict[int, int]] = {topic: {} for topic in batches}
    for r in end_offsets(t.log_records.where(F.col("topic").isin(list(batches))), topics).collect():
        found[r["topic"]][r["partition"]] = r["end_offset"]
    ledger = Ledger(spark, ledger_dir or work_dir(spark, "ledger"))
    rows = []
    for topic, batch_id in batches.items():
        starts, origin = ledger.pin(topic, batch_id, lambda: found[topic])
        rows += [(topic, batch_id, p, offset, origin) for p, offset in starts.items()]
    return stored.unionByName(spark.createDataFrame(rows, stored.schema))


# DuckDB statements stating what the queries above return, over views named
# after the tables.
LOG_END_OFFSETS_SQL = """
WITH parts AS (SELECT topic, unnest(range(partitions)) AS partition FROM log_topics),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM log_records GROUP BY ALL)
SELECT topic, partition::INTEGER AS partition, coalesce(end_offset, 0)::BIGINT AS end_offset
FROM parts LEFT JOIN ends USING (topic, partition)
"""

LOG_OFFSET_INTEGRITY_SQL = """
WITH parts AS (SELECT topic, unnest(range(partitions)) AS partition FROM log_topics),
s AS (SELECT topic, partition, count(*) AS records, min("offset") AS first_offset,
             max("offset") AS last_offset, count(DISTINCT "offset") AS d
      FROM log_records GROUP BY ALL)
SELECT topic, partition::INTEGER AS partition, coalesce(records, 0)::BIGINT AS records,
       first_offset, last_offset,
       coalesce(last_offset - first_offset + 1 - d, 0)::BIGINT AS holes,
       coalesce(records - d, 0)::BIGINT AS repeated
FROM parts LEFT JOIN s USING (topic, partition)
"""

COMPACT_TOPIC_SNAPSHOT_SQL = """
WITH c AS (SELECT r.* FROM log_records r JOIN log_topics t USING (topic)
           WHERE t.cleanup_policy = 'compact' AND r.key IS NOT NULL),
per_part AS (SELECT topic, key, partition, arg_max(struct_pack(o := "offset", ts := timestamp, v := value), "offset") AS p
             FROM c GROUP BY ALL),
best AS (SELECT topic, key, arg_max(struct_pack(partition := partition, o := p.o, v := p.v),
                                   struct_pack(ts := p.ts, partition := partition)) AS b
         FROM per_part GROUP BY ALL)
SELECT topic, key, b.partition AS partition, b.o AS "offset", b.v AS value FROM best WHERE b.v IS NOT NULL
"""
