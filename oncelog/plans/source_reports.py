"""Jobs over a data set's sources: key checks, profiles, settings and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oncelog.operators import keys, profiles
from oncelog.plans.context import source_context, source_topic
from oncelog.sources import configs as settings
from oncelog.sources.feed import (
    default_source,
    files_of,
    list_sources,
    rate_limit_batches,
    source_folder,
)
from oncelog.sources.tables import Tables

FEED_KEY = "record_id"


def _feed_without_file(t: Tables) -> DataFrame:
    return t.feed_rows.drop("file_id")


def _with_source(t: Tables) -> DataFrame:
    files = t.source_files.select("file_id", source_folder("path").alias("source"), "arrived_at")
    return t.feed_rows.join(files, "file_id")


def key_precondition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: how far its rows are from one row per key."""
    t = Tables(spark, tables_dir)
    return keys.key_precondition_report(_with_source(t).drop("file_id", "arrived_at"), FEED_KEY, "source")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.duplicate_keys(Tables(spark, tables_dir).feed_rows, FEED_KEY, "file_id")


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed rows as one batch, one row kept per key."""
    return keys.dedup_by_key(_feed_without_file(Tables(spark, tables_dir)), FEED_KEY, ())


def drop_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.drop_exact_repeats(Tables(spark, tables_dir).feed_rows)


def partition_load(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    return profiles.partition_load(_feed_without_file(Tables(spark, tables_dir)), FEED_KEY, n, ())


def partition_load_by_account(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    return profiles.partition_load_by_account(Tables(spark, tables_dir).feed_rows, "account_id", n)


def repartition_moves(spark: SparkSession, tables_dir: str, n1: int = 6, n2: int = 8) -> DataFrame:
    return profiles.repartition_moves(Tables(spark, tables_dir).feed_rows, FEED_KEY, n1, n2)


def approx_distinct_keys_per_partition(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    return profiles.approx_distinct_keys(Tables(spark, tables_dir).feed_rows, FEED_KEY, n)


def approx_value_size_quantiles(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    return profiles.value_size_quantiles(_feed_without_file(Tables(spark, tables_dir)), FEED_KEY, n, ())


def heavy_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.heavy_accounts(Tables(spark, tables_dir).feed_rows, "account_id")


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profiles.arrival_lag_quantiles(_with_source(t).select("source", "created_at", "arrived_at"))


def oversize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every source whose payload exceeds its topic's message limit."""
    t = Tables(spark, tables_dir)
    topics = t.log_topics.collect()
    max_bytes = {r["topic"]: r["max_message_bytes"] for r in topics}
    targets = {r["source"]: source_topic(t, r["source"], topics) for r in list_sources(t.source_files).collect()}
    limits = spark.createDataFrame(
        [(source, topic, max_bytes[topic]) for source, topic in targets.items()],
        "source string, topic string, max_message_bytes bigint",
    )
    return profiles.oversize_records(_with_source(t).drop("arrived_at"), limits)


def roundtrip_fidelity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.roundtrip_fidelity(_feed_without_file(Tables(spark, tables_dir)))


def validate_ingest_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return settings.validate_ingest_configs(t.ingest_configs, t.log_topics)


def source_batch(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every row of every file of one source, as a bounded table."""
    return source_context(spark, tables_dir, folder).rows()


def source_infer_schema(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Column names and DDL types of a batch read of one source."""
    schema = source_context(spark, tables_dir, folder).rows().schema
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def source_rate_limit(spark: SparkSession, tables_dir: str, k: int = 2, folder: str | None = None) -> DataFrame:
    """Micro-batches of at most ``k`` files of one source."""
    t = Tables(spark, tables_dir)
    folder = folder or default_source(t.source_files)
    return rate_limit_batches(files_of(t.source_files, folder), k).select("file_id", "rank", "batch_id")


# DuckDB statements stating what the queries above return, over views named
# after the tables.
DROP_EXACT_REPEATS_SQL = "SELECT DISTINCT * FROM feed_rows"

DUPLICATE_KEYS_SQL = """
WITH r AS (SELECT * FROM feed_rows WHERE record_id IN
           (SELECT record_id FROM feed_rows WHERE record_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
SELECT record_id, count(*)::BIGINT AS rows,
       count(DISTINCT struct_pack(account_id, op, amount, score, is_test, created_at, event_date, note,
                                  tags, attrs, blob))::BIGINT AS payloads,
       count(DISTINCT file_id)::BIGINT AS files, min(created_at) AS first_created, max(created_at) AS last_created
FROM r GROUP BY record_id
"""

SOURCE_RATE_LIMIT_SQL = """
WITH f AS (SELECT * FROM source_files
           WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) =
                 (SELECT min(regexp_extract(path, '^(.*)/[^/]*$', 1)) FROM source_files))
SELECT file_id, (row_number() OVER (ORDER BY arrived_at, path) - 1)::BIGINT AS rank,
       ((row_number() OVER (ORDER BY arrived_at, path) - 1) // 2)::BIGINT AS batch_id
FROM f
"""

HEAVY_ACCOUNTS_SQL = """
WITH c AS (SELECT account_id, count(*) AS n FROM feed_rows GROUP BY 1)
SELECT account_id, n::BIGINT AS approx_rows, n / (SELECT count(*) FROM feed_rows) AS share
FROM c WHERE n / (SELECT count(*) FROM feed_rows) >= 0.0075
"""
