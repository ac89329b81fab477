"""Profiles of a source against a target: load per partition, hot keys, sizes, lag.

All of them aggregate with map-side partial aggregation (counts, sums,
maxima, HyperLogLog++ sketches, quantile digests), so the shuffle carries one
row per group per task however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.functions.codec import FEED_COLUMNS, decode_value, encode_columns, value_bytes
from oncelog.functions.routing import partition_of

# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10000


def all_partitions(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias("partition"))


def partition_load(rows: DataFrame, key: str, n: int, exclude: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Rows, payload bytes and largest payload per partition 0..N-1, with row share."""
    sized = rows.select(
        partition_of(F.col(key), n).alias("partition"),
        value_bytes(encode_columns(rows, exclude)).alias("_b"),
    )
    per = sized.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_b").alias("value_bytes"), F.max("_b").alias("max_value_bytes")
    )
    out = all_partitions(rows.sparkSession, n).join(per, "partition", "left").select(
        "partition",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("value_bytes", F.lit(0)).cast("bigint").alias("value_bytes"),
        F.coalesce("max_value_bytes", F.lit(0)).cast("bigint").alias("max_value_bytes"),
    )
    total = F.sum("rows").over(_whole())
    return out.withColumn("share", F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0)).cast("double"))


def _whole():
    from pyspark.sql import Window

    # N rows at most: the per-partition table is tiny.
    return Window.partitionBy()


def partition_load_by_account(rows: DataFrame, account: str, n: int) -> DataFrame:
    """Load per partition when ``account`` is the key, with each partition's top account."""
    per_account = rows.groupBy(F.col(account).alias("_a")).agg(F.count(F.lit(1)).alias("_r"))
    routed = per_account.withColumn("partition", partition_of(F.col("_a"), n))
    per = routed.groupBy("partition").agg(
        F.sum("_r").alias("rows"),
        F.max(F.struct(F.col("_r"), (-F.col("_a")).alias("_neg"), F.col("_a"))).alias("_top"),
    )
    out = all_partitions(rows.sparkSession, n).join(per, "partition", "left").select(
        "partition",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("_top._a").alias("top_account"),
        F.col("_top._r").cast("bigint").alias("top_rows"),
    )
    total = F.sum("rows").over(_whole())
    share = F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0)).cast("double")
    return out.select("partition", "rows", share.alias("share"), "top_account", "top_rows")


def repartition_moves(rows: DataFrame, key: str, n1: int, n2: int) -> DataFrame:
    """Distinct keys whose partition differs between N1 and N2 partitions."""
    keys = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("record_id")).distinct()
    return keys.select(
        "record_id",
        partition_of("record_id", n1).alias("old_partition"),
        partition_of("record_id", n2).alias("new_partition"),
    ).where(F.col("old_partition") != F.col("new_partition"))


def approx_distinct_keys(rows: DataFrame, key: str, n: int, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per partition 0..N-1."""
    per = (
        rows.where(F.col(key).isNotNull())
        .select(partition_of(F.col(key), n).alias("partition"), F.col(key).alias("_k"))
        .groupBy("partition")
        .agg(F.approx_count_distinct("_k", rsd).alias("approx_keys"))
    )
    return all_partitions(rows.sparkSession, n).join(per, "partition", "left").select(
        "partition", F.coalesce("approx_keys", F.lit(0)).cast("bigint").alias("approx_keys")
    )


def value_size_quantiles(rows: DataFrame, key: str, n: int, exclude: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """p50, p95, p99 (approximate) and exact max payload size per non-empty partition."""
    sized = rows.select(
        partition_of(F.col(key), n).alias("partition"),
        value_bytes(encode_columns(rows, exclude)).alias("_b"),
    )
    q = F.percentile_approx("_b", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per = sized.groupBy("partition").agg(q.alias("_q"), F.max("_b").alias("max"))
    return per.select(
        "partition",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint"),
    )


def heavy_accounts(rows: DataFrame, account: str = "account_id", min_share: float = 0.0075) -> DataFrame:
    """Accounts holding at least ``min_share`` of all rows, with exact counts.

    Counting per account aggregates map-side, so even an account with a third
    of all rows sends one partial count per task.  The total is a scalar
    subquery over the same aggregate, whose shuffle Spark reuses.
    """
    per = rows.groupBy(F.col(account).alias("account_id")).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = per.agg(F.sum("approx_rows")).scalar()
    share = (F.col("approx_rows") / total).cast("double")
    return per.where(share >= F.lit(min_share)).select(
        "account_id", F.col("approx_rows").cast("bigint"), share.alias("share")
    )


def arrival_lag_quantiles(rows_with_files: DataFrame) -> DataFrame:
    """Per source: approximate lag quantiles (seconds) and exact count of rows over a day late.

    ``rows_with_files`` holds ``source, created_at, arrived_at``.
    """
    lag = (F.unix_micros("arrived_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows_with_files.select("source", lag.alias("_lag"))
        .groupBy("source")
        .agg(q.alias("_q"), F.count_if(F.col("_lag") > 86400).alias("late_rows"))
        .select(
            "source",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
            F.col("late_rows").cast("bigint"),
        )
    )


def oversize_records(rows: DataFrame, limits: DataFrame, exclude: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Rows whose encoded payload exceeds what their source's topic accepts.

    ``rows`` carry their ``source``; ``limits`` has one row per source:
    ``source, topic, max_message_bytes``.
    """
    size = value_bytes(encode_columns(rows, (*exclude, "source")))
    return (
        rows.select("source", "record_id", "file_id", size.alias("value_bytes"))
        .join(limits, "source")
        .where(F.col("value_bytes") > F.col("max_message_bytes"))
        .select("topic", "record_id", "file_id", "value_bytes")
    )


def roundtrip_fidelity(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows changed by encoding and decoding, and values lost to null."""
    names = columns if columns is not None else [n for n, _ in FEED_COLUMNS]
    schema = ", ".join(f"`{n}` {ddl}" for n, ddl in FEED_COLUMNS if n in names)
    dec = decode_value(encode_columns(rows.select(*names)), schema)
    aggs = []
    for c in names:
        orig, back = F.col(c), dec.getField(c)
        aggs.append(F.count_if(~orig.eqNullSafe(back)).alias(f"{c}__changed"))
        aggs.append(F.count_if(orig.isNotNull() & back.isNull()).alias(f"{c}__null"))
    wide = rows.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__changed`, `{c}__null`" for c in names)
    return wide.selectExpr(f"stack({len(names)}, {stacked}) AS (column_name, changed, null_after)").select(
        "column_name", F.col("changed").cast("bigint"), F.col("null_after").cast("bigint")
    )
