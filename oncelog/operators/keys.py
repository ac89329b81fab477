"""Key checks: the delivery job assumes one row per key in a batch.

Rows sharing a key have no defined order by key alone; the job breaks ties
on the payload, but a source that meets the precondition needs no tie-break.
These operators measure how far a source is from it and repair it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncelog.functions.codec import encode_columns
from oncelog.sinks.storage import work_dir


def _q(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The non-null keys of two or more rows, from the key column alone.

    They are written to a work table, so Spark knows how many bytes they are
    and sends them to the tasks of a join only if that is under its threshold.
    """
    counted = rows.where(F.col(_q(key)).isNotNull()).groupBy(_q(key)).agg(F.count(F.lit(1)).alias("_n"))
    path = f"{work_dir(rows.sparkSession, 'repeated-keys')}/keys"
    counted.where("_n > 1").select(_q(key)).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def dedup_by_key(rows: DataFrame, key: str, exclude: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per non-null key, the same one on every replay; null keys all kept.

    The kept row is the one whose encoded value is smallest in byte order, a
    choice that depends only on the rows.  Only rows of repeated keys are
    encoded and grouped; ``min`` over ``(value, row)`` aggregates map-side
    first, so a key repeated many times costs one row per task in the shuffle.
    """
    repeated = repeated_keys(rows, key)
    row = F.struct(*[F.col(_q(c)).alias(c) for c in rows.columns])
    keyed = (
        rows.join(repeated, key, "left_semi")
        .groupBy(F.col(_q(key)).alias("_k"))
        .agg(F.min(F.struct(encode_columns(rows, exclude).alias("v"), row.alias("r"))).alias("_m"))
        .select("_m.r.*")
    )
    return keyed.unionByName(rows.join(repeated, key, "left_anti"))


def drop_exact_repeats(rows: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NaN equals NaN, null equals null)."""
    return rows.distinct()


def duplicate_keys(feed: DataFrame, key: str = "record_id", file_col: str = "file_id") -> DataFrame:
    """Every non-null key found on two or more rows, with its spread.

    ``payloads`` counts distinct whole rows ignoring the file column.  Only rows
    of repeated keys are counted, and each count is aggregated before its shuffle,
    so a key repeated many times costs one row per task and distinct payload.
    """
    payload = F.struct(*[F.col(_q(c)).alias(c) for c in feed.columns if c != file_col])
    return feed.join(repeated_keys(feed, key), key, "left_semi").groupBy(F.col(_q(key)).alias("record_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(payload).alias("payloads"),
        F.countDistinct(file_col).alias("files"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def key_precondition_report(rows: DataFrame, key: str = "record_id", group: str = "source") -> DataFrame:
    """Per source: rows, null keys, distinct and repeated keys, conflicts, exact repeats.

    A key is conflicting when its rows are not all identical.  One chain of
    aggregations, each partial before its shuffle: whole rows with their
    multiplicity (copies collapse map-side), then per key (the null key is
    one group), then per source.  Every distinct row belongs to exactly one
    key group, so the distinct-row count falls out of the key level.
    """
    payload_cols = [c for c in rows.columns if c != group]
    k = F.col(_q(key))
    distinct_rows = rows.groupBy(group, *[F.col(_q(c)) for c in payload_cols]).agg(
        F.count(F.lit(1)).alias("_mult")
    )
    per_key = distinct_rows.groupBy(group, k.alias("_k")).agg(
        F.sum("_mult").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    keyed = F.col("_k").isNotNull()
    per_source = per_key.groupBy(group).agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(~keyed, F.col("_rows")).otherwise(0)).alias("null_keys"),
        F.count_if(keyed).alias("distinct_keys"),
        F.count_if(keyed & (F.col("_rows") > 1)).alias("repeated_keys"),
        F.count_if(keyed & (F.col("_variants") > 1)).alias("conflicting_keys"),
        F.sum("_variants").alias("_distinct_rows"),
    )
    return per_source.select(
        F.col(group).alias("source"),
        F.col("rows").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        F.col("repeated_keys").cast("bigint"),
        F.col("conflicting_keys").cast("bigint"),
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_repeats"),
    )
