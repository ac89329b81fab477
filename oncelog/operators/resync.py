"""Repair of a drifted copy, key range by key range.

The copy is a Parquet table with a folder for each range.  Ranges are compared
by fingerprints: how many rows they have, and sums of two hashes of each whole
row.  Only ranges whose fingerprints differ are compared row by row and
rewritten from the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncelog.operators.delivery import DeliveryError

RANGE = "key_range"
#: How a row is written for comparison: every field, also null ones, to the microsecond.
WHOLE_ROW = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def range_of(key: str, size: int) -> Column:
    """The number of the range that a key is in; null for a null key."""
    return F.floor(F.col(key) / F.lit(size)) if size & (size - 1) else F.shiftright(key, size.bit_length() - 1)


def _images(rows: DataFrame) -> DataFrame:
    columns = sorted(c for c in rows.columns if c != RANGE)
    return rows.select(RANGE, F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), WHOLE_ROW).alias("image"))


def fingerprints(rows: DataFrame) -> DataFrame:
    """``key_range, print``: each range's number of rows and sums of hashes."""
    total = lambda hashed: F.sum(hashed.cast("decimal(38)"))
    image = F.col("image")
    printed = F.struct(F.count("*").alias("rows"), total(F.xxhash64(image)), total(F.xxhash64(F.lit(1), F.reverse(image))))
    return _images(rows).groupBy(RANGE).agg(printed.alias("print"))


def _same_range(one: DataFrame, other: DataFrame) -> Column:
    return one[RANGE].eqNullSafe(other[RANGE])


def differing_ranges(source: DataFrame, copy: DataFrame) -> DataFrame:
    """``key_range`` of the ranges whose fingerprints differ or that only one side has."""
    one, other = fingerprints(source).alias("one"), fingerprints(copy).alias("other")
    joined = one.join(other, F.col(f"one.{RANGE}").eqNullSafe(F.col(f"other.{RANGE}")), "full")
    differs = ~F.col("one.print").eqNullSafe(F.col("other.print"))
    return joined.where(differs).select(F.coalesce(f"one.{RANGE}", f"other.{RANGE}").alias(RANGE))


def count_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """``key_range, source_rows, copy_rows, missing, extra`` by comparing single rows as often as they occur."""
    both = _images(source).withColumn("side", F.lit(1)).union(_images(copy).withColumn("side", F.lit(0)))
    counted = both.groupBy(RANGE, "image").agg(F.sum("side").alias("s"), F.sum(1 - F.col("side")).alias("c"))
    zero = F.lit(0).cast("long")
    return counted.groupBy(RANGE).agg(
        F.sum("s").alias("source_rows"),
        F.sum("c").alias("copy_rows"),
        F.sum(F.greatest(F.col("s") - F.col("c"), zero)).alias("missing"),
        F.sum(F.greatest(F.col("c") - F.col("s"), zero)).alias("extra"),
    )


def write_copy(rows: DataFrame, copy_dir: str) -> None:
    """Write rows with a ``key_range`` to the copy, replacing only the ranges that they are in."""
    dealt = rows.repartition(RANGE)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(copy_dir)


def read_copy(like: DataFrame, copy_dir: str) -> DataFrame:
    """The copy, with the columns of ``like``."""
    return like.sparkSession.read.schema(like.schema).parquet(copy_dir).select(*like.columns)


def resync(source: DataFrame, copy_dir: str, report_dir: str) -> DataFrame:
    """Make the copy equal to the source (rows with a ``key_range``) and return what differed.

    The report, as ``count_differences`` gives it, is written to ``report_dir``
    before the repair.  The repaired ranges are verified; a second run gives no rows.
    """
    spark = source.sparkSession
    copy = read_copy(source, copy_dir)
    ranges = [r[0] for r in differing_ranges(source, copy).collect()]
    # One number for each range that differs, so that files of others are skipped.
    chosen = F.col(RANGE).isin([r for r in ranges if r is not None])
    chosen = chosen | F.col(RANGE).isNull() if None in ranges else F.coalesce(chosen, F.lit(False))
    wanted = source.where(chosen)
    count_differences(wanted, copy.where(chosen)).write.parquet(report_dir)
    report = spark.read.parquet(report_dir)
    if ranges:
        write_copy(wanted, copy_dir)
        for gone in report.where("source_rows = 0").select(RANGE).collect():
            name = "__HIVE_DEFAULT_PARTITION__" if gone[0] is None else gone[0]
            source.drop(RANGE).limit(0).write.mode("overwrite").parquet(f"{copy_dir}/{RANGE}={name}")
        if not differing_ranges(wanted, read_copy(source, copy_dir).where(chosen)).isEmpty():
            raise DeliveryError("the repaired ranges differ from the source")
    return report
