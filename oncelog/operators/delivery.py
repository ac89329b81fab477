"""Retry-safety operators: skip what was delivered, verify what was written.

A batch's plan is fixed by its pinned starts.  The log's current end of a
partition tells how much of the plan already landed, so a retry appends only
``offset >= end``.  Verification then compares the plan with what the log
holds at every planned offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncelog.operators.placement import offsets_lookup


class DeliveryError(RuntimeError):
    """A batch cannot be delivered or did not land at its planned offsets."""


def planned_counts(plan: DataFrame) -> dict[int, int]:
    """Records planned per partition (an N-row aggregate)."""
    return {r["partition"]: r["n"] for r in plan.groupBy("partition").agg(F.count(F.lit(1)).alias("n")).collect()}


def fingerprints(records: DataFrame) -> DataFrame:
    """Per partition: record count and two order-free sums of record hashes.

    Each record ``(offset, key, value)`` is hashed twice (xxHash64 and
    Murmur3) and the hashes are summed exactly as decimals, so two sets of
    records agree on all three numbers only if they are the same multiset,
    but for a collision of about 96 bits.  Partial aggregation sends one row
    per partition and task; no value crosses a shuffle.
    """
    # Hashes skip nulls, so which fields are null is hashed as well.
    fields = ["offset", F.isnull("key"), F.isnull("value"), "key", "value"]
    h1 = F.xxhash64(*fields).cast("decimal(38,0)")
    h2 = F.hash(*fields).cast("decimal(38,0)")
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")
    )


def collect_fingerprints(*tables: DataFrame) -> list[dict[int, tuple[int, int, int]]]:
    """The fingerprints of each table by partition, from one job."""
    marked = [fingerprints(records).withColumn("i", F.lit(i)) for i, records in enumerate(tables)]
    found: list[dict[int, tuple[int, int, int]]] = [{} for _ in tables]
    for r in reduce(DataFrame.unionByName, marked).collect():
        found[r["i"]][r["partition"]] = (r["n"], int(r["s1"]), int(r["s2"]))
    return found


def check_resume_point(
    starts: dict[int, int], ends: dict[int, int], planned: dict[int, int] | None = None
) -> None:
    """Refuses a retry the log cannot be continued from.

    An end below the start means the topic was recreated or truncated; an end
    past the batch's last planned offset means someone else wrote to the
    partition.  Either way skipping by offset would lose or repeat rows.
    """
    for p, start in starts.items():
        end = ends.get(p, 0)
        if end < start:
            raise DeliveryError(f"partition {p}: end offset {end} is below the pinned start {start}")
        if planned is not None and end > start + planned.get(p, 0):
            raise DeliveryError(
                f"partition {p}: end offset {end} is past the batch's end {start + planned.get(p, 0)}"
            )


def skip_delivered(plan: DataFrame, ends: dict[int, int]) -> DataFrame:
    """The planned records the target partition does not hold yet."""
    return plan.where(F.col("offset") >= offsets_lookup(ends))


def verify_offsets(
    plan: DataFrame, log_records: DataFrame, starts: dict[int, int], planned: dict[int, int]
) -> DataFrame:
    """Every mismatch between a batch's plan and the log over its offset range.

    ``kind`` is ``missing`` (no record at a planned offset), ``repeated`` (the
    log holds several) or ``differs`` (key or value differ, compared as exact
    strings with null equal only to null).  An empty result verifies the
    write.  The log side is cut to the batch's range before the join, so only
    the batch's own records are shuffled.
    """
    ends = {p: starts[p] + planned.get(p, 0) for p in starts}
    return verify_range(plan, log_records, starts, ends)


def verify_range(
    plan: DataFrame, log_records: DataFrame, lo_offsets: dict[int, int], hi_offsets: dict[int, int]
) -> DataFrame:
    """:func:`verify_offsets` over ``lo[p] <= offset < hi[p]``, for planned rows in that range."""
    lo, hi = offsets_lookup(lo_offsets), offsets_lookup(hi_offsets)
    floor = min(lo_offsets.values()) if lo_offsets else 0
    plan = plan.where((F.col("offset") >= lo) & (F.col("offset") < hi))
    in_range = log_records.where(F.col("offset") >= F.lit(floor)).where(
        (F.col("offset") >= lo) & (F.col("offset") < hi)
    )
    held = in_range.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("key").alias("_log_key"),
        F.min("value").alias("_log_value"),
        F.max(F.col("key").isNull().cast("int")).alias("_null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("_null_value"),
    )
    joined = plan.select("topic", "partition", "offset", "key", "value").join(
        held, ["partition", "offset"], "left"
    )
    log_key = F.when(F.col("_null_key") == 1, F.lit(None)).otherwise(F.col("_log_key"))
    log_value = F.when(F.col("_null_value") == 1, F.lit(None)).otherwise(F.col("_log_value"))
    kind = (
        F.when(F.col("_n").isNull(), F.lit("missing"))
        .when(F.col("_n") > 1, F.lit("repeated"))
        .when(~(F.col("key").eqNullSafe(log_key) & F.col("value").eqNullSafe(log_value)), F.lit("differs"))
    )
    return joined.select(
        "topic",
        "partition",
        "offset",
        kind.alias("kind"),
        F.col("value").alias("planned_value"),
        log_value.alias("log_value"),
    ).where(F.col("kind").isNotNull())


def reconcile_values(source_values: DataFrame, target_values: DataFrame) -> DataFrame:
    """Payloads whose counts differ between source and target.

    Both sides are counted per value with map-side partial aggregation before
    the shuffle, so a payload repeated many times costs one row per task.
    """
    s = source_values.groupBy("value").agg(F.count(F.lit(1)).alias("_s"))
    t = target_values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("_t"))
    both = s.join(t, "value", "full_outer").select(
        "value", (F.coalesce("_s", F.lit(0)) - F.coalesce("_t", F.lit(0))).alias("_d")
    )
    return both.where(F.col("_d") != 0).select(
        F.when(F.col("_d") > 0, F.lit("source_only")).otherwise(F.lit("target_only")).alias("side"),
        "value",
        F.abs("_d").cast("bigint").alias("n"),
    )


def delivery_report(
    topic: str,
    batch_id: int,
    starts: dict[int, int],
    ends: dict[int, int],
    planned: dict[int, int],
    attempt: str,
) -> list[tuple]:
    """Per partition of the starts: start, end, planned, skipped and written.

    Built from three N-entry offset maps, so it is computed on the driver.
    """
    rows = []
    for p in sorted(starts):
        start, end, n = starts[p], ends.get(p, 0), planned.get(p, 0)
        skipped = min(n, end - start)
        rows.append((topic, int(batch_id), int(p), int(start), int(end), int(n), int(skipped), int(n - skipped), attempt))
    return rows


DELIVERY_REPORT_SCHEMA = (
    "topic string, batch_id bigint, partition int, start_offset bigint, end_offset bigint, "
    "planned bigint, skipped bigint, written bigint, attempt string"
)
