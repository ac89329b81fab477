"""Placement of rows in a topic: partition, order and offset.

``plan_records`` composes the steps every delivery takes:

1. encode each whole row as its JSON value (before any helper column exists);
2. route it to ``pmod(hash(key), N)``;
3. align: ``repartitionById`` puts target partition ``p`` in task ``p`` and
   nowhere else, which a hash ``repartition`` does not guarantee once the
   input is already partitioned or adaptive execution coalesces it;
4. order each partition by key (nulls first), then by value, so rows with
   equal keys still get a fixed order on every replay;
5. number the rows from the partition's start offset.

Steps 4 and 5 run inside the tasks of step 3 (a local sort, then the row's
index in its task), so the whole plan has one shuffle.  Start offsets (one per partition) are inlined as an array
constant, so the lookup needs neither a join nor a broadcast.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncelog.functions.codec import JSON_WRITE_OPTIONS, encode_columns
from oncelog.functions.routing import partition_of

KEY = "_key"


def offsets_lookup(offsets: dict[int, int], partition: Column | str = "partition") -> Column:
    """``offsets[partition]`` as an expression; null for a partition not listed.

    Partitions are numbered from 0, so the offsets become an array constant
    and a lookup costs the same however many partitions there are.
    """
    partition = F.col(partition) if isinstance(partition, str) else partition
    listed = [offsets.get(p) for p in range(max(offsets, default=-1) + 1)]
    return F.get(F.from_json(F.lit(json.dumps(listed)), "array<bigint>"), partition)


ROW = "_row"


def encode_rows(
    rows: DataFrame, key: str, exclude: tuple[str, ...] = ("file_id",), defer: bool = False
) -> DataFrame:
    """``_key, value``: the key and the JSON value of the whole row.

    With ``defer`` the row travels as a struct (``_key, _row``) and is encoded
    after the rows reach their partition's task, so the exchange carries columns, not text.
    """
    if defer:
        cols = [F.col("`" + c + "`").alias(c) for c in rows.columns if c not in set(exclude)]
        return rows.select(F.col("`" + key + "`").alias(KEY), F.struct(*cols).alias(ROW))
    return rows.select(
        F.col("`" + key + "`").alias(KEY), encode_columns(rows, exclude).alias("value")
    )


def route_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Adds ``partition``, the target partition of ``key`` in a topic of ``n``."""
    return df.withColumn("partition", partition_of(F.col("`" + key + "`"), n))


def align_partitions(df: DataFrame, n: int) -> DataFrame:
    """Puts every row of target partition ``p`` in task ``p``: one writer per partition."""
    return df.repartitionById(n, F.col("partition"))


# monotonically_increasing_id() puts the task index above this bit.
TASK_SHIFT = 33


def sort_within_partition(encoded: DataFrame, n: int) -> DataFrame:
    """``partition, position, _key, value`` with positions counted from 0.

    After alignment each task holds exactly one target partition, so a local
    sort by key (nulls first) then value puts it in delivery order, and the
    row's index within its task is its position.  The sort spills like any
    external sort and nothing is buffered per group.  Every row checks that
    its task is its partition, so a plan that lost the alignment fails
    instead of numbering rows wrongly.
    """
    routed = align_partitions(route_by_key(encoded, KEY, n), n)
    if ROW in routed.columns:
        routed = routed.select(KEY, "partition", F.to_json(ROW, JSON_WRITE_OPTIONS).alias("value"))
    return with_positions(routed, F.col(KEY).asc_nulls_first(), F.col("value").asc())


def with_positions(aligned: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position``, each row's place from 0 in its partition's ``order``.

    ``aligned`` comes from :func:`align_partitions`.
    """
    ordered = aligned.sortWithinPartitions(*order)
    task = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(task.cast("bigint"), TASK_SHIFT)
    checked = F.when(
        task == F.col("partition"), local
    ).otherwise(F.raise_error(F.lit("a task holds rows of another target partition")))
    return ordered.withColumn("position", checked.cast("bigint"))


# How much of a value decides which task of a spread sort gets its row.
RANGE_CHARS = 200


def spread_sort(encoded: DataFrame, n: int) -> DataFrame:
    """The order of :func:`sort_within_partition` with every target partition spread over many tasks.

    Returns ``partition, _key, value`` with ``task`` and ``place``: a row's
    task, and its place from 0 there.  Tasks follow one another in the order of
    ``(partition, _key, value)``, so :func:`with_offsets` can number the rows.
    Keep the result before using it: its tasks may differ when it is computed again.
    """
    routed, key = route_by_key(encoded, KEY, n), F.col(KEY).asc_nulls_first()
    if ROW in routed.columns:
        spread = routed.repartitionByRange(F.col("partition"), key)
        spread = spread.select(KEY, "partition", F.to_json(ROW, JSON_WRITE_OPTIONS).alias("value"))
    else:
        spread = routed.repartitionByRange(F.col("partition"), key, F.substring("value", 1, RANGE_CHARS))
    task = F.spark_partition_id()
    return spread.sortWithinPartitions(F.col("partition"), key, F.col("value")).select(
        "partition",
        KEY,
        "value",
        task.alias("task"),
        (F.monotonically_increasing_id() - F.shiftleft(task.cast("bigint"), TASK_SHIFT)).alias("place"),
    )


def with_offsets(
    spread: DataFrame, topic: str, starts: dict[int, int], task_rows: dict[int, int], planned: dict[int, int]
) -> DataFrame:
    """The records of :func:`plan_encoded` from the rows of :func:`spread_sort`.

    ``task_rows`` and ``planned`` count the rows of every task and partition.
    """
    place = offsets_lookup(rows_before(task_rows), "task") + F.col("place")
    position = place - offsets_lookup(rows_before(planned))
    return spread.select(
        F.lit(topic).alias("topic"),
        "partition",
        (offsets_lookup(starts) + position).alias("offset"),
        F.lit(None).cast("string").alias("key"),
        "value",
        KEY,
        position.alias("position"),
    )


def rows_before(counts: dict[int, int]) -> dict[int, int]:
    """For every number in ``counts``, the sum of the counts of smaller ones."""
    numbers = sorted(counts)
    return dict(zip(numbers, accumulate((counts[k] for k in numbers), initial=0)))


def partition_prefix(positioned: DataFrame, k: Column) -> DataFrame:
    """Keeps the rows at positions ``0 .. k(p)-1`` of each partition."""
    return positioned.where(F.col("position") < k)


def plan_encoded(
    encoded: DataFrame, topic: str, starts: dict[int, int], n: int | None = None
) -> DataFrame:
    """The records a delivery of ``_key, value`` rows appends to ``topic``.

    ``starts`` maps each partition to its start offset; ``n`` is the
    partition count (by default the number of starts).  Rows routed to a
    partition without a start are dropped.  Columns: ``topic, partition,
    offset, key, value`` plus ``_key`` (the source key) and ``position``.
    The key of every record is null: the payload carries its own key.
    """
    n = len(starts) if n is None else n
    if n < 1:
        raise ValueError("a topic needs at least one partition")
    positioned = sort_within_partition(encoded, n)
    start = offsets_lookup(starts)
    return positioned.where(start.isNotNull()).select(
        F.lit(topic).alias("topic"),
        "partition",
        (start + F.col("position")).alias("offset"),
        F.lit(None).cast("string").alias("key"),
        "value",
        KEY,
        "position",
    )


def plan_records(
    rows: DataFrame,
    key: str,
    topic: str,
    starts: dict[int, int],
    n: int | None = None,
    exclude: tuple[str, ...] = ("file_id",),
) -> DataFrame:
    """:func:`plan_encoded` over whole source rows keyed by ``key``."""
    return plan_encoded(encode_rows(rows, key, exclude, defer=True), topic, starts, n)


def keep_smallest_value(encoded: DataFrame) -> DataFrame:
    """One ``_key, value`` row per non-null key: the smallest value in byte order.

    The choice depends only on the rows, so every replay keeps the same one.
    ``min`` aggregates map-side first, so a hot key costs one row per task
    in the shuffle.  Rows with a null key are all kept.
    """
    keyed = encoded.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("value").alias("value"))
    return keyed.unionByName(encoded.where(F.col(KEY).isNull()))
