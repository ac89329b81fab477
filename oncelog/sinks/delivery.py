"""The idempotent batch sink: deliver one batch at its planned offsets.

``deliver_batch`` plans the batch from its pinned starts, reads the log's
current ends, appends only what is missing and verifies the whole batch
range afterwards.  Repeating it with the same rows and starts appends nothing;
running it after a partial write appends exactly the missing suffix of each
partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncelog.operators.delivery import (
    DeliveryError,
    check_resume_point,
    collect_fingerprints,
    planned_counts,
    skip_delivered,
    verify_range,
)
from oncelog.operators.placement import plan_encoded, spread_sort, with_offsets
from oncelog.sinks.log_table import RECORD_COLUMNS, LogTable

# How many mismatches a failed verification quotes in its error.
MISMATCHES_QUOTED = 5


@dataclass
class BatchResult:
    """What one delivery attempt found and did, per partition."""

    topic: str
    batch_id: int
    origin: str
    starts: dict[int, int]
    ends_before: dict[int, int]
    planned: dict[int, int]
    ends_after: dict[int, int] = field(default_factory=dict)
    segments: int = 0

    @property
    def appended(self) -> dict[int, int]:
        """Records appended per partition."""
        return {p: self.ends_after[p] - self.ends_before.get(p, 0) for p in self.starts}

    @property
    def complete(self) -> bool:
        """Whether the log holds the whole batch."""
        return all(self.ends_after[p] == start + self.planned[p] for p, start in self.starts.items())

    @property
    def position(self) -> LogPosition:
        return LogPosition(self.segments, self.ends_after)


@dataclass
class LogPosition:
    """The ends of a topic after its first ``segments`` appends.

    They hold until the topic has more.
    """

    segments: int
    ends: dict[int, int]


def current_ends(log: LogTable, topic: str, starts: dict[int, int]) -> dict[int, int]:
    """End offsets of the partitions in ``starts``, read from the log now.

    Only offsets from ``min(starts) - 1`` up are read, so Parquet statistics
    skip the log's history, yet a partition that ends exactly at its start
    (its last record at ``start - 1``) is still found.  A partition with
    nothing in that window ends at 0, which the resume check rejects unless
    its start is 0.
    """
    if not starts:
        return {}
    floor = max(min(starts.values()) - 1, 0)
    ends = (
        log.records(topic)
        .where(F.col("offset") >= F.lit(floor))
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("end_offset"))
        .collect()
    )
    found = {r["partition"]: r["end_offset"] for r in ends}
    return {p: int(found.get(p, 0)) for p in starts}


def raise_on_mismatch(mismatches: DataFrame, what: str) -> None:
    quoted = mismatches.select("partition", "offset", "kind").limit(MISMATCHES_QUOTED).collect()
    if quoted:
        listed = ", ".join(f"{r['kind']} at {r['partition']}/{r['offset']}" for r in quoted)
        raise DeliveryError(f"{what}: {listed}")


@dataclass
class PreparedBatch:
    """A batch's plan, kept for every attempt that reuses its pinned starts."""

    topic: str
    batch_id: int
    starts: dict[int, int]
    plan: DataFrame
    planned: dict[int, int]
    #: The persisted rows that the plan reads.
    kept: DataFrame

    def release(self) -> None:
        self.kept.unpersist()


def prepare_batch(encoded: DataFrame, topic: str, batch_id: int, starts: dict[int, int]) -> PreparedBatch:
    """Plan ``_key, value`` rows from pinned ``starts`` and count them per partition."""
    return prepare_plan(plan_encoded(encoded, topic, starts), topic, batch_id, starts)


def prepare_plan(plan: DataFrame, topic: str, batch_id: int, starts: dict[int, int]) -> PreparedBatch:
    """A batch from records already placed at their offsets.

    The plan is kept with ``MEMORY_AND_DISK``: lost blocks are recomputed
    from the batch, which replays identically.
    """
    plan = plan.persist(StorageLevel.MEMORY_AND_DISK)
    counts = planned_counts(plan)
    return PreparedBatch(topic, batch_id, dict(starts), plan, {p: counts.get(p, 0) for p in starts}, plan)


def prepare_spread(encoded: DataFrame, topic: str, batch_id: int, starts: dict[int, int]) -> PreparedBatch:
    """:func:`prepare_batch` for a batch of any size: many tasks sort, keep and write each partition."""
    if not starts:
        raise ValueError("a topic needs at least one partition")
    kept = spread_sort(encoded, len(starts)).persist(StorageLevel.MEMORY_AND_DISK)
    task_rows, planned = Counter(), Counter(dict.fromkeys(starts, 0))
    for r in kept.groupBy("task", "partition").agg(F.count(F.lit(1)).alias("n")).collect():
        task_rows[r["task"]] += r["n"]
        planned[r["partition"]] += r["n"]
    plan = with_offsets(kept, topic, starts, task_rows, planned)
    return PreparedBatch(topic, batch_id, dict(starts), plan, dict(planned), kept)


def deliver_prepared(
    batch: PreparedBatch,
    log: LogTable,
    origin: str = "captured",
    write_filter: Callable[[DataFrame], DataFrame] | None = None,
    position: LogPosition | None = None,
) -> BatchResult:
    """One attempt at a prepared batch: append what is missing, then verify.

    Reads the log's current ends, refuses a log that cannot be continued,
    checks that what it is about to skip really is the plan's records,
    appends the missing suffix and verifies what the topic gained.  ``write_filter`` cuts the append to a prefix of each
    partition, as a task dying part-way would.

    With the ``position`` an earlier attempt or batch left, the topic's ends
    are read only if someone else has appended since.
    """
    topic, starts, planned, plan = batch.topic, batch.starts, batch.planned, batch.plan
    segments = log.segment_count(topic)
    if position is not None and position.segments == segments:
        ends = {p: position.ends.get(p, 0) for p in starts}
        check_resume_point(starts, ends, planned)
    else:
        ends = current_ends(log, topic, starts)
        check_resume_point(starts, ends, planned)
        if any(ends[p] > starts[p] for p in starts):
            raise_on_mismatch(
                verify_range(plan, log.records(topic), starts, ends),
                f"batch {batch.batch_id} of {topic}: the log holds records the plan does not",
            )
    result = BatchResult(topic, batch.batch_id, origin, dict(starts), ends, planned, dict(ends), segments)
    if result.complete:
        return result
    missing = skip_delivered(plan, ends)
    if write_filter is not None:
        missing = write_filter(missing)
    segment = log.append(missing.select(*RECORD_COLUMNS))
    result.segments = log.segment_count(topic)
    if result.segments > segments + 1:
        raise DeliveryError(f"another writer appended to {topic} during batch {batch.batch_id}")
    # An append without records leaves no segment.
    gained = log.segment_records(topic, segment) if result.segments > segments else plan.limit(0)
    result.ends_after = verify_gained(batch, gained, missing, ends)
    return result


def verify_gained(
    batch: PreparedBatch, gained: DataFrame, expected: DataFrame, ends: dict[int, int]
) -> dict[int, int]:
    """Check that the topic gained just the expected records; returns its new ends.

    Compares per-partition fingerprints of both; only if they differ does a
    join list the mismatches.
    """
    got, want = collect_fingerprints(gained, expected)
    if got != want:
        what = f"batch {batch.batch_id} of {batch.topic} did not verify"
        last = {p: end + want.get(p, (0,))[0] for p, end in ends.items()}
        raise_on_mismatch(verify_range(batch.plan, gained, ends, last), what)
        raise DeliveryError(what)
    return {p: end + got.get(p, (0,))[0] for p, end in ends.items()}


def deliver_batch(
    encoded: DataFrame,
    topic: str,
    batch_id: int,
    starts: dict[int, int],
    log: LogTable,
    origin: str = "captured",
    write_filter: Callable[[DataFrame], DataFrame] | None = None,
    spread: bool = False,
) -> BatchResult:
    """Deliver ``_key, value`` rows to ``topic`` from pinned ``starts``, exactly once.

    Plan (one shuffle, aligned to the topic's partitions), then one attempt
    of :func:`deliver_prepared`.  Repeating the call with the same rows and
    starts appends nothing; calling it after a partial write appends exactly
    the missing suffix of each partition.  With ``spread`` many tasks share
    each partition, for batches that are too large for one task each.
    """
    batch = (prepare_spread if spread else prepare_batch)(encoded, topic, batch_id, starts)
    try:
        return deliver_prepared(batch, log, origin, write_filter)
    finally:
        batch.release()


def deliver_until_verified(
    attempt: Callable[[int, LogPosition | None], BatchResult],
    max_attempts: int,
    retry_on: tuple[type[BaseException], ...] = (Exception,),
) -> BatchResult:
    """Run ``attempt(i, position)`` for i = 0, 1, ... until the log holds the whole batch.

    Every attempt must reuse the first attempt's pinned starts, so each one
    appends only what is still missing, and returns once what it appended
    verified.  ``position`` is where the last such attempt left the log.
    """
    last, position = None, None
    for i in range(max_attempts):
        try:
            result = attempt(i, position)
            if result.complete:
                return result
            position = result.position
        except retry_on as e:
            last, position = e, None
    raise DeliveryError(f"not verified after {max_attempts} attempts") from last
