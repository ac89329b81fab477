"""Exactly-once delivery of a bounded batch into the log table."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oncelog.operators.delivery import DeliveryError
from oncelog.operators.placement import encode_rows, keep_smallest_value, plan_records
from oncelog.sinks.delivery import deliver_batch
from oncelog.sinks.ledger import Ledger
from oncelog.sinks.log_table import LogTable

SCHEMA = "id bigint, mockedValue string"
TOPIC = "t"


def rows(spark, ids, suffix=""):
    return spark.createDataFrame([(i, f"dummy{i}{suffix}" if i is not None else "none") for i in ids], SCHEMA)


def records(log, topic=TOPIC):
    return sorted((r["partition"], r["offset"], r["value"]) for r in log.records(topic).collect())


def test_plan_numbers_each_partition_from_its_start(spark):
    plan = plan_records(rows(spark, range(11)), "id", TOPIC, {0: 5, 1: 2**31 + 7}, exclude=())
    got = {}
    for r in plan.collect():
        got.setdefault(r["partition"], []).append((r["offset"], r["_key"]))
    assert [k for _, k in sorted(got[0])] == [2, 4, 5, 8]
    assert [k for _, k in sorted(got[1])] == [0, 1, 3, 6, 7, 9, 10]
    assert [o for o, _ in sorted(got[0])] == [5, 6, 7, 8]
    assert [o for o, _ in sorted(got[1])] == list(range(2**31 + 7, 2**31 + 14))


def test_plan_ignores_input_order_and_breaks_ties_on_value(spark):
    # Made-up rows with repeated and null keys.
    data = [(1, "b"), (1, "a"), (None, "z"), (None, "y"), (2, "c"), (1, "a")]
    df = spark.createDataFrame(data, SCHEMA)
    rev = spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(3)
    a = plan_records(df, "id", TOPIC, {0: 0, 1: 0}, exclude=()).select("partition", "offset", "value")
    b = plan_records(rev, "id", TOPIC, {0: 0, 1: 0}, exclude=()).select("partition", "offset", "value")
    assert sorted(a.collect()) == sorted(b.collect())


def test_repeated_call_appends_nothing(spark, scratch):
    log = LogTable(spark, f"{scratch}/log").create()
    enc = encode_rows(rows(spark, range(20)), "id", ())
    first = deliver_batch(enc, TOPIC, 0, {0: 0, 1: 0}, log)
    once = records(log)
    second = deliver_batch(enc, TOPIC, 0, {0: 0, 1: 0}, log)
    assert records(log) == once and len(once) == 20
    assert sum(first.appended.values()) == 20 and sum(second.appended.values()) == 0


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cut=st.lists(st.integers(min_value=0, max_value=12), min_size=3, max_size=3))
def test_prefix_then_retry_equals_clean_run(spark, scratch, cut):
    starts = {0: 0, 1: 0, 2: 2**31}
    enc = encode_rows(rows(spark, range(25)), "id", ())
    # Partition 2 already ends just past 2^31 - 1.
    earlier = spark.createDataFrame(
        [(TOPIC, 2, 2**31 - 1, None, "{}")], "topic string, partition int, offset bigint, key string, value string"
    )
    clean = LogTable(spark, f"{scratch}/clean-{'-'.join(map(str, cut))}").create()
    clean.append(earlier)
    deliver_batch(enc, TOPIC, 0, starts, clean)
    assert max(o for p, o, _ in records(clean) if p == 2) > 2**31
    log = LogTable(spark, f"{scratch}/cut-{'-'.join(map(str, cut))}").create()
    log.append(earlier)
    k = F.element_at(F.create_map(*[F.lit(x) for p, c in enumerate(cut) for x in (p, c)]), F.col("partition"))
    deliver_batch(enc, TOPIC, 0, starts, log, write_filter=lambda d: d.where(F.col("position") < k))
    deliver_batch(enc, TOPIC, 0, starts, log)
    assert records(log) == records(clean)


def test_foreign_record_after_starts_is_an_error(spark, scratch):
    log = LogTable(spark, f"{scratch}/log").create()
    # A made-up foreign record written by someone else into partition 0.
    log.append(spark.createDataFrame([(TOPIC, 0, 0, "hb-1", "ping")], "topic string, partition int, offset bigint, key string, value string"))
    enc = encode_rows(rows(spark, range(10)), "id", ())
    with pytest.raises(DeliveryError):
        deliver_batch(enc, TOPIC, 0, {0: 0, 1: 0}, log)


def test_end_below_start_fails_before_writing(spark, scratch):
    log = LogTable(spark, f"{scratch}/log").create()
    enc = encode_rows(rows(spark, range(10)), "id", ())
    with pytest.raises(DeliveryError):
        deliver_batch(enc, TOPIC, 0, {0: 5, 1: 0}, log)
    assert records(log) == []


def test_empty_batch_appends_nothing(spark, scratch):
    log = LogTable(spark, f"{scratch}/log").create()
    result = deliver_batch(encode_rows(rows(spark, []), "id", ()), TOPIC, 0, {0: 0, 1: 0}, log)
    assert records(log) == [] and result.appended == {0: 0, 1: 0}


def test_keep_smallest_value_is_order_free(spark):
    data = [(1, "b"), (1, "a"), (None, "z"), (None, "y"), (2, "c")]
    a = keep_smallest_value(encode_rows(spark.createDataFrame(data, SCHEMA), "id", ()))
    b = keep_smallest_value(encode_rows(spark.createDataFrame(data[::-1], SCHEMA), "id", ()))
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    assert len(a.collect()) == 4


def test_ledger_pins_and_recaptures_incomplete_documents(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ckpt")
    calls = []

    def capture():
        calls.append(1)
        return {0: 4, 1: 7}

    assert ledger.pin(TOPIC, 0, capture) == ({0: 4, 1: 7}, "captured")
    assert ledger.pin(TOPIC, 0, lambda: {0: 99, 1: 99}) == ({0: 4, 1: 7}, "stored")
    # A document cut short by a crash while it was written.
    cut = f"{scratch}/ckpt/kafka-target-topic-t-offsets".removeprefix("file:")
    with open(f"{cut}/1", "w") as fh:
        fh.write('{"t":{"0":1')
    assert ledger.read(TOPIC, 1) is None
    assert ledger.pin(TOPIC, 1, capture) == ({0: 4, 1: 7}, "captured")
    assert len(calls) == 2


def test_deduplicated_input_keeps_one_task_per_partition(spark):
    # Made-up rows with repeated ids; dropDuplicates leaves the input hash-partitioned by id.
    df = spark.createDataFrame([(i % 500, f"v{i}") for i in range(2000)], SCHEMA).dropDuplicates(["id"])
    plan = plan_records(df, "id", TOPIC, {p: 0 for p in range(8)}, exclude=())
    placed = plan.select("partition", F.spark_partition_id().alias("task"))
    assert placed.where(F.col("partition") != F.col("task")).count() == 0
    assert placed.select("task").distinct().count() == 8


def test_end_past_the_batch_end_is_an_error(spark, scratch):
    log = LogTable(spark, f"{scratch}/log").create()
    enc = encode_rows(rows(spark, range(4)), "id", ())
    deliver_batch(enc, TOPIC, 0, {0: 0, 1: 0}, log)
    # Someone else appended to partition 0 past this batch's last offset.
    extra = spark.createDataFrame(
        [(TOPIC, 0, o, "k", "x") for o in range(10, 20)],
        "topic string, partition int, offset bigint, key string, value string",
    )
    log.append(extra)
    with pytest.raises(DeliveryError):
        deliver_batch(enc, TOPIC, 0, {0: 0, 1: 0}, log)


def test_fingerprints_tell_apart_changed_repeated_and_missing_records(spark):
    from oncelog.operators.delivery import collect_fingerprints

    cols = "partition int, offset bigint, key string, value string"
    base = [(0, 0, None, "a"), (0, 1, None, "b"), (1, 0, None, "c")]
    changed = [(0, 0, None, "a"), (0, 1, None, "B"), (1, 0, None, "c")]
    repeated = [(0, 0, None, "a"), (0, 0, None, "a"), (1, 0, None, "c")]
    keyed = [(0, 0, "k", "a"), (0, 1, None, "b"), (1, 0, None, "c")]
    want = collect_fingerprints(spark.createDataFrame(base, cols))
    assert collect_fingerprints(spark.createDataFrame(list(reversed(base)), cols)) == want
    for other in (changed, repeated, keyed):
        assert collect_fingerprints(spark.createDataFrame(other, cols)) != want


def test_fingerprints_tell_which_field_is_null(spark):
    from oncelog.operators.delivery import collect_fingerprints

    cols = "partition int, offset bigint, key string, value string"
    planned, swapped = [(0, 0, None, "a")], [(0, 0, "a", None)]
    assert collect_fingerprints(spark.createDataFrame(planned, cols)) != collect_fingerprints(
        spark.createDataFrame(swapped, cols)
    )


def test_every_kind_of_mismatch_is_listed(spark):
    from oncelog.operators.delivery import verify_offsets

    cols = "topic string, partition int, offset bigint, key string, value string"
    plan = spark.createDataFrame([(TOPIC, 0, o, None, f"v{o}") for o in range(5, 9)], cols)
    held = [(TOPIC, 0, 5, None, "v5"), (TOPIC, 0, 6, None, "other"), (TOPIC, 0, 7, None, "v7"), (TOPIC, 0, 7, None, "v7")]
    held += [(TOPIC, 0, 4, None, "before"), (TOPIC, 0, 9, None, "after")]
    found = verify_offsets(plan, spark.createDataFrame(held, cols), {0: 5}, {0: 4}).collect()
    assert {(r["offset"], r["kind"]) for r in found} == {(6, "differs"), (7, "repeated"), (8, "missing")}


def test_lookup_of_many_partitions(spark):
    from oncelog.operators.placement import offsets_lookup

    ends = {p: 3 * p for p in range(100_000) if p != 7}
    rows = spark.createDataFrame([(0,), (7,), (99_999,), (100_000,)], "partition int")
    assert [r[0] for r in rows.select(offsets_lookup(ends)).collect()] == [0, None, 299_997, None]


@pytest.mark.parametrize("defer", [False, True])
def test_large_batches_spread_each_partition_over_many_tasks(spark, defer):
    from oncelog.operators.placement import plan_encoded
    from oncelog.sinks.delivery import prepare_spread

    # Made-up rows with repeated and null keys.
    df = spark.createDataFrame([(None if i % 5 == 0 else i % 700, f"v{i % 900}") for i in range(3000)], SCHEMA)
    encoded, starts = encode_rows(df, "id", (), defer=defer), {0: 7, 1: 0, 2: 40}
    batch = prepare_spread(encoded, TOPIC, 0, starts)
    tasks = batch.kept.groupBy("partition").agg(F.count_distinct("task").alias("n")).collect()
    assert len(tasks) == 3 and all(r["n"] > 1 for r in tasks)
    assert sorted(map(str, batch.plan.collect())) == sorted(map(str, plan_encoded(encoded, TOPIC, starts).collect()))
    assert sum(batch.planned.values()) == 3000
    batch.release()


def test_an_append_that_dies_before_its_end_leaves_no_records(spark, scratch, monkeypatch):
    from oncelog.sinks import log_table

    log, enc = LogTable(spark, f"{scratch}/log").create(), encode_rows(rows(spark, range(40)), "id", ())
    with monkeypatch.context() as dying:
        dying.setattr(log_table, "rename", lambda *_: False)
        with pytest.raises(RuntimeError):
            deliver_batch(enc, TOPIC, 0, {0: 0, 1: 0}, log, spread=True)
    assert log.records(TOPIC).count() == log.records().count() == 0
    assert sum(deliver_batch(enc, TOPIC, 0, {0: 0, 1: 0}, log, spread=True).appended.values()) == 40
