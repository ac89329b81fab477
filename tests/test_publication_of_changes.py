"""Changes between a table's snapshots, published once, also after a crash."""

from __future__ import annotations

import json

import pytest

from oncelog.operators.changes import table_changes
from oncelog.sinks.log_table import LogTable
from oncelog.streaming.publication import TablePublication

SCHEMA = "id bigint, name string, score double"
NAN = float("nan")


def _apply(state, records):
    """The state after the records' changes, by key."""
    state = dict(state)
    for r in records:
        change = json.loads(r["value"])
        if change["op"] == "delete":
            del state[change["row"]["id"]]
        else:
            assert (change["op"] == "update") == (change["row"]["id"] in state)
            state[change["row"]["id"]] = change["row"]
    return state


def _state(rows):
    return {r[0]: {k: v for k, v in zip(("id", "name", "score"), r) if v is not None} for r in rows}


def test_only_rows_that_differ_are_changes(spark):
    old = [(1, "a", 1.0), (2, None, NAN), (3, "c", None), (4, "d", 0.0), (5, "e", 5.0), (6, None, None)]
    new = [(1, "a", 1.0), (2, None, NAN), (3, "c ", None), (4, "d", -0.0), (6, None, 6.0), (7, None, None)]
    changes = table_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), "id").collect()
    assert {(r["op"], tuple(r["row"])) for r in changes} == {
        ("update", (3, "c ", None)), ("delete", (5, "e", 5.0)), ("update", (6, None, 6.0)), ("insert", (7, None, None))
    }
    assert len(changes) == 4


def test_snapshots_are_published_once_and_in_order(spark, scratch):
    log = LogTable(spark, f"{scratch}/log").create()

    def publication():
        return TablePublication(spark, f"{scratch}/publication", log, "t", "id", 3)

    def held():
        return log.records("t").orderBy("partition", "offset").collect()

    first = [(i, f"n{i}", float(i)) for i in range(20)]
    second = [(i, f"n{i}" if i % 3 else "other", float(i)) for i in range(5, 25)]
    third = [(i, None, None) for i in range(22, 30)]
    publication().start_from(spark.createDataFrame(first, SCHEMA))
    assert held() == []
    with pytest.raises(ValueError, match="published before"):
        publication().start_from(spark.createDataFrame(first, SCHEMA))
    for _ in range(2):
        publication().publish(spark.createDataFrame(second, SCHEMA))
        assert _apply(_state(first), held()) == _state(second)

    # Stops after the records are written; the next call has a newer table.
    def crash(result):
        raise RuntimeError("stopped")

    stopped = publication()
    stopped.sink.after_write = crash
    with pytest.raises(RuntimeError, match="stopped"):
        stopped.publish(spark.createDataFrame(third, SCHEMA))
    publication().publish(spark.createDataFrame(first, SCHEMA))
    assert _apply(_state(first), held()) == _state(first)
    places = [(r["partition"], r["offset"]) for r in held()]
    assert all(places.count((p, o)) == 1 for p, o in places)
    assert all((p, o - 1) in places for p, o in places if o)


def test_a_first_snapshot_is_all_inserts(spark, scratch):
    log = LogTable(spark, f"{scratch}/log").create()
    rows = [(1, "a", 1.0), (2, None, None)]
    TablePublication(spark, f"{scratch}/publication", log, "t", "id", 1).publish(spark.createDataFrame(rows, SCHEMA))
    assert [r["value"] for r in log.records("t").orderBy("offset").collect()] == [
        '{"op":"insert","row":{"id":1,"name":"a","score":1.0}}', '{"op":"insert","row":{"id":2}}'
    ]
