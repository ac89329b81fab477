"""Histories, sessions and account jobs against plain models over all rows."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from oncelog.functions.codec import encode_columns
from oncelog.operators import resync
from oncelog.operators.history import record_history, with_account_state
from oncelog.sources.files import append_files
from oncelog.streaming.delays import watch_delays


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture()
def feed(spark, tables):
    rows = spark.read.parquet(f"{tables}/feed_rows.parquet")
    return [r.asDict() for r in rows.withColumn("value", encode_columns(rows, ("file_id",))).collect()]


def _op(row) -> str:
    return row["op"].strip(" ").lower()


def _plain(value):
    return repr(value.asDict() if hasattr(value, "asDict") else value)


def test_states_reach_over_slices_of_time(spark):
    day = lambda n, micro=0: dt.datetime(2026, 3, n, 12, 0, 0, micro)
    rows = [(1, 7, " UPDATE", day(1), 5, 0.5), (2, 7, "insert", day(9), 6, None), (3, 7, "update", day(9), None, None),
            (4, 7, "update", day(9, 1), 8, 1.0), (5, 8, "update", day(2), 9, 1.0), (6, 7, None, day(20), 1, 1.0)]
    changes = spark.createDataFrame(rows, "record_id long, account_id long, op string, created_at timestamp, amount int, score double")
    found = {r["record_id"]: r["state"] and r["state"]["record_id"] for r in with_account_state(changes).collect()}
    assert found == {1: None, 2: 1, 3: 1, 4: 3, 5: None, 6: 4}
    assert with_account_state(changes.limit(0)).count() == record_history(changes.limit(0)).count() == 0


def test_delays_of_repeated_rows_and_records(spark, scratch):
    at = lambda hour, second=0: dt.datetime(2026, 3, 1, hour, 0, second)
    rows = [(1, 1, at(1), "a"), (1, 2, at(1), "a"), (1, 3, at(1), "b"), (2, 4, at(3), "a"), (2, 5, at(3), "c")]
    records = [("a", at(0)), ("a", at(4)), ("a", at(2)), ("b", at(13, 1)), ("c", at(15)), ("x", at(3))]
    spark.createDataFrame(rows, "file_id long, row_id long, arrived_at timestamp, value string").write.parquet(f"{scratch}/rows")
    first, later = spark.createDataFrame(records[:2], "value string, appended_at timestamp"), records[2:]
    append_files(first, f"{scratch}/records", 1)
    files = spark.createDataFrame([(1,), (2,), (3,)], "file_id long")

    def run():
        stream = lambda name: spark.readStream.schema(spark.read.parquet(f"{scratch}/{name}").schema).parquet(f"{scratch}/{name}")
        return sorted(tuple(r) for r in watch_delays(files, stream("rows"), stream("records"), f"{scratch}/out").collect())

    assert run() == [(1, 3, 2, 1, 3 * 3600), (2, 2, 1, 1, 3600), (3, 0, 0, 0, None)]
    append_files(spark.createDataFrame(later, first.schema), f"{scratch}/records", 2)
    assert run() == [(1, 3, 2, 1, 3600), (2, 2, 2, 0, 12 * 3600), (3, 0, 0, 0, None)]


def test_resync_rewrites_only_ranges_that_differ(spark, scratch):
    rows = [(k, None if k % 3 else "n") for k in range(40)] + [(None, "x"), (None, None), (5, None)]
    keyed = lambda rows: spark.createDataFrame(rows, "id long, note string").withColumn(resync.RANGE, resync.range_of("id", 8))
    source = keyed(rows)
    # A row missing, one changed, one too many, and a whole range that the source lacks.
    resync.write_copy(keyed([(k, "changed" if k == 9 else n) for k, n in rows if k != 1] + [(None, None), (100, "gone")]), f"{scratch}/copy")
    files = lambda: {r[0]: r[1] for r in resync.read_copy(source, f"{scratch}/copy").select(resync.RANGE, "_metadata.file_name").distinct().collect()}
    before = files()
    report = resync.resync(source, f"{scratch}/copy", f"{scratch}/one").collect()
    assert sorted(map(tuple, report), key=str) == [(0, 9, 8, 1, 0), (1, 8, 8, 1, 1), (12, 0, 1, 0, 1), (None, 2, 3, 0, 1)]
    after = files()
    assert {r for r in after if after[r] != before[r]} == {0, 1, None}
    copy = resync.read_copy(source, f"{scratch}/copy")
    assert copy.exceptAll(source).isEmpty() and source.exceptAll(copy).isEmpty()
    assert resync.resync(source, f"{scratch}/copy", f"{scratch}/two").isEmpty()
