"""The JSON record format: what a delivered value looks like, and reading it back."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal


from oncelog.functions.codec import decode_value, encode_columns, is_feed_record, is_json_object

ROW_SCHEMA = (
    "record_id bigint, amount decimal(18,2), score double, created_at timestamp, event_date date, "
    "note string, tags array<string>, attrs struct<channel:string,region:string,retries:int>, blob binary"
)


def _encode(spark, rows):
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    return [r[0] for r in df.select(encode_columns(df)).collect()]


def test_numbers_dates_and_nulls(spark):
    ts = dt.datetime(2026, 3, 2, 10, 11, 12, 345678, tzinfo=dt.timezone.utc)
    row = (7, Decimal("1.50"), 1e7, ts, dt.date(2026, 3, 1), "é\"\t", ["a", None], ("web", None, 2), b"\x01\x02")
    (value,) = _encode(spark, [row])
    assert value == (
        '{"record_id":7,"amount":1.50,"score":1.0E7,"created_at":"2026-03-02T10:11:12.345Z",'
        '"event_date":"2026-03-01","note":"é\\"\\t","tags":["a",null],"attrs":{"channel":"web","retries":2},'
        '"blob":"AQI="}'
    )


def test_special_doubles_and_all_null(spark):
    rows = [
        (1, None, float("nan"), None, None, None, None, None, None),
        (2, None, float("inf"), None, None, None, [], None, b""),
        (3, None, 0.0001, None, None, None, None, None, None),
        (4, None, 0.001, None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None, None),
    ]
    values = _encode(spark, rows)
    assert values[0] == '{"record_id":1,"score":"NaN"}'
    assert values[1] == '{"record_id":2,"score":"Infinity","tags":[],"blob":""}'
    assert values[2] == '{"record_id":3,"score":1.0E-4}'
    assert values[3] == '{"record_id":4,"score":0.001}'
    assert values[4] == "{}"


def test_timestamps_are_cut_not_rounded(spark):
    ts = dt.datetime(2026, 3, 2, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    (value,) = _encode(spark, [(1, None, None, ts, None, None, None, None, None)])
    assert json.loads(value)["created_at"] == "2026-03-02T23:59:59.999Z"


def test_decode_reads_back_and_rejects_foreign_values(spark):
    # Made-up record values for the test: one feed row, then foreign ones.
    values = [
        '{"record_id":5,"account_id":9,"score":"NaN","amount":2.50,"created_at":"2026-03-02T10:11:12.345Z",'
        '"blob":"AQI=","Extra":1}',
        "ping",
        "",
        '{"record_id":',
        '{"type":"heartbeat","seq":3}',
        None,
        '{"RECORD_ID":5}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    out = df.select(
        decode_value("value").alias("d"), is_feed_record("value").alias("ok"), is_json_object("value").alias("obj")
    ).collect()
    first = out[0]["d"]
    assert first["record_id"] == 5 and first["account_id"] == 9
    assert first["amount"] == Decimal("2.50") and first["blob"] == bytearray(b"\x01\x02")
    assert first["score"] != first["score"]  # NaN
    assert first["created_at"].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 10, 11, 12, 345000)
    assert [r["ok"] for r in out] == [True, False, False, False, False, False, False]
    for r in out[1:6]:
        assert r["d"] is None or all(v is None for v in r["d"].asDict().values())


def test_case_matters_when_decoding(spark):
    df = spark.createDataFrame([('{"RECORD_ID":5,"record_id":6}',)], "value string")
    assert df.select(decode_value("value")["record_id"]).first()[0] == 6


def test_other_column_types(spark):
    df = spark.sql(
        "SELECT true AS b, TIMESTAMP_NTZ'2024-01-02 03:04:05.678901' AS ntz, "
        "map('k', CAST(NULL AS INT), 'j', 1) AS m, INTERVAL '1 02:03:04' DAY TO SECOND AS i, "
        "named_struct('x', CAST(NULL AS STRING), 'y', 2) AS s"
    )
    (value,) = [r[0] for r in df.select(encode_columns(df)).collect()]
    doc = json.loads(value)
    assert doc["b"] is True
    assert doc["ntz"] == "2024-01-02T03:04:05.678"
    assert doc["m"] == {"k": None, "j": 1}
    assert isinstance(doc["i"], str) and "02:03:04" in doc["i"]
    assert doc["s"] == {"y": 2}


def test_whole_json_objects_only(spark):
    # Made-up values; the last ones have something behind or around the object.
    good = ['{"record_id":1}', ' {"a":{"b":[1,2]}}\n', "{}"]
    bad = ['{"record_id":1} x}', '{"record_id":1}{"a":2}', "{'record_id':1}", '{"a":1}}', '{"a":1}]}', '{"a":1},{"b":2}',
           '{"a":1},"b":{}', '{"a":1', "[1]", '"{}"', "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    assert [r[0] for r in rows.select(is_json_object("value")).collect()] == [True] * len(good) + [False] * len(bad)
