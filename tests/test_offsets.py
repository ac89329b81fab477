"""Offset documents and the ledger analyses built on them."""

from __future__ import annotations

import datetime as dt
import json


from oncelog.functions.offset_docs import explode_offsets, parse_offset_documents
from oncelog.operators import ledger_audit

P = "hdfs://ckpt/streams/x/kafka-target-topic-{t}-offsets//{b}"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _docs(spark, items):
    rows = [(P.format(t=t, b=b), c, T0 + dt.timedelta(seconds=s)) for t, b, c, s in items]
    return spark.createDataFrame(rows, "path string, content string, modified_at timestamp")


def test_parse_accepts_only_whole_documents(spark):
    # Made-up offset documents: good ones, an empty one and cut ones.
    docs = _docs(
        spark,
        [
            ("a", 0, '{"a":{"1":5,"0":3}}', 0),
            ("a", 1, '{"a":{"0":9,"1":7}}\n', 10),
            ("a", 2, "", 20),
            ("a", 3, '{"a":{"0":12,"1":', 30),
            ("a", 4, '{"a":{"x":1}}', 40),
        ],
    )
    parsed = {r["batch_id"]: r["parsable"] for r in parse_offset_documents(docs).collect()}
    assert parsed == {0: True, 1: True, 2: False, 3: False, 4: False}
    rows = sorted((r["batch_id"], r["partition"], r["start_offset"]) for r in explode_offsets(parse_offset_documents(docs)).collect())
    assert rows == [(0, 0, 3), (0, 1, 5), (1, 0, 9), (1, 1, 7)]


def test_validation_statuses(spark):
    docs = _docs(
        spark,
        [
            ("a", 0, '{"a":{"0":3,"1":5}}', 0),
            ("a", 1, '{"a":{"0":2,"1":6}}', 10),
            ("a", 2, '{"b":{"0":9}}', 20),
            ("a", 3, "  ", 30),
            ("a", 4, '{"a":{"0":', 40),
            ("a", 5, '{"a":{"0":4,"1":7,"2":0}}', 50),
        ],
    )
    topics = spark.createDataFrame([("a", 3)], "topic string, partitions int")
    got = {r["batch_id"]: (r["status"], r["partitions"], r["fewer_than_topic"])
           for r in ledger_audit.ledger_validation(docs, topics).collect()}
    assert got[0] == ("ok", 2, True)
    assert got[1] == ("backwards", 2, True)
    assert got[2][0] == "wrong_topic"
    assert got[3][0] == "empty" and got[3][1] is None
    assert got[4][0] == "unparsable"
    assert got[5] == ("ok", 3, False)


def test_history_counts_records_until_the_next_batch(spark):
    docs = _docs(spark, [("a", 0, '{"a":{"0":3,"1":5}}', 0), ("a", 1, '{"a":{"0":9,"1":7,"2":0}}', 10)])
    ends = spark.createDataFrame([("a", 0, 12), ("a", 1, 7), ("a", 2, 4)], "topic string, partition int, end_offset bigint")
    hist = sorted(tuple(r) for r in ledger_audit.ledger_history(docs, ends).collect())
    assert hist == [
        ("a", 0, 0, 3, 9, 6), ("a", 0, 1, 5, 7, 2),
        ("a", 1, 0, 9, 12, 3), ("a", 1, 1, 7, 7, 0), ("a", 1, 2, 0, 4, 4),
    ]
    rate = {r["batch_id"]: (r["records"], r["seconds"], r["rows_per_second"])
            for r in ledger_audit.batch_throughput(ledger_audit.ledger_history(docs, ends), docs).collect()}
    assert rate == {0: (8, 10, 0.8), 1: (7, None, None)}


def test_offsets_to_json_round_trips(spark):
    ends = spark.createDataFrame([("a", 1, 2**31 + 3), ("a", 0, 4)], "topic string, partition int, end_offset bigint")
    (doc,) = [r["offsets_json"] for r in ledger_audit.offsets_to_json(ends).collect()]
    assert json.loads(doc) == {"a": {"0": 4, "1": 2**31 + 3}}
    back = _docs(spark, [("a", 7, doc, 0)])
    rows, rejected = ledger_audit.offsets_from_json(back)
    assert sorted((r["partition"], r["start_offset"]) for r in rows.collect()) == [(0, 4), (1, 2**31 + 3)]
    assert rejected.count() == 0


def test_partition_count_check(spark):
    docs = _docs(spark, [("a", 0, '{"a":{"0":1,"1":2}}', 0), ("a", 1, '{"a":{"0":1,"1":2,"2":0}}', 5)])
    topics = spark.createDataFrame([("a", 4), ("b", 2)], "topic string, partitions int")
    got = {r["topic"]: tuple(r)[1:] for r in ledger_audit.partition_count_check(docs, topics).collect()}
    assert got["a"] == (4, 3, True, None)
    assert got["b"] == (2, None, None, None)


def test_ledger_lists_both_document_layouts(spark, scratch):
    import os

    from oncelog.sinks.ledger import Ledger

    ledger = Ledger(spark, f"{scratch}/ckpt")
    ledger.store("a", 0, {0: 3, 1: 5})
    # A made-up document in the one-file-per-batch layout.
    legacy = f"{scratch}/ckpt/kafka-target-topic-b-offsets".removeprefix("file:")
    os.makedirs(legacy)
    with open(f"{legacy}/4", "w") as fh:
        fh.write('{"b":{"0":7}}')
    rows = sorted(
        (r["topic"], r["batch_id"], r["partition"], r["start_offset"])
        for r in explode_offsets(parse_offset_documents(ledger.documents())).collect()
    )
    assert rows == [("a", 0, 0, 3), ("a", 0, 1, 5), ("b", 4, 0, 7)]


def test_documents_of_one_topic_only(spark):
    from oncelog.functions.offset_docs import parse_offset_documents

    contents = ['{"t":{"0":1}}', '{"t":{"0":1}} }', '{"t":{"0":1},"u":{"0":1}}']
    docs = spark.createDataFrame([(f"c/kafka-target-topic-t-offsets/{i}", c) for i, c in enumerate(contents)], "path string, content string")
    parsed = parse_offset_documents(docs.selectExpr("*", "current_timestamp() AS modified_at"))
    assert [r["parsable"] for r in parsed.orderBy("batch_id").collect()] == [True, False, False]
