"""Oversized records go to a topic of their own, exactly once."""

from __future__ import annotations

import pytest

from oncelog.sinks.log_table import LogTable
from oncelog.sources.configs import IngestConfig
from oncelog.sources.files import append_files
from oncelog.streaming.rejects import run_ingest_with_rejects


def test_rejected_and_accepted_records_survive_a_crash_between_them(spark, scratch):
    config = IngestConfig(
        config_id=1,
        name="test",
        source_format="parquet",
        options={"path": f"{scratch}/source", "maxfilespertrigger": "1"},
        explicit_infer_schema=True,
        id_column="id",
        target_topic="t",
        bootstrap_servers="unused:9092",
        checkpoint_dir=f"{scratch}/checkpoint",
    )
    topics = spark.createDataFrame([("t", 2)], "topic string, partitions int")
    log = LogTable(spark, f"{scratch}/log").create()
    # 18 bytes surround the text of a one-digit id; "é" has two bytes.
    texts = ["x" * 12, "x" * 13, "é" * 6, "é" * 7, None, "x" * 13]
    for part in (range(0, 3), range(3, 6)):
        append_files(spark.createDataFrame([(i, texts[i]) for i in part], "id bigint, text string"), config.path, 1)

    def held(topic):
        return [(r["partition"], r["offset"], r["key"], r["value"]) for r in log.records(topic).orderBy("partition", "offset").collect()]

    def crash(result):
        raise RuntimeError("stopped between the topics")

    limit = len('{"id":0,"text":""}') + 12
    with pytest.raises(Exception, match="stopped between"):
        run_ingest_with_rejects(spark, config, log, topics, limit, crash)
    assert held("t") == []
    for _ in range(2):
        run_ingest_with_rejects(spark, config, log, topics, limit)
        rejected = held("t.rejected")
        assert [r[:3] for r in rejected] == [(0, i, "too_large") for i in range(3)]
        assert {r[3] for r in rejected} == {f'{{"id":{i},"text":"{texts[i]}"}}' for i in (1, 3, 5)}
        accepted = held("t")
        assert sorted(r[3] for r in accepted) == ['{"id":0,"text":"xxxxxxxxxxxx"}', '{"id":2,"text":"éééééé"}', '{"id":4}']
        assert {r[2] for r in accepted} == {None}
        places = [r[:2] for r in accepted]
        assert all((p, o - 1) in places for p, o in places if o)
