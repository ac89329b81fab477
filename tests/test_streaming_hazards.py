"""Hazards of the streaming job: topic growth, schema changes and other source formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oncelog.sinks.log_table import LogTable
from oncelog.sinks.storage import work_dir
from oncelog.sources.configs import IngestConfig
from oncelog.sources.files import append_files
from oncelog.streaming.job import run_ingest

SCHEMA = "id bigint, mockedValue string"


class Crash(RuntimeError):
    """Raised by the test to stop a batch before it commits."""


def _crash(result):
    raise Crash("stopped")


def _setup(spark, fmt="parquet", options=None):
    root = work_dir(spark, "hazard")
    config = IngestConfig(
        config_id=1, name="t", source_format=fmt,
        options={"path": f"{root}/source", "maxfilespertrigger": "200", **(options or {})},
        explicit_infer_schema=True, id_column="id", target_topic="t",
        bootstrap_servers="unused", checkpoint_dir=f"{root}/checkpoint",
    )
    return config, LogTable(spark, f"{root}/log").create()


def _topics(spark, n):
    return spark.createDataFrame([("t", n)], "topic string, partitions int")


def _rows(spark, ids):
    return spark.createDataFrame([(i, f"dummy{i}") for i in ids], SCHEMA)


def test_retry_keeps_the_partition_count_of_its_stored_starts(spark):
    config, log = _setup(spark)
    append_files(_rows(spark, range(20)), config.path, 2)
    def prefix(d):
        return d.where(F.col("position") < 2)

    with pytest.raises(Exception, match="stopped"):
        run_ingest(spark, config, log, _topics(spark, 2), write_filter=prefix, after_write=_crash)
    # The topic grew to three partitions before the retry.
    run = run_ingest(spark, config, log, _topics(spark, 3))
    assert sorted(run.batches[0].starts) == [0, 1]
    parts = {r["partition"] for r in log.records("t").collect()}
    assert parts == {0, 1}
    append_files(_rows(spark, range(20, 40)), config.path, 2)
    nxt = run_ingest(spark, config, log, _topics(spark, 3))
    assert sorted(nxt.batches[0].starts) == [0, 1, 2]
    assert log.records("t").where("partition = 2").count() > 0
    assert log.records("t").count() == 40


def test_retry_with_another_schema_is_refused(spark):
    config, log = _setup(spark)
    append_files(_rows(spark, range(20)), config.path, 2)
    def prefix(d):
        return d.where(F.col("position") < 2)

    with pytest.raises(Exception, match="stopped"):
        run_ingest(spark, config, log, _topics(spark, 2), write_filter=prefix, after_write=_crash)
    before = log.records("t").count()
    # An added column is null in every file: the records would encode the same,
    # yet the batch no longer has the schema it was planned with.
    wider = spark.read.parquet(config.path).schema.add("extra", "string")
    with pytest.raises(Exception, match="another source schema"):
        run_ingest(spark, config, log, _topics(spark, 2), schema=wider)
    assert log.records("t").count() == before


@pytest.mark.parametrize("fmt,options", [("json", {}), ("csv", {"header": "true", "inferschema": "true"}), ("orc", {})])
def test_other_source_formats(spark, fmt, options):
    config, log = _setup(spark, fmt, options)
    rows = _rows(spark, range(30))
    rows.repartition(3).write.mode("append").format(fmt).options(**{"header": "true"} if fmt == "csv" else {}).save(config.path)
    run = run_ingest(spark, config, log, _topics(spark, 2))
    got = log.records("t")
    assert got.count() == 30 and got.select("partition", "offset").distinct().count() == 30
    assert sum(run.ends_after.values()) == 30
    assert got.where(F.col("value").contains('"mockedValue":"dummy7"')).count() == 1


def test_text_source_keyed_by_its_line(spark):
    config, log = _setup(spark, "text")
    config = IngestConfig(**{**config.__dict__, "id_column": "value"})
    spark.createDataFrame([(f"line {i}",) for i in range(12)], "value string").coalesce(2).write.text(config.path)
    run = run_ingest(spark, config, log, _topics(spark, 2))
    assert sum(run.ends_after.values()) == 12
    assert log.records("t").where(F.col("value") == '{"value":"line 3"}').count() == 1


def test_command_line_job(spark, tmp_path):
    import json

    from oncelog.__main__ import main

    config, _ = _setup(spark)
    root = config.path.rsplit("/", 1)[0]
    append_files(_rows(spark, range(10)), config.path, 2)
    settings = {
        "name": "cli", "source_format": "Parquet", "options": {"path": config.path, "MaxFilesPerTrigger": " 200"},
        "explicit_infer_schema": True, "id_column": "id", "target_topic": "t", "bootstrap_servers": "unused",
        "checkpoint_dir": f"{root}/cli-checkpoint", "log_path": f"{root}/cli-log", "topics": {"t": 2},
    }
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(settings))
    summary = main([str(path)])
    assert summary["ends_after"] == {"0": 4, "1": 6} and summary["batches"] == [0]
    again = main([str(path)])
    assert again["batches"] == [] and again["ends_after"] == summary["ends_after"]
