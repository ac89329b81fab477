"""The delivery job end to end: first run, restart, crashes, small batches, idle rerun.

Rows are ``id`` 0..50 with ``mockedValue = dummy<id>``, keyed by ``id`` into
a topic of two partitions; each scenario appends ten new ids as files and
runs the job on one checkpoint and one log.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oncelog.sinks.log_table import LogTable
from oncelog.sources.configs import IngestConfig
from oncelog.sources.files import append_files
from oncelog.streaming.job import run_ingest

SCHEMA = "id bigint, mockedValue string"
TOPIC = "records"


class Crash(RuntimeError):
    """Raised by the test to stop a batch before it commits."""


def _crash(result):
    raise Crash(f"batch {result.batch_id} stopped")


@pytest.fixture(scope="module")
def job(spark):
    from oncelog.sinks.storage import work_dir

    root = work_dir(spark, "stream-test")
    config = IngestConfig(
        config_id=1,
        name="test",
        source_format="parquet",
        options={"path": f"{root}/source", "maxfilespertrigger": "200"},
        explicit_infer_schema=True,
        id_column="id",
        target_topic=TOPIC,
        bootstrap_servers="unused:9092",
        checkpoint_dir=f"{root}/checkpoint",
    )
    topics = spark.createDataFrame([(TOPIC, 2)], "topic string, partitions int")
    return {"config": config, "log": LogTable(spark, f"{root}/log").create(), "topics": topics, "root": root}


def _add(spark, job, ids, files=2):
    rows = spark.createDataFrame([(i, f"dummy{i}") for i in ids], SCHEMA)
    append_files(rows, job["config"].path, files)


def _run(spark, job, config=None, **kw):
    return run_ingest(spark, config or job["config"], job["log"], job["topics"], **kw)


def _ids(job, lo, hi):
    out = {0: [], 1: []}
    for r in job["log"].records(TOPIC).orderBy("partition", "offset").collect():
        i = int(r["value"].split(",")[0].split(":")[1])
        if lo <= i <= hi:
            out[r["partition"]].append(i)
    return out


def _ends(run):
    return [run.ends_after[0], run.ends_after[1]]


def test_scenarios_in_order(spark, job):
    # T1: first run.
    _add(spark, job, range(0, 11))
    run = _run(spark, job)
    assert _ids(job, 0, 10) == {0: [2, 4, 5, 8], 1: [0, 1, 3, 6, 7, 9, 10]}
    assert _ends(run) == [4, 7]
    first = job["log"].records(TOPIC).where("partition = 0").orderBy("offset").first()
    assert first["value"] == '{"id":2,"mockedValue":"dummy2"}' and first["key"] is None

    # T2: restart on the same checkpoint with new files.
    _add(spark, job, range(11, 21))
    run = _run(spark, job)
    assert _ids(job, 11, 20) == {0: [12, 14, 15, 16, 17, 18, 19], 1: [11, 13, 20]}
    assert _ends(run) == [11, 10]

    # T3: the batch writes 3 + p records per partition, then crashes.
    _add(spark, job, range(21, 31))
    with pytest.raises(Exception, match="stopped"):
        _run(spark, job, write_filter=lambda d: d.where(F.col("position") < F.col("partition") + 3),
             after_write=_crash)
    assert _ids(job, 21, 30) == {0: [23, 24, 25], 1: [21, 22]}
    run = _run(spark, job)
    assert _ids(job, 21, 30) == {0: [23, 24, 25, 26, 27, 28, 29, 30], 1: [21, 22]}
    assert _ends(run) == [19, 12]
    assert run.batches[0].origin == "stored"

    # T4: everything written, then a crash before commit; the rerun adds nothing.
    _add(spark, job, range(31, 41))
    with pytest.raises(Exception, match="stopped"):
        _run(spark, job, after_write=_crash)
    run = _run(spark, job)
    assert _ids(job, 31, 40) == {0: [31, 33, 34, 35, 38], 1: [32, 36, 37, 39, 40]}
    assert _ends(run) == [24, 17]
    assert sum(run.batches[0].appended.values()) == 0

    # T5: ten files taken two per trigger.
    _add(spark, job, range(41, 51), files=10)
    small = IngestConfig(**{**job["config"].__dict__, "options": {**job["config"].options, "maxfilespertrigger": "2"}})
    run = _run(spark, job, config=small)
    got = _ids(job, 41, 50)
    assert sorted(got[0]) == [42, 44, 46, 48, 50] and sorted(got[1]) == [41, 43, 45, 47, 49]
    assert _ends(run) == [29, 22]
    assert len(run.batches) >= 2

    # T6: no new input: nothing is appended and the run stops on its own.
    run = _run(spark, job)
    assert run.batches == [] and _ends(run) == [29, 22]

    # Every offset of both partitions is held exactly once.
    offsets = job["log"].records(TOPIC).groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("m")
    )
    for r in offsets.collect():
        assert r["n"] == r["d"] == r["m"] + 1


def _set_dates(folder, days):
    """Date all data files below a local folder so many days back."""
    import os
    import time
    from pathlib import Path

    then = time.time() - days * 86_400
    for path in Path(folder.removeprefix("file:")).rglob("*.parquet"):
        os.utime(path, (then, then))


def test_old_dates_of_source_and_log_files_do_not_matter(spark, job):
    from dataclasses import replace

    from oncelog.sinks.storage import work_dir
    from oncelog.streaming.job import files_by_batch

    root = work_dir(spark, "old-dates")
    config = replace(job["config"], options={"path": f"{root}/source"}, checkpoint_dir=f"{root}/checkpoint")
    own = {**job, "config": config, "log": LogTable(spark, f"{root}/log").create()}
    _add(spark, own, range(5))
    _run(spark, own)
    _set_dates(f"{root}/log", 30)
    # A restored file: new to the source, but dated long before the first ones.
    rows = spark.createDataFrame([(i, f"dummy{i}") for i in range(5, 10)], SCHEMA)
    append_files(rows, f"{root}/restored", 1)
    _set_dates(f"{root}/restored", 10)
    import shutil
    from pathlib import Path

    for path in Path(f"{root}/restored".removeprefix("file:")).glob("*.parquet"):
        shutil.copy2(path, f"{root}/source".removeprefix("file:"))
    _run(spark, own)
    _add(spark, own, range(10, 15))
    _run(spark, own)
    held = [(r["partition"], r["offset"]) for r in own["log"].records(TOPIC).collect()]
    assert len(held) == len(set(held)) == 15
    files = {r["batch_id"] for r in files_by_batch(spark, config).collect()}
    assert files == {0, 1, 2}


def test_restarted_and_idle_runs_do_not_read_the_topic(spark, job, monkeypatch):
    from dataclasses import replace

    from oncelog.sinks.storage import work_dir

    root = work_dir(spark, "history")
    config = replace(job["config"], options={"path": f"{root}/source"}, checkpoint_dir=f"{root}/checkpoint")
    own = {**job, "config": config, "log": LogTable(spark, f"{root}/log").create()}
    _add(spark, own, range(5))
    ends = _ends(_run(spark, own))

    def refuse(topic=None):
        raise AssertionError("the topic's history was read")

    with monkeypatch.context() as patched:
        patched.setattr(own["log"], "records", refuse)
        assert _ends(_run(spark, own)) == ends
        _add(spark, own, range(5, 10))
        run = _run(spark, own)
        assert sum(_ends(run)) == 10 and [run.ends_before[0], run.ends_before[1]] == ends

    # A record by another writer: the stored ends no longer hold.
    other = spark.createDataFrame([(TOPIC, 0, run.ends_after[0], None, "{}")], "topic string, partition int, offset bigint, key string, value string")
    own["log"].append(other)
    assert _ends(_run(spark, own)) == [run.ends_after[0] + 1, run.ends_after[1]]
