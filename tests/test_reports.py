"""Reports over a feed and its topics, each compared row by row with a plain model."""

from __future__ import annotations

import json
import posixpath
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from oncelog.functions.codec import FEED_COLUMNS, encode_columns
from oncelog.plans import log_reports, source_reports


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _read(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _first_folder(tables):
    """Ids of the files in the first source folder by name."""
    files = _read(tables, "source_files")
    first = min(posixpath.dirname(f["path"]) for f in files)
    return first, {f["file_id"] for f in files if posixpath.dirname(f["path"]) == first}


def _source_values(spark, tables):
    """The JSON values of the first source's rows."""
    files = _first_folder(tables)[1]
    feed = spark.read.parquet(f"{tables}/feed_rows.parquet")
    rows = feed.select("file_id", encode_columns(feed, ("file_id",)).alias("value")).collect()
    return Counter(r["value"] for r in rows if r["file_id"] in files)


def test_source_batch_and_its_schema(spark, tables):
    rows = source_reports.source_batch(spark, tables)
    assert Counter(r[0] for r in rows.select(encode_columns(rows)).collect()) == _source_values(spark, tables)
    schema = source_reports.source_infer_schema(spark, tables).orderBy("position").collect()
    assert [(r["column_name"], r["data_type"]) for r in schema] == FEED_COLUMNS
    assert [r["position"] for r in schema] == list(range(len(FEED_COLUMNS)))


def test_log_scan(spark, tables):
    def place(r):
        return r["topic"], r["partition"], r["offset"], r["key"], r["value"]

    known = {t["topic"] for t in _read(tables, "log_topics")}
    records = [r for r in _read(tables, "log_records") if r["topic"] in known]
    assert Counter(map(place, log_reports.log_scan(spark, tables).collect())) == Counter(map(place, records))


def test_end_offset_of_one_partition(spark, tables):
    ends = {t["topic"]: 0 for t in _read(tables, "log_topics") if t["topic"].startswith("feed.records.") and t["partitions"] > 1}
    for r in _read(tables, "log_records"):
        if r["topic"] in ends and r["partition"] == 1:
            ends[r["topic"]] = max(ends[r["topic"]], r["offset"] + 1)
    found = log_reports.log_partition_end_offset(spark, tables).collect()
    assert sorted(map(tuple, found)) == sorted((topic, 1, end) for topic, end in ends.items())


def _topic_and_starts(tables, found_topic):
    """The newest complete start offsets of the topic."""
    starts = {}
    for document in _read(tables, "offset_files"):
        try:
            content = json.loads(document["content"] or "")
        except ValueError:
            continue
        if list(content) == [found_topic] and content[found_topic]:
            starts[int(posixpath.basename(document["path"]))] = {int(p): o for p, o in content[found_topic].items()}
    return max(starts.items())


def test_arrival_lags(spark, tables):
    files = {f["file_id"]: f for f in _read(tables, "source_files")}
    lags = defaultdict(list)
    for r in _read(tables, "feed_rows"):
        if r["file_id"] in files:
            file = files[r["file_id"]]
            own = lags[posixpath.dirname(file["path"])]
            if r["created_at"] is not None and file["arrived_at"] is not None:
                own.append((file["arrived_at"] - r["created_at"]).total_seconds())
    found = {r["source"]: r for r in source_reports.arrival_lag_quantiles(spark, tables).collect()}
    assert found.keys() == lags.keys()
    for source, own in lags.items():
        own.sort()
        assert found[source]["late_rows"] == sum(lag > 86_400 for lag in own)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            # The estimate is a lag whose rank is off by a hundredth of the rows at most.
            low, high = (own[min(max(int((share + off) * len(own)), 0), len(own) - 1)] for off in (-0.01, 0.01))
            assert low <= found[source][name] <= high


def test_round_trip_changes_only_what_the_format_cuts(spark, tables):
    feed = _read(tables, "feed_rows")
    found = {r["column_name"]: (r["changed"], r["null_after"]) for r in source_reports.roundtrip_fidelity(spark, tables).collect()}
    cut = sum(r["created_at"] is not None and r["created_at"].microsecond % 1000 != 0 for r in feed)
    assert found.pop("created_at") == (cut, 0)
    # A struct whose fields are all null is written as an empty object and read as such.
    assert set(found) == {name for name, _ in FEED_COLUMNS} - {"created_at"}
    assert set(found.values()) == {(0, 0)}
