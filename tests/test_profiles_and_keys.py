"""Profiles and key checks against brute-force counts over whole tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from oncelog.plans import source_reports


def _feed(spark, d):
    return spark.read.parquet(f"{d}/feed_rows.parquet")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_partition_load_by_account(spark, tables):
    got = source_reports.partition_load_by_account(spark, tables).toPandas().set_index("partition")
    feed = _feed(spark, tables).select("account_id").toPandas()
    counts = feed.groupby("account_id").size()
    assert got["rows"].sum() == len(feed)
    top = counts.idxmax()
    holder = got[got["top_account"] == top]
    assert len(holder) == 1 and holder["share"].iloc[0] >= counts.max() / len(feed)


def test_key_precondition_report(spark, tables):
    (row,) = source_reports.key_precondition_report(spark, tables).collect()
    feed = _feed(spark, tables).drop("file_id").toPandas()
    feed["_row"] = [repr(tuple(r)) for r in feed.itertuples(index=False)]
    keyed = feed[feed["record_id"].notna()]
    per_key = keyed.groupby("record_id").agg(n=("_row", "size"), v=("_row", "nunique"))
    assert row["rows"] == len(feed)
    assert row["null_keys"] == feed["record_id"].isna().sum()
    assert row["distinct_keys"] == len(per_key)
    assert row["repeated_keys"] == (per_key["n"] > 1).sum()
    assert row["conflicting_keys"] == (per_key["v"] > 1).sum()
    assert row["exact_repeats"] == len(feed) - feed["_row"].nunique()


def test_dedup_by_key(spark, tables):
    out = source_reports.dedup_by_key(spark, tables).toPandas()
    feed = _feed(spark, tables).toPandas()
    keyed = out[out["record_id"].notna()]
    assert keyed["record_id"].is_unique
    assert set(keyed["record_id"]) == set(feed["record_id"].dropna())
    assert out["record_id"].isna().sum() == feed["record_id"].isna().sum()
    again = source_reports.dedup_by_key(spark, tables).toPandas()
    assert sorted(map(repr, out.itertuples(index=False))) == sorted(map(repr, again.itertuples(index=False)))


def test_repartition_moves(spark, tables):
    got = source_reports.repartition_moves(spark, tables).toPandas()
    assert (got["old_partition"] != got["new_partition"]).all()
    assert got["record_id"].is_unique
    assert pd.Series(got["old_partition"]).between(0, 5).all() and pd.Series(got["new_partition"]).between(0, 7).all()
