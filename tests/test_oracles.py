"""Queries compared with DuckDB statements of what they return, over whole tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from oncelog.plans import log_reports, source_reports

TABLES = ["feed_rows", "source_files", "log_topics", "log_records", "offset_files", "ingest_configs"]

CASES = [
    (log_reports.log_end_offsets, log_reports.LOG_END_OFFSETS_SQL),
    (log_reports.log_offset_integrity, log_reports.LOG_OFFSET_INTEGRITY_SQL),
    (log_reports.compact_topic_snapshot, log_reports.COMPACT_TOPIC_SNAPSHOT_SQL),
    (source_reports.duplicate_keys, source_reports.DUPLICATE_KEYS_SQL),
    (source_reports.source_rate_limit, source_reports.SOURCE_RATE_LIMIT_SQL),
    (source_reports.heavy_accounts, source_reports.HEAVY_ACCOUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(d):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, sf, query, sql):
    d = f"{data_dir}/{sf}"
    df = query(spark, d)
    got = _rows(tuple(r) for r in df.collect())
    con = _duck(d)
    want = _rows(con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in df.columns)} FROM ({sql})").fetchall())
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_drop_exact_repeats_count(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    got = source_reports.drop_exact_repeats(spark, d).count()
    want = _duck(d).sql(f"SELECT count(*) FROM ({source_reports.DROP_EXACT_REPEATS_SQL})").fetchall()[0][0]
    assert got == want
