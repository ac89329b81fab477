"""Routing: Spark's Murmur3 of the key, checked against the hash spelled out in SQL."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from oncelog.functions.routing import murmur3_partition_sql, partition_of


def test_edge_keys_match_sql(spark):
    keys = [0, 1, -1, 42, 2**31, -(2**31) - 1, 2**63 - 1, -(2**63), None]
    for n in (1, 2, 7, 8, 64):
        got = {
            r["k"]: r["p"]
            for r in spark.createDataFrame([(k,) for k in keys], "k bigint")
            .select("k", partition_of("k", n).alias("p"))
            .collect()
        }
        con = duckdb.connect()
        literal = ", ".join("NULL" if k is None else str(k) for k in keys)
        con.sql(f"CREATE VIEW keys AS SELECT unnest([{literal}]::BIGINT[]) AS k")
        want = dict(con.sql(f"SELECT k, partition FROM ({murmur3_partition_sql('keys', 'k', n)})").fetchall())
        assert got == want


def test_null_key_goes_to_seed_remainder(spark):
    df = spark.createDataFrame([(None,)], "k bigint")
    assert df.select(partition_of("k", 8)).first()[0] == 42 % 8


def test_key_type_changes_routing(spark):
    df = spark.createDataFrame([(1,)], "k bigint")
    as_long = df.select(partition_of("k", 64)).first()[0]
    as_int = df.select(partition_of(F.col("k").cast("int"), 64)).first()[0]
    assert as_long != as_int
