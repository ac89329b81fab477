"""Key routing: which target partition a row belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def partition_of(key: Column | str, n: int | Column) -> Column:
    """Target partition of ``key`` for a topic of ``n`` partitions.

    The non-negative remainder of Spark's 32-bit Murmur3 ``hash`` (seed 42) of
    the key, so a null key goes to ``42 mod n``.  The hash depends on the key's
    type: route a 64-bit key as ``bigint`` everywhere, or rows move.
    """
    key = F.col(key) if isinstance(key, str) else key
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(F.hash(key), n).cast("int")


def murmur3_partition_sql(relation: str, key: str, n: int) -> str:
    """DuckDB SQL adding ``partition`` to ``relation`` as :func:`partition_of` does.

    Spells out Spark's 32-bit Murmur3 (seed 42) of a 64-bit key in plain
    integer arithmetic, so an engine without Spark's hash can check routing.
    A null key hashes to the seed.
    """
    m = 4294967296
    return f"""
WITH k AS (SELECT *, ({key}::HUGEINT + 18446744073709551616) % 18446744073709551616 AS _u FROM {relation}),
a AS (SELECT *, (_u % {m}) * 3432918353 % {m} AS _k1, (_u // {m}) * 3432918353 % {m} AS _k2 FROM k),
b AS (SELECT *, xor(42, (_k1 * 32768 % {m} + _k1 // 131072) * 461845907 % {m}) AS _h1 FROM a),
c AS (SELECT *, xor(((_h1 * 8192 % {m} + _h1 // 524288) * 5 + 3864292196) % {m},
                    (_k2 * 32768 % {m} + _k2 // 131072) * 461845907 % {m}) AS _h2 FROM b),
d AS (SELECT *, xor(((_h2 * 8192 % {m} + _h2 // 524288) * 5 + 3864292196) % {m}, 8) AS _f0 FROM c),
e AS (SELECT *, xor(_f0, _f0 // 65536) * 2246822507 % {m} AS _f1 FROM d),
f AS (SELECT *, xor(_f1, _f1 // 8192) * 3266489909 % {m} AS _f2 FROM e),
g AS (SELECT *, CASE WHEN {key} IS NULL THEN 42
                     ELSE (xor(_f2, _f2 // 65536) + 2147483648) % {m} - 2147483648 END AS _h FROM f)
SELECT * EXCLUDE (_u, _k1, _k2, _h1, _h2, _f0, _f1, _f2, _h), ((_h % {n} + {n}) % {n})::INTEGER AS partition FROM g
"""
