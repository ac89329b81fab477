"""Top-k search against scoring and sorting everything."""

import math
from collections import Counter

import numpy as np
import pytest

from oncelog.llm import top_k


def plain_top_k(rows: list[tuple], every: int, k: int) -> Counter:
    usable = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in usable]
    found: Counter = Counter()
    for q in {i for i, _ in whole if i % every == 0}:
        query = min(v for i, v in whole if i == q)
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != q)
        found.update((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1))
    return found


@pytest.mark.parametrize("block", [3, 2000])
@pytest.mark.parametrize("k", [1, 5, 1000])
def test_odd_rows(spark, monkeypatch, block, k):
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(60)]
    rows += [(i, [0.5] * 6) for i in range(60, 90)]  # ties
    rows += [(90, None), (91, [1.0, None]), (100, [math.nan] * 6), (101, [math.inf] * 6), (None, [9.0] * 6)]
    rows += [(110, []), (120, [40.0, -3.0]), rows[0], (5, [0.1] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    vectors = top_k.integer_vectors(table)
    found = top_k.top_k(vectors, vectors.where("vec_id % 10 = 0"), k).collect()
    assert Counter(map(tuple, found)) == plain_top_k(rows, 10, k)


def test_all_embeddings(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = top_k.nearest_embeddings(spark, folder).collect()
    assert Counter(map(tuple, found)) == plain_top_k(rows, 50, 5)


def test_empty_table(spark):
    none = top_k.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert top_k.top_k(none, none, 5).count() == 0


def test_every_row_of_an_id_is_searched_and_large_scores_are_exact(spark):
    rows = [(10, [1.0, 0.0]), (1, [-1.0, 0.0]), (1, [5.0, 0.0]), (20, [400_000.0, 0.00390625]), (3, [400_000.0, 0.00390625])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = top_k.integer_vectors(table)
    found = top_k.top_k(vectors, vectors.where("vec_id % 10 = 0"), 2).collect()
    assert Counter(map(tuple, found)) == plain_top_k(rows, 10, 2)
    assert (20, 1, 3, 102_400_000**2 + 1) in set(map(tuple, found))
