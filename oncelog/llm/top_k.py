"""Exact top-k search by inner product over all vectors.

Every query is scored against every vector.  Instead of sorting the scores, a
histogram of them is refined for each query until it shows the exact k-th
highest score; only scores from there on leave the tasks.  Queries come to the
tasks in blocks of a fixed size.

Vectors are used as integers, ``floor(256 * x)`` of each component, so scores
are exact.  Vectors that are null, or hold a null or non-finite component, take
no part, nor do rows without a vec_id.  Rows that share a vec_id are candidates
each for themselves, and none for a query of that vec_id; as a query they count
once, with the smallest of their vectors.  Shorter vectors count as ending in
zeros.  Scores are exact up to 2^61.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncelog.llm.tables import store
from oncelog.sources.tables import read_table

SCALE = 256
#: Queries per block, bins per histogram, and vectors that are scored at once.
BLOCK_QUERIES = 2000
BINS = 512
CHUNK_VECTORS = 1000
#: No score is larger in size.
MOST = 1 << 61


def integer_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, vector``: the usable vectors as whole numbers."""
    numbers = F.transform(F.col(column), lambda x: x.cast("double") * SCALE)
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & finite)
    whole = F.transform(numbers, lambda x: F.floor(x).cast("double"))
    return usable.select("vec_id", whole.alias("vector"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, cut or filled with zeros to ``width``."""
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width))
    inside = np.arange(width) < lengths[:, None]
    flat = lists.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    rows[inside] = flat[(starts[:, None] + np.arange(width))[inside]]
    return rows


class Queries:
    """A block of queries and, for each, the range that holds its k-th highest score."""

    def __init__(self, ids: list[int], vectors: list[list[float]], longest: float, k: int):
        self.ids = np.array(ids, np.int64)
        self.matrix = _matrix(pa.array(vectors, pa.list_(pa.float64())), max(map(len, vectors)))
        limit = np.minimum(np.linalg.norm(self.matrix, axis=1) * longest * (1 + 1e-9) + 1, MOST)
        self.low, self.high = -limit.astype(np.int64), limit.astype(np.int64)
        # Doubles are exact up to 2^53, and much faster.
        self.kind = np.float64 if limit.max(initial=0) < 1 << 52 else np.int64
        self.missing = np.full(len(ids), k)  # how many of the k highest scores are not above `high`

    @property
    def width(self) -> np.ndarray:
        return -(-(self.high - self.low + 1) // BINS)

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """vec_ids and the queries' scores with them, chunk by chunk; a query's own vector scores lowest."""
        for at in range(0, batch.num_rows, CHUNK_VECTORS):
            part = batch.slice(at, CHUNK_VECTORS)
            ids = part.column(0).to_numpy()
            vectors = _matrix(part.column(1), self.matrix.shape[1])
            scores = (self.matrix.astype(self.kind) @ vectors.T.astype(self.kind)).astype(np.int64)
            scores[self.ids[:, None] == ids] = np.iinfo(np.int64).min
            yield ids, scores


def _histogram(queries: Queries) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.ids) * BINS, np.int64)
        first = np.arange(len(queries.ids))[:, None] * BINS
        for batch in batches:
            for _, scores in queries.scores(batch):
                inside = (scores >= queries.low[:, None]) & (scores <= queries.high[:, None])
                bins = np.where(inside, (scores - queries.low[:, None]) // queries.width[:, None], 0)
                total += np.bincount((first + bins)[inside], minlength=len(total))
        used = np.flatnonzero(total)
        columns = {"query": used // BINS, "bin": used % BINS, "n": total[used]}
        yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    return count


def _refine(vectors: DataFrame, queries: Queries) -> None:
    """Narrow each query's range to the bin of the histogram with its k-th highest score."""
    counts = vectors.mapInArrow(_histogram(queries), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
    missing = F.array(*map(F.lit, queries.missing.tolist()))[F.col("query").cast("int")]
    reached = counts.withColumn("so_far", so_far).where(F.col("so_far") >= missing)
    width, low = queries.width, queries.low.copy()
    found = reached.groupBy("query").agg(F.max(F.struct("bin", "n", "so_far")).alias("b")).select("query", "b.*").collect()
    queries.high = np.where(np.isin(np.arange(len(low)), [r["query"] for r in found]), queries.high, low)
    for query, at, n, so_far in found:
        queries.low[query] = low[query] + at * width[query]
        queries.high[query] = min(queries.high[query], queries.low[query] + width[query] - 1)
        queries.missing[query] -= so_far - n


def _from_threshold(queries: Queries, k: int) -> Callable:
    """The scores from each query's k-th highest on; among equal ones the smallest vec_ids."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, scores in queries.scores(batch):
                query, vector = np.nonzero(scores >= queries.low[:, None])
                order = np.lexsort((ids[vector], -scores[query, vector], query))
                query, vector = query[order], vector[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                query, vector = query[best], vector[best]
                columns = {"query_id": queries.ids[query], "vec_id": ids[vector], "score": scores[query, vector]}
                yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    return select


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, vector`` as ``integer_vectors`` makes them.  A
    query's own vec_id is no candidate; equal scores rank by vec_id.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 0.0
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    best = None
    for b in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).collect()
        block = Queries([r["vec_id"] for r in rows] or [0], [r["vector"] for r in rows] or [[0.0]], longest**0.5, k)
        while rows and (block.high > block.low).any():
            _refine(vectors, block)
        scored = vectors if rows else vectors.limit(0)
        scored = scored.mapInArrow(_from_threshold(block, k), "query_id long, vec_id long, score long")
        best = scored if best is None else best.union(scored)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = store(integer_vectors(read_table(spark, tables_dir, "embeddings")), "vectors")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
