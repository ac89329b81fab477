"""Benchmark decontamination with a positional inverted index of the training texts.

``build_index`` stores, for every segment of training documents, each word's
positions.  ``find_passages`` looks up benchmark passages in it: it takes the
position lists of a passage's words from the rarest on, moves each back by the
word's place in the passage and intersects them, so that what stays are the
starts of exact occurrences.  With a tolerance, lists meet within that many
words, which also finds passages with a few words put in or left out.

A passage is ``window`` consecutive words of a benchmark item; an item with
fewer words, but not none, is one passage.  Words are runs of digits, letters
and non-ASCII characters, with A-Z in lower case; null texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.llm.tables import store
from oncelog.sources.tables import read_table

WINDOW = 10
#: How far apart, in words, the lists of a near occurrence may meet.
TOLERANCE = 2

#: About how many words of documents a segment holds, and characters of benchmark items one pass looks up.
SEGMENT_WORDS = 500_000
PASS_CHARS = 10_000_000
#: Passages, and about how many of their possible starts, that a task compares at a time.
PASSAGES, CANDIDATES = 100_000, 1_000_000

# A-Z in lower case; every other ASCII character that isn't a digit or a-z becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

INDEX_COLUMNS = "doc_ids array<long>, doc_words array<int>, words binary, counts binary, steps binary"
#: How a segment's numbers are written.
NUMBER = np.dtype("<i4")
INDEX_OPTIONS = {
    "compression": "zstd",
    # Readers decode a whole row group at once, so each holds one segment.
    "parquet.block.row.count.limit": "1",
    # Writers keep the smallest and largest value of every row group until the file ends: here, all segments.
    "parquet.column.statistics.enabled": "false",
}
HIT_COLUMNS = (
    "segment long, doc int, items array<string>, near_items array<string>, runs array<struct<first: int, end: int>>"
)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def build_index(documents: DataFrame) -> DataFrame:
    """Store the word positions of all documents (``doc_id, text``).

    A row is a segment: its documents with their numbers of words, its
    distinct words with their numbers of occurrences, and the positions of all
    occurrences, word by word, each as the step from the one before.  A
    document lies in one segment.  Words are joined by spaces and numbers
    packed, so that Spark passes each list on as one value.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, words = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = split_words(text.as_py())
                ids.append(doc_id)
                lengths.append(len(own))
                words += own
                if len(words) >= SEGMENT_WORDS:
                    yield _segment(ids, lengths, words)
                    ids, lengths, words = [], [], []
        if ids:
            yield _segment(ids, lengths, words)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    index = rows.mapInArrow(segments, INDEX_COLUMNS).withColumn("segment", F.monotonically_increasing_id())
    return store(index, "positions", **INDEX_OPTIONS)


def _segment(ids: list, lengths: list[int], words: list[bytes]) -> pa.RecordBatch:
    coded = pa.array(words, pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy()
    positions = np.argsort(codes, kind="stable")
    columns = {
        "doc_ids": pa.array([ids], pa.list_(pa.int64())),
        "doc_words": pa.array([lengths], pa.list_(pa.int32())),
        "words": pa.array([b" ".join(coded.dictionary.to_pylist())], pa.binary()),
        "counts": pa.array([np.bincount(codes, minlength=len(coded.dictionary)).astype(NUMBER).tobytes()], pa.binary()),
        "steps": pa.array([np.diff(positions, prepend=0).astype(NUMBER).tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


class Passages(NamedTuple):
    """The distinct passages of some benchmark items.

    A row of ``places`` is a passage: the places of its words in ``words``, and
    -1 behind the end of a short one.  Passage ``k`` is in the items
    ``owners[first[k]:first[k + 1]]``, which are places in ``items``.
    """

    words: list[bytes]
    places: np.ndarray
    items: list[str | None]
    owners: np.ndarray
    first: np.ndarray


def item_passages(items: list[tuple[str | None, str | None]], window: int) -> Passages:
    """The passages of ``(item_id, text)`` pairs, each with the items that hold it."""
    place: dict[bytes, int] = {}
    rows, owners = [np.empty((0, window), np.int32)], [np.empty(0, np.int32)]
    for number, (_, text) in enumerate(items):
        own = np.array([place.setdefault(w, len(place)) for w in split_words(text)], np.int32)
        if own.size:
            own = np.pad(own, (0, max(0, window - own.size)), constant_values=-1)
            rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
            owners.append(np.full(len(rows[-1]), number, np.int32))
    whole = np.concatenate(rows).view(np.dtype((np.void, 4 * window))).ravel()
    distinct, passage = np.unique(whole, return_inverse=True)
    first = np.concatenate([[0], np.cumsum(np.bincount(passage, minlength=len(distinct)))])
    places = distinct.view(np.int32).reshape(-1, window)
    return Passages(list(place), places, [i for i, _ in items], np.concatenate(owners)[np.argsort(passage, kind="stable")], first)


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[k]`` consecutive numbers from ``first[k]`` on, for every k."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Segment:
    """One row of the index, ready to look passages up."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.words = pa.array(row["words"].as_py().split(), pa.binary())
        self.counts = np.frombuffer(row["counts"].as_py(), NUMBER)
        self.lists = np.cumsum(self.counts, dtype=np.int64) - self.counts
        steps = np.frombuffer(row["steps"].as_py(), NUMBER)
        self.positions = np.cumsum(steps, dtype=np.int64)
        self.doc_ends = np.cumsum(row["doc_words"].values.to_numpy(), dtype=np.int64)

    def occurrences(self, passages: Passages, tolerance: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Near occurrences of passages: their numbers, starts and lengths, and which are exact."""
        if not self.positions.size:
            return
        code = pc.fill_null(pc.index_in(pa.array(passages.words, pa.binary()), value_set=self.words), -1).to_numpy()
        # The last entries are found by the place -1, which has no word.
        code = np.append(code, -1)
        count = np.append(np.where(code[:-1] < 0, 0, self.counts[code[:-1]]), len(self.positions) + 1)
        # Position lists behind one another, so far apart that no search leaves its own.
        apart = len(self.positions) + 2 * (passages.places.shape[1] + tolerance) + 1
        listed = self.positions + np.repeat(np.arange(len(self.counts)), self.counts) * apart
        for at in range(0, len(passages.places), PASSAGES):
            places = passages.places[at : at + PASSAGES]
            present = np.flatnonzero((count[places] > 0).all(axis=1))
            places = places[present]
            offsets = np.argsort(count[places], axis=1, kind="stable")  # from the rarest word on
            codes = code[np.take_along_axis(places, offsets, axis=1)]
            lengths = (places >= 0).sum(axis=1)
            starts = np.cumsum(self.counts[codes[:, 0]]) // CANDIDATES
            for some in np.split(np.arange(len(places)), np.flatnonzero(np.diff(starts)) + 1):
                rarest = codes[some, 0]
                row = np.repeat(some, self.counts[rarest])
                start = self.positions[_ranges(self.lists[rarest], self.counts[rarest])] - offsets[row, 0]
                doc = np.searchsorted(self.doc_ends, start, "right")
                inside = (start >= 0) & (start + lengths[row] <= self.doc_ends[np.minimum(doc, len(self.doc_ends) - 1)])
                row, start = row[inside], start[inside]
                near = _intersect(listed, apart, codes, offsets, row, start, tolerance)
                row, start = row[near], start[near]
                exact = np.zeros(len(row), bool)
                exact[_intersect(listed, apart, codes, offsets, row, start, 0)] = True
                yield at + present[row], start, lengths[row], exact


def _intersect(
    listed: np.ndarray, apart: int, codes: np.ndarray, offsets: np.ndarray, row: np.ndarray, start: np.ndarray, tolerance: int
) -> np.ndarray:
    """Which starts have, for each further word of their passage, a position within the tolerance."""
    left = np.arange(len(row))
    for rank in range(1, codes.shape[1]):
        own = row[left]
        code = codes[own, rank]
        sought = code * apart + start[left] + offsets[own, rank]
        at = np.searchsorted(listed, sought - tolerance)
        met = listed[np.minimum(at, len(listed) - 1)]
        left = left[(code < 0) | ((at < len(listed)) & (met <= sought + tolerance))]
    return left


def _items_by_document(passages: Passages, docs: np.ndarray, numbers: np.ndarray) -> dict[int, list]:
    """The ids of the items whose passages (``numbers``) each document has."""
    docs, numbers = np.divmod(np.unique(docs * len(passages.first) + numbers), len(passages.first))
    counts = passages.first[numbers + 1] - passages.first[numbers]
    owners = passages.owners[_ranges(passages.first[numbers], counts)]
    docs, owners = np.divmod(np.unique(np.repeat(docs, counts) * len(passages.items) + owners), max(1, len(passages.items)))
    cuts = np.flatnonzero(np.diff(docs)) + 1
    parts = zip(docs[np.append(0, cuts)].tolist(), np.split(owners, cuts)) if docs.size else ()
    return {doc: [passages.items[item] for item in own.tolist()] for doc, own in parts}


def _segment_hits(segment: Segment, number: int, passages: Passages, tolerance: int) -> Iterator[dict]:
    """A row for each document of a segment that has a near or exact occurrence."""
    found = list(segment.occurrences(passages, tolerance))
    if not found:
        return
    passage, start, length, exact = (np.concatenate(part) for part in zip(*found))
    doc = np.searchsorted(segment.doc_ends, start, "right")
    near_items = _items_by_document(passages, doc, passage)
    items = _items_by_document(passages, doc[exact], passage[exact])
    size = len(segment.positions) + 1
    begun, ended = np.bincount(start[exact], minlength=size), np.bincount((start + length)[exact], minlength=size)
    hit = np.cumsum(begun - ended) > 0
    for doc, near in near_items.items():
        first = segment.doc_ends[doc - 1] if doc else 0
        edges = np.flatnonzero(np.diff(hit[first : segment.doc_ends[doc]].astype(np.int8), prepend=0, append=0))
        runs = [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        yield {"segment": number, "doc": doc, "items": items.get(doc, []), "near_items": near, "runs": runs}


def find_passages(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW, tolerance: int = TOLERANCE
) -> DataFrame:
    """What each indexed document shares with the benchmark (``item_id, text``).

    Returns ``doc_id, n_words``, the ids of ``items`` with an exact occurrence
    and of ``near_items`` with at least a near one (distinct, sorted as
    strings), and ``runs``: the document's words inside exact occurrences, as
    ``first`` and ``end`` (exclusive) word numbers.

    The benchmark goes to the tasks in passes of about ``PASS_CHARS``
    characters, so a task holds that much of it at most.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // PASS_CHARS)
    hits = [
        _look_up(index, item_passages([tuple(r) for r in some.collect()], window), tolerance)
        for k in range(passes)
        for some in [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)]
    ]
    found = hits[0]
    for more in hits[1:]:
        found = found.union(more)
    # One row for each pass at most.
    distinct = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    found = found.groupBy("segment", "doc").agg(distinct("items"), distinct("near_items"), distinct("runs"))
    documents = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "own"))
    none = lambda c: F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c)
    return documents.join(found, ["segment", "doc"], "left").select(
        F.col("own.doc_ids").alias("doc_id"),
        F.col("own.doc_words").cast("long").alias("n_words"),
        *map(none, ("items", "near_items", "runs")),
    )


def _look_up(index: DataFrame, passages: Passages, tolerance: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                hits = _segment_hits(Segment(row), row["segment"].as_py(), shared.value, tolerance)
                yield pa.RecordBatch.from_pylist(list(hits), HIT_SCHEMA)

    return index.select("segment", "doc_words", "words", "counts", "steps").mapInArrow(search, HIT_COLUMNS)


HIT_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "doc": pa.int32(),
        "items": pa.list_(pa.string()),
        "near_items": pa.list_(pa.string()),
        "runs": pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()})),
    }
)


def covered_words(runs: str) -> F.Column:
    """How many words sorted runs cover, words in several of them once."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        runs,
        zero,
        lambda done, run: F.struct(
            (done["words"] + F.greatest(F.lit(0), run["end"] - F.greatest(done["end"], run["first"]))).alias("words"),
            F.greatest(done["end"], run["end"]).alias("end"),
        ),
        lambda done: done["words"].cast("long"),
    )


def keep_uncontaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that hold no exact benchmark passage; those without a doc_id stay."""
    found = find_passages(build_index(documents), benchmark, window)
    contaminated = found.where(F.size("runs") > 0).select("doc_id").distinct()
    return documents.join(contaminated, "doc_id", "left_anti").select(*documents.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages and of which items."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = find_passages(build_index(documents), benchmark).withColumn("n_hit", covered_words("runs"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
