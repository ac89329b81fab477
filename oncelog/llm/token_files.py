"""Token id files: ids packed into 64-bit words, in document order.

Ids are packed by Simple-8b: the top four bits of a word are a selector that
tells how many ids, of how many bits each, fill the other 60.  A word packs as
many of the next ids as fit.  An id of more than 60 bits is escaped: selector
15 in a word of its own, followed by the id as a whole word.

Ids are packed in blocks of ``BLOCK_IDS``, which start on a word; the offsets
of the blocks let a reader start anywhere and let it decode all blocks at once.

A file is a Parquet table with one row for each run of documents:

=============  ===========================================================
``part, run``  the file's place among all files and the run's in its file
``before``     number of ids in the file before the run
``doc_ids``    the run's documents, ascending
``lengths``    how many ids each of them has
``blocks``     the word at which each block starts
``words``      the packed ids, little-endian 64-bit words
=============  ===========================================================

Files and runs follow each other in ascending doc_id order, rows without a
doc_id first; rows that share a doc_id follow each other in the order of their
texts.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oncelog.llm.tables import store
from oncelog.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

BLOCK_IDS = 1024
#: Ids after which a run of documents ends.
RUN_IDS = 1_000_000
#: Words whose ids a task remembers.
CACHE_WORDS = 1_200_000

#: Ids per word and bits per id for each selector; selector 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = 60 // COUNTS
ESCAPE = 15

FILE_COLUMNS = (
    "part int, run int, before long, doc_ids array<long>, lengths array<int>, blocks array<int>, words binary"
)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold ``ids`` (unsigned 64-bit), and the word at which each block starts."""
    ids = np.asarray(ids, np.uint64)
    starts = np.arange(0, len(ids), BLOCK_IDS)
    ends = np.minimum(starts + BLOCK_IDS, len(ids))
    selector = _selectors(ids)
    taken = np.append(COUNTS, [0, 1])[selector]
    # Walk all blocks at the same time, a word in each per step.
    at, heads = starts.copy(), np.zeros(len(ids), bool)
    while (going := at < ends).any():
        heads[at[going]] = True
        at[going] += taken[at[going]]
    first = np.flatnonzero(heads)
    chosen = selector[first]
    escaped = chosen == ESCAPE
    place = np.cumsum(1 + escaped) - 1 - escaped
    words = np.zeros(len(first) + int(escaped.sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[escaped] + 1] = ids[first[escaped]]
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(chosen == s)
        for k in range(count if len(mine) else 0):
            words[place[mine]] |= ids[first[mine] + k] << np.uint64(k * width)
    return words, place[np.searchsorted(first, starts)]


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each id, the selector that packs most of the ids from it to its block's end."""
    # How far down WIDTHS an id must go to fit; past a block's end nothing fits.
    blocks = -(-len(ids) // BLOCK_IDS)
    most = int(COUNTS[0])
    needed = np.full((blocks, BLOCK_IDS + most), len(COUNTS), np.uint8)
    padded = np.full(blocks * BLOCK_IDS, len(COUNTS), np.uint8)
    padded[: len(ids)] = np.searchsorted(1 << WIDTHS.astype(np.uint64), ids, side="right")
    needed[:, :BLOCK_IDS] = padded.reshape(blocks, BLOCK_IDS)
    best = np.full((blocks, BLOCK_IDS), ESCAPE, np.uint8)
    worst, reach = needed, 1  # the most needed among the next `reach` ids
    for s in reversed(range(len(COUNTS))):
        while reach < COUNTS[s]:
            step = min(reach, int(COUNTS[s]) - reach)
            worst = np.maximum(worst[:, :-step], worst[:, step:])
            reach += step
        best[worst[:, :BLOCK_IDS] <= s] = s
    return best.reshape(-1)[: len(ids)]


def unpack(words: np.ndarray, blocks: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids that ``pack`` put into ``words``; all words are decoded at once."""
    words = np.asarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A word after an escape is an id, whatever its own top bits are.
    escaped = _escapes(selector)
    heads = np.ones(len(words), bool)
    heads[escaped + 1] = False
    taken = np.where(heads, np.append(COUNTS, [0, 1])[selector], 0)
    place = np.cumsum(taken) - taken
    ids = np.zeros(total, np.uint64)
    ids[place[escaped]] = words[escaped + 1]
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(heads & (selector == s))
        for k in range(count if len(mine) else 0):
            ids[place[mine] + k] = words[mine] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    return ids


def _escapes(selector: np.ndarray) -> np.ndarray:
    """The words that are escapes, not ids behind one that look like it."""
    found, after = [], -1
    for at in np.flatnonzero(selector == ESCAPE).tolist():
        if at != after:
            found.append(at)
            after = at + 1
    return np.array(found, np.int64)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file; special tokens in a text are ordinary text to it."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


# Letters that normalising leaves alone once they are in lower case.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f"[{_PLAIN_LETTERS}]+")


class WordIds(dict):
    """The ids of words, worked out when first asked for; keys and values are bytes.

    The tokenizer drops white space and lower-cases, and it splits where a
    letter or digit and punctuation meet.  So a text's ids are those of its
    words one after another, and a word's are those of its stem and of the
    points and commas behind it.  Words of plain letters go to the tokenizer's
    model at once, others through all of its steps.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        to_bytes = tokenizer.pre_tokenizer[1].pre_tokenize_str
        self.byte_letters = str.maketrans({letter: to_bytes(letter)[0][0] for letter in _PLAIN_LETTERS})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha() and word.islower():
            ids = self[word] = _as_bytes([token.id for token in self.model.tokenize(text)])
            return ids
        stem = text.rstrip(".,")
        # Some letters end in a mark once normalised, and marks stay with the punctuation behind them.
        if stem != text and self.tokenizer.normalizer.normalize_str(stem)[-1:].isalnum():
            ids = self[stem.encode()] + self[text[len(stem) :].encode()]
        elif _PLAIN_WORD.fullmatch(text):
            ids = _as_bytes([token.id for token in self.model.tokenize(text.translate(self.byte_letters))])
        elif _PLAIN_WORD.fullmatch(lower := text.lower()):
            ids = self[lower.encode()]
        else:
            ids = _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers; a null text has none."""
        if len(self) > CACHE_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(load_tokenizer(path))


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents (``doc_id, text``), each followed by ``end_id``, into new token files."""

    end = _as_bytes([end_id])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        run = before = size = 0
        doc_ids, ids = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(words.encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= RUN_IDS:
                    yield _run(run, before, doc_ids, ids)
                    run, before, size = run + 1, before + size, 0
                    doc_ids, ids = [], []
        if ids:
            yield _run(run, before, doc_ids, ids)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = rows.repartitionByRange(int(parts), "doc_id").sortWithinPartitions("doc_id", "text")
    return store(ordered.mapInArrow(runs, FILE_COLUMNS), "tokens", compression="zstd")


def _run(run: int, before: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    words, blocks = pack(np.frombuffer(b"".join(ids), "<u4"))
    columns = {
        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
        "run": pa.array([run], pa.int32()),
        "before": pa.array([before], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "lengths": pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int32())),
        "blocks": pa.array([blocks], pa.list_(pa.int32())),
        "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents in token files: ``doc_id, start, ids``.

    ``start`` is the number of ids before the document, over all files.
    ``ids`` are little-endian unsigned 32-bit integers, as ``np.frombuffer(ids, "<u4")`` reads them.
    """
    totals = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n"))
    # One short row for each file.
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.join(F.broadcast(totals.select("part", earlier.alias("earlier"))), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.array(row["blocks"]), int(ends[-1]))
                offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                starts = row["earlier"] + row["before"] + ends - lengths
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), packed]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return placed.drop("part", "run").mapInArrow(documents, "doc_id long, start long, ids binary")


def documents_in_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in newly written token files, with a checksum of the ids read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer)
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
