"""Toxic texts, told by how well zstandard compresses them with different dictionaries.

One dictionary is trained on ordinary texts, another on what toxic texts have
and ordinary ones hardly have.  A text is cut into windows of about
``WINDOW_BYTES`` bytes, and each is compressed twice: with the ordinary
dictionary, and with the toxic one in front of it.  A window that gets shorter
by the toxic dictionary holds something typical of toxic texts.  How many
windows save so many bytes, against how many do in ordinary texts of that
length, gives the score; a logistic regression on documents that no dictionary
was trained on sets its thresholds.

Case and the amount of white space don't matter.  A null text counts as an empty
one.  Where no dictionary can be trained, as without labels, every text has the
same score: the share of toxic documents among the labelled ones, 0 without any.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncelog.sources.tables import read_table

WINDOW_BYTES = 96
LEVEL = 11
#: Sizes of the trained dictionaries.
ORDINARY_BYTES = 32768
TOXIC_BYTES = 768

#: Labelled documents that a model is fitted on; longer ones than ``SAMPLE_CHARS`` are not chosen.
SAMPLE_TOXIC = 2000
SAMPLE_ORDINARY = 6000
SAMPLE_CHARS = 20_000
#: One sampled document in so many sets the thresholds instead of training the dictionaries.
CALIBRATION_PART = 4

#: A word is typical of toxic texts if it is in this share of them and so many times as often as in others.
TYPICAL_SHARE = 0.015
TYPICAL_RATIO = 20
LEAST_TEXTS = 3

#: Bytes saved from which on windows are counted, each count being one input of the regression.
SAVINGS = (1, 2, 3, 4)
#: Windows compressed in one call.
CHUNK_WINDOWS = 100_000


class Model(NamedTuple):
    """Both dictionaries, the share of ordinary windows that reach each saving, and the regression's weights."""

    ordinary: bytes
    toxic: bytes
    rates: tuple[float, ...]
    weights: tuple[float, ...]
    share: float


def _plain(text: str | None) -> bytes:
    """The text in lower case with single spaces, also around it."""
    return f" {' '.join((text or '').lower().split())} ".encode("utf-8", "replace")


def _windows(text: bytes) -> np.ndarray:
    """``start, length`` of each window.

    Windows end at the last space of every ``WINDOW_BYTES`` bytes, or at their
    end where they have none, and begin with the space that ended the one before.
    """
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    ends = np.arange(1, -(-len(text) // WINDOW_BYTES) + 1) * WINDOW_BYTES - 1
    ends[spaces // WINDOW_BYTES] = spaces
    ends[-1] = len(text) - 1
    starts = np.append(0, ends[:-1])
    return np.stack([starts, ends + 1 - starts], axis=1).astype(np.uint64)


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Trained dictionaries serve as plain content, which lets one stand before another.
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False)


def _lengths(content: bytes, text: bytes, windows: np.ndarray) -> np.ndarray:
    """The compressed length of each window."""
    found = []
    for at in range(0, len(windows), CHUNK_WINDOWS):
        part = zstandard.BufferWithSegments(text, windows[at : at + CHUNK_WINDOWS].tobytes())
        found += map(len, _compressor(content).multi_compress_to_buffer(part, threads=1))
    return np.array(found, np.int64)


def _counts(text: str | None, ordinary: bytes, toxic: bytes) -> list[int]:
    """How many windows a text has, and how many of them reach each saving."""
    plain = _plain(text)
    windows = _windows(plain)
    saved = _lengths(ordinary, plain, windows) - _lengths(toxic + ordinary, plain, windows)
    return [len(windows), *(int((saved >= least).sum()) for least in SAVINGS)]


def _inputs(counts: np.ndarray, rates: tuple[float, ...]) -> np.ndarray:
    """What the regression sees: 1, and how far each count exceeds that of an ordinary text."""
    usual = counts[:, :1] * np.array(rates)
    above = (counts[:, 1:] - usual) / np.sqrt(1 + usual)
    return np.column_stack([np.ones(len(counts)), np.clip(above, -3, 3)])


def _regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, slightly drawn towards 0."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (chance - labels) + 0.1 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _train(size: int, samples: list[bytes], segment: int) -> bytes:
    """A dictionary of the samples' most common parts; empty if they are too few for one."""
    try:
        return zstandard.train_dictionary(size, samples, d=6, k=segment).as_bytes()
    except zstandard.ZstdError:
        return b""


def _typical(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Toxic texts without the words that ordinary texts have about as often."""
    in_toxic = Counter(word for text in toxic for word in set(text.split()))
    in_ordinary = Counter(word for text in ordinary for word in set(text.split()))
    least = max(LEAST_TEXTS, TYPICAL_SHARE * len(toxic))
    often = TYPICAL_RATIO * len(toxic) / max(len(ordinary), 1)
    typical = {word for word, n in in_toxic.items() if n >= least and n >= often * in_ordinary[word]}
    kept = (b" ".join(word for word in text.split() if word in typical) for text in toxic)
    return [b" " + text + b" " for text in kept if text]


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on ``documents`` (``doc_id, text``) by ``labels`` (``doc_id, toxic``).

    Uses at most ``SAMPLE_TOXIC`` and ``SAMPLE_ORDINARY`` documents, chosen by a
    hash of their doc_id.  Equal texts count once.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lengths = documents.select("doc_id", F.length("text").alias("chars")).where(F.col("chars") <= SAMPLE_CHARS)
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = known.join(lengths.select("doc_id"), "doc_id", "left_semi").withColumn("rank", F.row_number().over(order))
    # A plain limit on the rank lets every task drop the rest before the shuffle.
    ranked = ranked.where(F.col("rank") <= max(SAMPLE_TOXIC, SAMPLE_ORDINARY))
    most = F.when(F.col("toxic") == 1, SAMPLE_TOXIC).otherwise(SAMPLE_ORDINARY)
    # As many short rows as the sample has documents.
    chosen = F.broadcast(ranked.where(F.col("rank") <= most).select("doc_id", "toxic"))
    rows = documents.where(F.length("text") <= SAMPLE_CHARS).join(chosen, "doc_id").select("doc_id", "toxic", "text").collect()
    sample = {r["text"]: r["toxic"] for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))}
    return _fit(list(sample), np.array(list(sample.values()), np.int64))


def _fit(texts: list[str], toxic: np.ndarray) -> Model:
    share = float(toxic.mean()) if len(toxic) else 0.0
    held = np.arange(len(texts)) % CALIBRATION_PART == 0
    plain = [_plain(text) for text in texts]
    trained = {label: [plain[k] for k in np.flatnonzero(~held & (toxic == label))] for label in (0, 1)}
    parts = [text[at : at + 512] for text in trained[0] for at in range(0, len(text), 512)]
    ordinary = _train(ORDINARY_BYTES, parts, 64)
    special = _train(TOXIC_BYTES, _typical(trained[1], trained[0]), 12)
    if not special or len(set(toxic[held].tolist())) < 2:
        return Model(ordinary, b"", (), (), share)
    counts = np.array([_counts(texts[k], ordinary, special) for k in np.flatnonzero(held)])
    usual = counts[toxic[held] == 0].sum(axis=0)
    rates = tuple((usual[1:] / usual[0]).tolist())
    weights = _regression(_inputs(counts, rates), toxic[held])
    return Model(ordinary, special, rates, tuple(weights.tolist()), share)


def toxicity(text: Column, model: Model) -> Column:
    """How likely each text is toxic, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not model.toxic or not len(texts):
            return pa.array(np.full(len(texts), model.share))
        counts = np.array([_counts(t.as_py(), model.ordinary, model.toxic) for t in texts])
        # Summed input by input, so that equal texts have equal scores wherever they stand.
        total = sum(w * column for w, column in zip(model.weights, _inputs(counts, model.rates).T))
        return pa.array(1 / (1 + np.exp(-total)))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model that a fifth of the labelled ones is held out from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
