"""Toxicity by compression: held-out accuracy on invented words, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from oncelog.llm import toxicity

SYLLABLES = ["an", "re", "the", "ion", "es", "ha", "or", "ing", "wh", "st", "ly", "ou"]
#: Made-up words that stand for insults.
BAD = ["zugrak", "vorkum", "blixnar", "quodwap"]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str, int]]:
    rng = random.Random(3)
    rows = []
    for k in range(900):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        toxic = int(k % 3 == 0)
        for _ in range(toxic * (1 + len(words) // 30)):
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        rows.append((k, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark, texts):
    rows = spark.createDataFrame(texts[:600], "doc_id long, text string, toxic int")
    return toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))


def _scores(spark, model, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in rows.select(toxicity.toxicity(F.col("text"), model)).collect()]


def test_texts_that_the_model_was_not_fitted_on(spark, model, texts):
    held_out = texts[600:]
    scores = _scores(spark, model, [text for _, text, _ in held_out])
    assert all(0 <= s <= 1 for s in scores)
    right = [(s >= 0.5) == bool(toxic) for s, (_, _, toxic) in zip(scores, held_out)]
    assert sum(right) / len(right) > 0.95


def test_odd_texts(spark, model):
    plain = "the ions an hare " * 3
    texts = [None, "", "   \n", plain, plain.upper(), "x" * 5000, "zugrak vorkum " * 20_000, "퟿" * 300, plain]
    scores = _scores(spark, model, texts)
    assert scores[0] == scores[1] == scores[2] < 0.5
    assert scores[3] == scores[4] == scores[8] < 0.5 < scores[6]


def test_without_labels_of_both_kinds(spark):
    texts = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    assert _scores(spark, toxicity.fit(texts, labels), ["some text", None]) == [1, 1]
    assert _scores(spark, toxicity.fit(texts, labels.limit(0)), ["some text", None]) == [0, 0]


def test_windows_cover_a_text_and_share_only_the_byte_between_them():
    for text in (b"  ", b" " + b"a" * 1000 + b" ", b" one two " * 50, b" " + b"ab " * 77):
        windows = toxicity._windows(text).astype(int)
        assert text[:1] + b"".join(text[s + 1 : s + n] for s, n in windows) == text
        assert all(0 < n <= 2 * toxicity.WINDOW_BYTES for _, n in windows)
