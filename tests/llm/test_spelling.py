"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oncelog.llm import spelling


def _differ_in_one(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if v != w and abs(len(v) - len(w)) < 2 and _differ_in_one(v, w)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), counts.get(form)))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    counts = {"": 3, "a": 40, "ab": 400, "abc": 4000, "é": 4, "éa": 50}
    while len(counts) < 400:
        counts["".join(rng.choices("abcdé", k=rng.randint(3, 6)))] = rng.choice([1, 2, 9, 10, 20, 100, 900, 5000])
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n int")
    found = [tuple(r) for r in spelling.group_variants(words).collect()]
    assert len(found) == len(counts) and set(found) == _expected(counts)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


@pytest.mark.parametrize("texts", [[None, "", "Straße STRAßE Éclaires,éclaires\nconstant Constant 12 constant"] * 3, [None]])
def test_words_of_texts(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = spelling.misspell(F.col("doc_id"), spelling.words_of(F.col("text")), 2)
    found = {r["word"]: r["n"] for r in spelling.count_words(words, rows).collect()}
    expected: Counter = Counter()
    for doc_id, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 2 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            expected[word] += 1
    assert found == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
