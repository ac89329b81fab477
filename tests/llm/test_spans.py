"""Places of matches against Python's."""

import re

import pytest
from pyspark.sql import functions as F

from oncelog.llm import spans


@pytest.mark.parametrize("chunk", [2, 500])
def test_places(spark, monkeypatch, chunk):
    monkeypatch.setattr(spans, "CHUNK", chunk)
    texts = ["", "none", "1", "12 3é4 \U0001f600 567", " 8 ", "9\n10\n11 12 13 14"]
    table = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = [r[0] for r in table.select(spans.matches(F.col("text"), F.lit("[0-9]+"), 2)).collect()]
    assert found.pop() is None
    for text, own in zip(texts, found):
        expected, last = [], 0
        for m in re.finditer("[0-9]+", text):
            expected.append((m.start(), m.end(), m[0], text[last : m.start()][-2:]))
            last = m.end()
        assert [tuple(s) for s in own] == expected


def test_very_many_matches(spark):
    table = spark.createDataFrame([("12 " * 300_000,)], "text string")
    last = table.select(F.element_at(spans.matches(F.col("text"), F.lit("[0-9]+")), -1).alias("s")).select("s.*").first()
    assert (last["start"], last["end"]) == (899_997, 899_999)
