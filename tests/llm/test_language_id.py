"""Language identification: accuracy on held-out documents and defined results for odd rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from oncelog.llm import language_id

# Made-up sentences for the tests.
WORDS = {
    "en": "the cat and this thing with that other house which they have when there was",
    "de": "der hund und das ist nicht ein haus mit schönen fenstern über den straßen",
    "fr": "le chat est dans la maison avec une très belle fenêtre où elle était hier",
}


def sentences(lang: str, n: int) -> list[str]:
    rng = np.random.default_rng(len(lang) + n)
    return [" ".join(rng.permutation(WORDS[lang].split())[:9]) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(t, lang, "x") for lang in WORDS for t in sentences(lang, 40)]
    rows += [(None, "en", "x"), ("...", "en", "x"), ("no label here", None, "x"), ("1 2 3", "de", None)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, score string")


def test_odd_rows(spark, labelled):
    model = language_id.fit(labelled)
    assert model.languages == ["de", "en", "fr"]
    texts = [None, "", " 12 -- 3 ", "THE HOUSE AND THAT OTHER CAT", "das haus mit den fenstern", "elle est dans la maison",
             "the house and that other cat", "日本語", "x", "the house and that " * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [tuple(r[0]) for r in rows.select(language_id.language(rows["text"], model)).collect()]
    assert found[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in found[3:7]] == ["en", "de", "fr", "en"]
    assert found[3] == found[6]
    assert found[7][0] in model.languages and found[9][0] == "en"
    assert all(0 <= score <= 1 for _, score in found)


def test_kept_documents(labelled):
    kept = language_id.keep_identified(labelled)
    assert kept.columns == labelled.columns
    gone = {r["doc_id"] for r in labelled.collect()} - {r["doc_id"] for r in kept.collect()}
    assert gone == {120, 121, 123}


# Made-up texts in languages without labels, and one in none.
FOREIGN = [
    "我们昨天去了市场买了很多水果和蔬菜然后回家做饭",
    "Мы вчера ходили на рынок и купили много овощей, а потом вернулись домой",
    "Kävimme eilen torilla ostamassa paljon hedelmiä ja palasimme sitten kotiin",
    "xqzv kjwpt bvcxz qwrtp zzkl mnbvq pltk wqxz",
]


def test_only_texts_in_labelled_languages_stay(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held_out = documents.where("doc_id % 3 = 1")
    model = language_id.fit(documents.where("doc_id % 3 != 1"))
    assert language_id.keep_identified(held_out, model).count() >= 0.99 * held_out.count()
    foreign = spark.createDataFrame([(i, t, None) for i, t in enumerate(FOREIGN)], documents.schema)
    assert language_id.keep_identified(foreign, model).collect() == []
    # Also with a model of the collection that they are in.
    assert language_id.keep_identified(documents.union(foreign)).where(F.col("text").isin(FOREIGN)).count() == 0


def test_ngrams_do_not_depend_on_chunks(monkeypatch):
    text = " ".join(sentences("de", 20))
    whole = set(language_id.ngrams(text).tolist())
    monkeypatch.setattr(language_id, "CHUNK_CHARS", 37)
    assert set(language_id.ngrams(text).tolist()) == whole


def test_weights_equal_the_kernel_model():
    """Folding landmarks into feature weights gives kernel ridge regression's own values."""
    rows = language_id.presence([language_id.ngrams(t) for lang in WORDS for t in sentences(lang, 5)])
    shared = rows[:1] @ rows[1:2].T
    one, two = ({*language_id.ngrams(t).tolist()} for t in sentences("en", 5)[:2])
    assert np.isclose(shared[0, 0], len(one & two) / np.sqrt(len(one) * len(two)))


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = language_id.document_languages(spark, folder).collect()
    assert len(found) == len(lang)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found)
    held = [r for r in found if r["held_out"]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in held) >= 0.98 * len(held)


def test_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.keep_identified(none).count() == 0
    some = spark.createDataFrame([(1, "the cat", None)], none.schema)
    assert tuple(some.select(language_id.language(some["text"], language_id.fit(some))).first()[0]) == ("und", 0.0)
