"""Language identification with a string kernel.

The kernel compares two texts by the character n-grams they have in common:
n-grams of one to four characters, each counted as present or not, divided by
the geometric mean of both texts' numbers of n-grams.  A Nyström approximation
expresses a text by its kernel values with a few landmark texts of each
language, and ridge regression of one language against the rest is fitted on
those.  As the kernel is an inner product, landmarks and regression fold into
one matrix of n-grams by languages, and a batch of texts is scored by one
matrix product.

Case and everything that isn't a letter are ignored: other characters count as
spaces.  A text that is null or has no letter gets the language ``und`` and
the score 0.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from oncelog.sources.tables import read_table

UNKNOWN = "und"
LONGEST_NGRAM = 4
#: N-grams are hashed to this many features.
FEATURES = 1 << 15

#: Texts of each language that the model is fitted on, and how many of those are landmarks.
SAMPLE_TEXTS = 200
LANDMARK_TEXTS = 50
RIDGE = 1e-2

#: Score below which a text counts as being in none of the languages.  N-grams that the model doesn't
#: know weigh nothing, so a text of such n-grams scores about 0.5; of labelled documents that the model
#: wasn't fitted on, 99 in 100 score more than this.
LEAST_SCORE = 0.55
#: Bytes that a text needs for its score to count against it; two or three short words say too little.
LEAST_BYTES = 16

#: Texts scored by one matrix product, and characters of a text hashed at once.
BATCH_TEXTS = 128
CHUNK_CHARS = 1 << 20


class Model(NamedTuple):
    """Languages and the weight of every n-gram feature for each of them.

    Weights are whole numbers times ``unit``, so that sums of them are exact and
    a text's score doesn't depend on the texts that it is scored with.
    """

    languages: list[str]
    weights: np.ndarray
    unit: float


def whole_weights(languages: list[str], weights: np.ndarray) -> Model:
    """A model with the weights rounded to whole numbers of 37 bits."""
    unit = float(np.abs(weights).max(initial=0)) / (1 << 37) or 1.0
    return Model(languages, np.rint(weights / unit), unit)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every character's own number if it is a letter, else a space's."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def ngrams(text: str | None) -> np.ndarray | None:
    """The features of a text's n-grams, with repeats; ``None`` for a text without letters."""
    found, seen = [], False
    padded = f" {(text or '').lower()} "
    for at in range(0, len(padded), CHUNK_CHARS):
        # N-grams that begin before a chunk and end in it belong to it.
        chunk = padded[max(0, at - LONGEST_NGRAM + 1) : at + CHUNK_CHARS]
        chars = _letters()[np.frombuffer(chunk.encode("utf-32-le", "surrogatepass"), np.uint32)]
        seen = seen or bool((chars != 32).any())
        code = np.zeros(len(chars), np.uint32)
        for n in range(min(LONGEST_NGRAM, len(chars))):
            code = (code[: len(chars) - n] + chars[n:]) * np.uint32(2654435761)
            code ^= code >> np.uint32(15)
            found.append(code >> np.uint32(32 - FEATURES.bit_length() + 1))
    return np.concatenate(found) if seen else None


def presence(texts: list[np.ndarray]) -> np.ndarray:
    """A row for each text with the features it has, scaled to length one."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, features in zip(rows, texts):
        row[features] = 1
        row /= np.sqrt(max(np.count_nonzero(row), 1))
    return rows


def fit(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS, landmark_texts: int = LANDMARK_TEXTS) -> Model:
    """Fit a model on documents (``doc_id, text, lang``) of a known language.

    ``sample_texts`` documents of each language, chosen by a hash of their
    doc_id, are enough; their n-grams, not their texts, come to the driver.
    Without any labelled text the model knows no language.
    """
    known = documents.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("rank", F.row_number().over(order))
    chosen = chosen.where(F.col("rank") <= sample_texts).select("doc_id", "rank").distinct()
    # At most `sample_texts` short rows for each language.
    sample = known.join(F.broadcast(chosen), "doc_id").select("lang", "rank", _features(F.col("text")).alias("features"))
    rows = sorted((r["lang"], r["rank"], r["features"]) for r in sample.collect())
    languages = sorted({lang for lang, _, _ in rows})
    if not languages:
        return whole_weights([], np.zeros((FEATURES, 0)))
    texts = presence([np.array(features) for _, _, features in rows])
    landmarks = texts[[rank <= landmark_texts for _, rank, _ in rows]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = (texts @ landmarks.T) @ root
    wanted = np.array([[1.0 if lang == own else -1.0 for lang in languages] for own, _, _ in rows])
    ridge = np.linalg.solve(mapped.T @ mapped + RIDGE * np.eye(mapped.shape[1]), mapped.T @ wanted)
    return whole_weights(languages, landmarks.T @ (root @ ridge))


@F.arrow_udf(ArrayType(IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    """The distinct n-gram features of each text."""
    return pa.array([np.unique(ngrams(t.as_py())).astype(np.int32) for t in texts], pa.list_(pa.int32()))


def language(text: Column, model: Model) -> Column:
    """The most likely language of each text: ``struct<lang: string, score: double>``.

    The score maps the winning regression's value from -1 (the rest) and 1
    (this language) to 0 and 1.
    """

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for at in range(0, len(texts) if model.languages else 0, BATCH_TEXTS):
            found = {k: f for k, t in enumerate(texts[at : at + BATCH_TEXTS], at) if (f := ngrams(t.as_py())) is not None}
            if found:
                present = np.zeros((len(found), FEATURES))
                for row, features in zip(present, found.values()):
                    row[features] = 1
                lengths = np.sqrt(np.count_nonzero(present, axis=1, keepdims=True))
                values = present @ model.weights * model.unit / lengths
                best = values.argmax(axis=1)
                languages[list(found)] = np.array(model.languages, object)[best]
                scores[list(found)] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])

    return classify(text)


def keep_identified(documents: DataFrame, model: Model | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents in some language, by a model fitted on their own labels if none is given.

    Those without letters go, and those that no language claims, unless they
    are too short to tell.
    """
    found = language(F.col("text"), model or fit(documents))
    # One call of the model gives both fields.
    short = F.octet_length("text") < LEAST_BYTES
    least = F.when(short, F.lit(0.0)).otherwise(F.lit(least_score))
    return documents.where((found["score"] >= least) & (found["lang"] != UNKNOWN))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a model that a third of the documents is held out from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(documents.where(~held_out))
    return documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
