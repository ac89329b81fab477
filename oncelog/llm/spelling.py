"""Spelling variants: words that differ in one letter, grouped under their most common form.

A word is treated as the binary vector of its letters: one dimension for each
letter's first, second, third ... occurrence.  Words that differ by one
inserted, deleted or replaced letter have vectors that differ in at most two
places.  The dimensions are dealt to ``PARTS`` parts by letter; two of those
places touch at most two parts, so near words agree on all the others.  A word's
signatures are therefore its letters in each choice of ``PARTS - 2`` parts.

A changed letter also leaves the half of the word that it isn't in as it was, so
a signature holds the text of one half as well.  That keeps the many words
apart that have the same letters in another order.  Words that share a
signature are joined and compared letter by letter, whatever their number.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.llm.tables import store
from oncelog.sources.tables import read_table

#: Runs of these characters are words.
LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PARTS = 4
#: A word is a variant of one that occurs at least so many times as often.
FORM_RATIO = 10


def _letters_by_part(word: Column) -> Column:
    """The word's letters in each part, sorted: an array of ``PARTS`` texts."""
    letters = F.array_sort(F.split(word, ""))

    def of(part: int) -> Column:
        return F.array_join(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == part), "")

    return F.array(*map(of, range(PARTS)))


def _signatures(word: Column, parts: Column) -> Column:
    """The signatures of a word with these ``parts``: an array of ``signature, longer``.

    Halves are those of the shorter of two near words.  A word has them as the
    shorter one or one of equal length, and as the longer one.
    """
    found = []
    for longer in (0, 1):
        length = F.length(word) - longer
        half = F.floor(length / 2).cast("int")
        for at_end, text in enumerate((F.left(word, half), F.right(word, length - half))):
            for chosen in combinations(range(PARTS), PARTS - 2):
                place = F.lit(f"{chosen}{at_end}")
                signature = F.xxhash64(place, length, text, *[parts[k] for k in chosen])
                found.append(F.struct(signature.alias("signature"), F.lit(longer == 1).alias("longer")))
    return F.array(*found)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` of all words (``word, n``, distinct) that differ in one letter, both ways."""
    parted = store(words.select("word", "n", _letters_by_part(F.col("word")).alias("parts")), "words")
    signed = parted.select("word", "n", F.inline(_signatures(F.col("word"), F.col("parts"))))
    one = signed.where(~F.col("longer")).select("signature", "word", "n")
    other = signed.select("signature", "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Two words of equal length meet once, in order.
    meet = one.join(other, "signature").where(F.col("longer") | (F.col("word") < F.col("near")))
    pairs = meet.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return pairs.select(
        F.inline(
            F.array(
                F.struct("word", "near", "near_n"),
                F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
            )
        )
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following the forms (``word, form``) from a word ends.

    Each round doubles the steps taken; a form occurs many times as often as
    its word, so chains are short.
    """
    reached = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reached.join(further, "root", "left")
        if longer.where("next is not null").isEmpty():
            return reached
        reached = store(longer.select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct ``word, n``.

    ``form`` is the most common near word (of equally common ones the first in
    code point order) if it occurs at least ``ratio`` times as often as the word,
    else null.  ``root`` is where the forms lead from the word.
    """
    words = store(words.where("word is not null").select("word", F.col("n").cast("long")), "counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = store(found, "variants")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def count_words(words: Column, documents: DataFrame, least_letters: int = 7, least_n: int = 2) -> DataFrame:
    """``word, n`` of all words of at least so many letters that occur at least so often in ``words``, an array."""
    counts = documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_n))


def words_of(text: Column, least_letters: int = 7) -> Column:
    """The runs of at least so many letters, with A to Z in lower case; null for a null text."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    # Few runs have capitals, and translating letter by letter is slow.
    return F.transform(runs, lambda run: F.when(run != F.lower(run), F.translate(run, UPPER, LOWER)).otherwise(run))


def misspell(doc_id: Column, words: Column, one_in: int = 31) -> Column:
    """The same words, about one in ``one_in`` of them with a letter missing.

    A checksum of doc_id and word decides which word and which letter, so the
    misspellings are the same in every run of a job.
    """
    own = F.concat(doc_id.cast("string"), F.lit(":"))

    def written(word: Column) -> Column:
        h = F.crc32(F.concat(own, word).cast("binary"))
        at = (h % F.length(word)).cast("int")
        without = F.concat(F.left(word, at), F.substring(word, at + 2, F.length(word)))
        return F.when(h % one_in == 0, without).otherwise(word)

    return F.transform(words, written)


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among all documents' longer words, some of them misspelt on purpose."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_variants(count_words(misspell(F.col("doc_id"), words_of(F.col("text"))), documents))
