"""Licences that texts mention, found by ordered signatures.

A text is searched for a signature only if it holds the signature's keyword.
Detections that lie within another one are suppressed if the other comes from
stronger or equal evidence: "GNU General Public License" within a notice of
version 3 says nothing more.  Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncelog.llm.license_rules import FLAGS, KINDS, signatures
from oncelog.llm.spans import matches
from oncelog.sources.tables import read_table

#: Phrases that always count, wherever their words stand one after another.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Digits, letters and everything beyond ASCII make words.
_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_OTHER}]++"


def _phrase_pattern(phrase: str) -> str:
    return f"{phrase.replace(' ', f'[{_OTHER}]++')}(?![^{_OTHER}])"


def scan_phrases(text: Column, phrases: dict[str, str]) -> Column:
    """For each phrase that a text holds: ``label``, ``places``, and the ``first`` and ``last`` word number."""
    found = []
    for label, phrase in phrases.items():
        # A cut before each place; the first piece is what stands before them all.
        pieces = F.split(F.concat(F.lit(" "), text), f"(?i)(?<![^{_OTHER}])(?={_phrase_pattern(phrase)})")
        words = lambda piece: F.regexp_count(piece, F.lit(_WORD))
        place = F.transform(
            F.array(pieces),
            lambda cut: F.struct(
                F.lit(label).alias("label"),
                (F.size(cut) - 1).alias("places"),
                words(cut[0]).alias("first"),
                (words(text) - words(F.element_at(cut, -1))).alias("last"),
            ),
        )[0]
        keyword = max(phrase.split(), key=len)
        found.append(F.when(F.contains(F.lower(text), F.lit(keyword)), place))
    return F.filter(F.array(*found), lambda one: one["places"] > 0)


def _keywords_to_try(text: Column) -> Column:
    """The keywords of which a text matches a signature.

    One expression joins all signatures of a keyword, so few texts are searched
    for them one by one.
    """
    joined: dict[str, list[str]] = {}
    for own in signatures():
        joined.setdefault(own.keyword, []).append(own.pattern.removeprefix(FLAGS))

    def held(low: Column) -> Column:
        found = [
            F.when(F.contains(low, F.lit(keyword)) & text.rlike(f"{FLAGS}(?:{'|'.join(patterns)})"), F.lit(keyword))
            for keyword, patterns in sorted(joined.items())
        ]
        return F.array_compact(F.array(*found))

    return F.transform(F.array(F.lower(text)), held)[0]


def detect_licenses(texts: DataFrame) -> DataFrame:
    """``text_key, label, kind, start, end`` of each detection in the column ``text``.

    ``text_key`` is the text's ``xxhash64``; equal texts have their detections once.
    """
    session = texts.sparkSession
    # A fixed number of short rows.
    rules = F.broadcast(session.createDataFrame(signatures(), "rank int, label string, kind string, keyword string, pattern string"))
    tried = texts.select("text", F.explode(_keywords_to_try(F.col("text"))).alias("keyword")).join(rules, "keyword")
    places = F.inline(matches(F.col("text"), F.col("pattern")))
    found = tried.select(F.xxhash64("text").alias("text_key"), "rank", "label", "kind", places).drop("found", "before").distinct()

    earlier = Window.partitionBy("text_key").orderBy("start", F.desc("end"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    within = F.lit(False)
    for kind, weight in KINDS.items():
        as_strong = F.col("kind").isin([k for k, w in KINDS.items() if w >= weight])
        reached = F.max(F.when(as_strong, F.col("end"))).over(earlier)
        within = within | ((F.col("kind") == kind) & F.coalesce(reached >= F.col("end"), F.lit(False)))
    return found.withColumn("within", within).where(~F.col("within")).select("text_key", "label", "kind", "start", "end")


def scan_documents(documents: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """``doc_id`` and the licences of every document.

    ``n_words`` counts words, ``n_base`` the places of ``phrases``, whose
    smallest and largest word numbers are ``first_word`` and ``last_word``.
    ``base_labels`` are the phrases' labels; ``labels`` has those that
    signatures found as well.  Both are sorted and joined by commas.
    ``score`` is the weight of the strongest evidence, 1 for a phrase, 0 for none.
    Null texts count as empty ones.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = scan_phrases(F.col("text"), PHRASES if phrases is None else phrases)
    own = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.regexp_count("text", F.lit(_WORD)).alias("n_words"), base.alias("base")
    )
    weight = F.lit(0.0)
    for kind, value in KINDS.items():
        weight = F.when(F.col("kind") == kind, value).otherwise(weight)
    found = detect_licenses(documents.select("text")).groupBy("text_key")
    found = found.agg(F.collect_set("label").alias("more"), F.max(weight).alias("weight"))
    labels = F.col("base.label")
    joined = F.array_union(labels, F.coalesce("more", F.array().cast("array<string>")))
    any_base = F.size("base") > 0
    return own.join(found, "text_key", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.aggregate("base", F.lit(0).cast("long"), lambda n, one: n + one["places"]).alias("n_base"),
        F.array_min("base.first").cast("long").alias("first_word"),
        F.array_max("base.last").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(joined), ",").alias("labels"),
        F.when(any_base, 1.0).otherwise(F.coalesce("weight", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document mentions."""
    return scan_documents(read_table(spark, tables_dir, "documents"))
