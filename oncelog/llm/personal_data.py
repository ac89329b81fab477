"""Personal data in texts: known formats, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of
their own.  They are also the seeds from which other identifiers are found.
The words before a seed make a pattern, such as "call me on"; a pattern that
mostly stands before known identifiers is trusted, and what else stands behind
a trusted pattern becomes known too.  This is repeated a few times over the
graph of patterns and the identifiers they stand before, which Spark keeps as
a table and scores by joins and sums.

An identifier found this way has the kind ``id``.  It holds a digit and at
least four letters or digits.  Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.llm.spans import matches
from oncelog.llm.tables import store
from oncelog.sources.tables import read_table

# Each matches what the plain format would, leftmost and without overlaps, in
# linear time: runs are possessive, and an address starts where its run does.
_LOCAL = r"A-Za-z0-9._%+\-"
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[ \-][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9\-]+[0-9]"

_SMALL_NUMBER = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP_PARTS = rf"^{_SMALL_NUMBER}(?:\.{_SMALL_NUMBER}){{3}}$"

KINDS = ("email", "ip", "card", "phone", "id")

#: What may be an identifier: a run without white space, quotes or brackets that has a digit.
CANDIDATE = r"(?<![^\s\"'<>()\[\]{}=,;|])[^\s\"'<>()\[\]{}=,;|0-9]*+[0-9][^\s\"'<>()\[\]{}=,;|]*+"
#: Characters before a candidate in which its pattern is looked for, and the words the pattern has.
CONTEXT_CHARS = 60
PATTERN = r"(?s)((?:[^\s]+\s+)?[^\s]+\s*)$"

#: The share of known identifiers and the number of different ones that a pattern needs to be trusted.
LEAST_TRUST = 0.8
LEAST_SUPPORT = 5


def _pattern(before: Column) -> Column:
    """The last two words of what stands before an identifier."""
    return F.lower(F.regexp_extract(before, PATTERN, 1))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def known_formats(text: Column) -> Column:
    """The spans of all four formats, each with the pattern before it."""

    def of_kind(kind: str, pattern: str, sign: str, valid) -> Column:
        held = F.filter(matches(text, F.lit(pattern), CONTEXT_CHARS), lambda span: valid(span["found"]))
        named = F.transform(
            held,
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("place"),
                F.lit(kind).alias("kind"),
                span["end"].alias("end"),
                span["found"].alias("found"),
                _pattern(span["before"]).alias("pattern"),
            ),
        )
        return F.when(F.regexp_like(text, F.lit(sign)), named).otherwise(F.array().cast(SPANS))

    def is_card(found: Column) -> Column:
        digits = _digits(found)
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)

    return F.array_sort(
        F.concat(
            of_kind("email", EMAIL, "@", lambda found: F.lit(True)),
            of_kind("ip", IP, r"[0-9]\.[0-9]", lambda found: F.regexp_like(found, F.lit(_IP_PARTS))),
            of_kind("card", CARD, r"[0-9][ \-]?[0-9]", is_card),
            of_kind("phone", PHONE, r"\+[0-9]", lambda found: F.length(_digits(found)).between(9, 15)),
        )
    )


SPANS = "array<struct<start: int, place: int, kind: string, end: int, found: string, pattern: string>>"


def _candidates(text: Column) -> Column:
    """Possible identifiers, each with the pattern before it."""
    found = F.when(F.regexp_like(text, F.lit("[0-9]")), matches(text, F.lit(CANDIDATE), CONTEXT_CHARS))
    # Points and the like at the end belong to the sentence.
    trimmed = F.transform(
        found,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.regexp_replace(span["found"], r"[.:!?]+$", "").alias("found"),
            _pattern(span["before"]).alias("pattern"),
        ),
    )
    return F.filter(trimmed, lambda own: F.regexp_like(own["found"], F.lit(r"[0-9A-Za-z](?:[^0-9A-Za-z]*[0-9A-Za-z]){3}")))


def discover(graph: DataFrame, least_trust: float = LEAST_TRUST, least_support: int = LEAST_SUPPORT) -> DataFrame:
    """Trusted patterns (``pattern, trust``) of a graph of ``pattern, found, seed``.

    A pattern's trust is the mean belief in the different identifiers behind
    it.  Seeds are believed; others as much as the best trusted pattern they
    were seen behind.  Belief only grows; the search ends when a round adds no
    trusted pattern and hardly any trust.
    """
    edges = graph.where(F.col("pattern") != "").groupBy("pattern", "found").agg(F.max(F.col("seed").cast("double")).alias("belief"))
    first = edges = store(edges, "pattern-graph")
    known = None
    while True:
        trust = edges.groupBy("pattern").agg(F.avg("belief").alias("trust"), F.count("*").alias("support"))
        trusted = trust.where((F.col("trust") >= least_trust) & (F.col("support") >= least_support)).select("pattern", "trust")
        trusted = store(trusted, "trusted-patterns")
        before, known = known, tuple(trusted.agg(F.count("*"), F.round(F.avg("trust"), 3)).first())
        if known == before or not known[0]:
            return trusted
        believed = first.join(trusted, "pattern").groupBy("found").agg(F.max("trust").alias("new"))
        belief = F.greatest("belief", F.coalesce("new", F.lit(0.0))).alias("belief")
        edges = store(first.join(believed, "found", "left").select("pattern", "found", belief), "pattern-graph")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, base, more`` for every document: spans of known formats, and those found by context.

    Both are arrays of ``struct<start, place, kind, end>`` by start, then kind,
    in characters with the end exclusive.  Spans found by context don't overlap
    known ones.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), known_formats(text).alias("base"), _candidates(text).alias("candidates")
    )
    scanned = store(scanned, "personal-data")
    single = scanned.where(F.size("candidates") > 0).select("text_key", "base", F.explode("candidates").alias("own"))
    end = F.col("own.start") + F.length("own.found")
    overlaps = F.exists("base", lambda span: (span["start"] < end) & (span["end"] > F.col("own.start")))
    seen = single.where(~overlaps).select("text_key", "own.*", end.alias("end"))
    seeds = scanned.select(F.explode("base").alias("own")).select("own.pattern", "own.found", F.lit(True).alias("seed"))
    trusted = discover(seeds.union(seen.select("pattern", "found", F.lit(False))))
    span = F.struct("start", F.lit(KINDS.index("id")).alias("place"), F.lit("id").alias("kind"), "end")
    # Equal texts have the same spans, so a set holds each once.
    new = seen.join(trusted, "pattern").groupBy("text_key").agg(F.array_sort(F.collect_set(span)).alias("more"))
    without_text = F.transform("base", lambda own: F.struct(own["start"], own["place"], own["kind"], own["end"]))
    none = F.array().cast("array<struct<start: int, place: int, kind: string, end: int>>")
    return scanned.join(new, "text_key", "left").select(
        "doc_id", without_text.alias("base"), F.coalesce("more", none).alias("more")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pieces of personal data every document holds, and where."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS[:4]),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "more"))).alias("spans"),
    )
