"""URL filter: host and path rules, and a character language model for the rest.

Rules allow or block a host with its subdomains from a path on.  URLs that
rules decide are the examples of two Markov models of characters, one of
allowed and one of blocked URLs.  A URL without a rule is blocked if the
blocked model explains it better: its score is the mean over its characters of
the difference of both log-likelihoods, and the score above which it is
blocked is calibrated on the examples.

The models are of variable order: the chance of a character after the four
before it is smoothed with its chance after three, and so on, so a context
counts as much as it was seen.

A URL without ``://``, or null, has an empty host and path.  It has no
characters to judge and is allowed, as is every URL without a rule while there
are no examples of both kinds.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.sources.tables import read_table

#: Characters of context, how many sightings the smoothing counts as, and the number of likely characters.
ORDER = 4
SMOOTHING = 2.0
ALPHABET = 100


class Rule(NamedTuple):
    """Allows or blocks URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        own = (host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(own & F.startswith(path, F.lit(rule.path)), value).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """Each character of a text with the ``ORDER`` characters before it."""
    return F.regexp_extract_all(F.concat(F.lit("\n" * ORDER), text), F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."), F.lit(1))


def gram_scores(addresses: DataFrame) -> DataFrame:
    """``gram, score``: by how much the blocked model's log-likelihood exceeds the allowed one's.

    ``addresses`` has ``address`` and the ``verdict`` of the examples, null for others.
    """
    seen = addresses.select(F.explode(_grams(F.col("address"))).alias("gram"), "verdict")
    is_a = lambda verdict: F.count_if(F.col("verdict") == verdict)
    counts = seen.groupBy("gram").agg(is_a("block").alias("blocked"), is_a("allow").alias("allowed"))
    # Each gram's last character after contexts of every length.
    ends = counts.select("*", F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("length"))
    ends = ends.withColumn("end", F.right("gram", F.col("length")))
    both = [F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")]
    events = ends.groupBy("end", "length").agg(*both).withColumn("context", F.expr("left(end, length - 1)"))
    contexts = events.groupBy("context", "length").agg(*[F.sum(c).alias(f"all_{c}") for c in ("blocked", "allowed")])
    known = events.join(contexts, ["context", "length"]).drop("context")
    of_gram = ends.select("gram", "end", "length").join(known, ["end", "length"])
    orders = F.array_sort(F.collect_list(F.struct("length", "blocked", "all_blocked", "allowed", "all_allowed")))

    def chance(kind: str) -> Column:
        smoothed = lambda p, o: (o[kind] + SMOOTHING * p) / (o[f"all_{kind}"] + SMOOTHING)
        return F.aggregate("orders", F.lit(1 / ALPHABET), smoothed)

    grouped = of_gram.groupBy("gram").agg(orders.alias("orders"))
    return grouped.select("gram", (F.ln(chance("blocked")) - F.ln(chance("allowed"))).alias("score"))


def address_scores(addresses: DataFrame) -> DataFrame:
    """``address, score`` of distinct addresses: the mean score of their characters."""
    grams = addresses.select("address", F.explode(_grams(F.col("address"))).alias("gram"))
    return grams.join(gram_scores(addresses), "gram").groupBy("address").agg(F.avg("score").alias("score"))


def _threshold(scored: DataFrame) -> float | None:
    """The score that is equally many standard deviations from the examples of both kinds."""
    rows = scored.where("verdict is not null").groupBy("verdict").agg(F.avg("score"), F.stddev_pop("score")).collect()
    found = {verdict: (mean, spread + 1e-9) for verdict, mean, spread in rows if mean is not None}
    if len(found) < 2:
        return None
    (allowed, a), (blocked, b) = found["allow"], found["block"]
    return (allowed * b + blocked * a) / (a + b)


def judge_urls(pages: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Pages with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` of their ``url``.

    Columns of these names are replaced.  URLs that share host and path are one example.
    """
    added = ("host", "path", "rule", "score", "verdict")
    own = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    parsed = pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    matched = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    address = F.concat("host", "path")
    addresses = matched.groupBy(address.alias("address")).agg(F.min("rule.verdict").alias("verdict"))
    scored = address_scores(addresses).join(addresses, "address")
    threshold = F.lit(_threshold(scored)).cast("double")
    judged = matched.join(scored.select("address", "score"), address == F.col("address"), "left")
    guess = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return judged.select(
        *own, "host", "path", F.col("rule.rule").alias("rule"), "score", F.coalesce("rule.verdict", guess).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits its URL, and whether the page is allowed."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
