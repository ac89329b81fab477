"""URL rules and the character models against plain versions."""

import math
from collections import Counter
from urllib.parse import urlsplit

import pytest

from oncelog.llm import url_filter


def plain_scores(examples: dict[str, str | None]) -> dict[str, float]:
    """Mean log-likelihood difference of each address; examples map addresses to verdicts."""
    counts = {v: Counter() for v in ("block", "allow")}
    pad = "\n" * url_filter.ORDER
    for address, verdict in examples.items():
        if verdict:
            text = pad + address
            for at in range(len(pad), len(text)):
                for n in range(url_filter.ORDER + 1):
                    counts[verdict][text[at - n : at], text[at]] += 1
                    counts[verdict][text[at - n : at], None] += 1

    def chance(verdict: str, context: str, char: str) -> float:
        lower = chance(verdict, context[1:], char) if context else 1 / url_filter.ALPHABET
        seen = counts[verdict]
        return (seen[context, char] + url_filter.SMOOTHING * lower) / (seen[context, None] + url_filter.SMOOTHING)

    scores = {}
    for address in filter(None, examples):
        text = pad + address
        grams = [(text[at - len(pad) : at], text[at]) for at in range(len(pad), len(text))]
        scores[address] = sum(math.log(chance("block", *g) / chance("allow", *g)) for g in grams) / len(grams)
    return scores


URLS = {
    "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "x://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "x://myexample.com/de/": ("myexample.com", "/de/", None, None),
    "http://org/fr/#top": ("org", "/fr/", "org/fr/", "allow"),
    "http://a.org?u=http://b.net/": ("a.org", "", None, None),
    "http://net": ("net", "", None, None),
    "http://É.org/fr/é\n/x": ("É.org", "/fr/é\n/x", "org/fr/", "allow"),
    "//no.scheme.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_and_odd_urls(spark):
    rows = [(i, url, "x") for i, url in enumerate([*URLS, *URLS])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(rows)
    for i, url, _ in rows:
        host, path, rule, verdict = URLS[url]
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict or (verdict is None and found[i]["verdict"] in ("allow", "block"))


def test_scores_match_a_plain_model(spark, data_dir):
    urls = [r["url"] for r in spark.read.parquet(f"{data_dir}/odd/pages.parquet").select("url").collect()] + list(URLS)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages).collect()
    examples = {r["host"] + r["path"]: r["verdict"] if r["rule"] else None for r in found}
    expected = plain_scores(examples)
    for r in found:
        assert r["score"] == pytest.approx(expected.get(r["host"] + r["path"]), abs=1e-9)
        if r["url"] and "://" in r["url"] and r["url"].isascii():
            assert r["host"] == urlsplit(r["url"]).netloc.lower()


def test_unseen_urls_go_with_what_they_resemble(spark):
    rules = [url_filter.Rule("block", "bad", "/"), url_filter.Rule("allow", "good", "/")]
    urls = [f"http://cheap-pills{i}.bad/buy" for i in range(20)] + [f"http://library{i}.good/books" for i in range(20)]
    urls += ["http://cheap-pills.shop/buy", "http://library.city/books"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert (found[40], found[41]) == ("block", "allow")


def test_without_examples(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(none).count() == 0
    some = spark.createDataFrame([(1, "http://a.b/")], none.schema)
    assert url_filter.judge_urls(some, []).first()["verdict"] == "allow"
