"""Licence phrases against a plain word scan, and signatures on made-up notices."""

import re
from re import _parser as parser

import pytest
from pyspark.sql import functions as F

from oncelog.llm import license_rules, license_scan


def plain_phrases(text: str | None) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    places = [
        (at, label)
        for label, phrase in license_scan.PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    first = min(places)[0] if places else None
    last = max(places)[0] if places else None
    return len(words), len(places), first, last, ",".join(sorted({label for _, label in places}))


TEXTS = {
    "Released under the MIT License.": "mit",
    "under the mit licenses; UNDER-THE\nmit  license under the mit license": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "apache license version 20": "",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "éunder the mit license, cc by ncé": "mit",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "This work is licensed under the\n * GNU General Public License.": "gpl",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Acme. All rights reserved. GNU GPL, and licensed under CC BY-SA": "all-rights-reserved,cc-by-sa,gpl",
    "We were admitted by the general public": "",
    "": "",
    None: "",
}


def test_labels_and_places(spark):
    rows = [(i % 5 or None, t, "x") for i, t in enumerate([*TEXTS, *TEXTS])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = license_scan.scan_documents(documents).collect()
    expected = [(i, *plain_phrases(t), TEXTS[t]) for i, t, _ in rows]
    key = lambda r: str(tuple(r))
    assert sorted((tuple(r)[:7] for r in found), key=key) == sorted(expected, key=key)
    assert all((r["score"] > 0) == (r["labels"] != "") and 0 <= r["score"] <= 1 for r in found)


def test_containment_depends_on_the_kind_of_evidence(spark):
    text = "x licensed under the GNU General Public License, version 3 or any later one"
    found = license_scan.detect_licenses(spark.createDataFrame([(text,), (text,)], "text string")).collect()
    assert [(r["label"], r["kind"], text[r["start"] : r["end"]]) for r in found] == [
        ("gpl-3", "notice", "licensed under the GNU General Public License, version 3")
    ]


def examples(parsed) -> list[str]:
    """Texts that an expression matches: one for each alternative, with and without optional parts."""
    found = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            own = [chr(value)]
        elif name == "IN":
            # The single characters of a class, else the first of a range; "x" for what is no white space.
            own = [chr(c) for one, c in value if str(one) == "LITERAL"]
            own = own or [chr(c[0]) for one, c in value if str(one) == "RANGE"] or ["x"]
        elif name == "ANY":
            own = [","]
        elif name == "BRANCH":
            own = [text for branch in value[1] for text in examples(branch)]
        elif name == "SUBPATTERN":
            own = examples(value[3])
        elif name in ("MAX_REPEAT", "POSSESSIVE_REPEAT"):
            least, _, repeated = value
            # A gap between words is a line break and a comment mark.
            once = ["\n * "] if name == "POSSESSIVE_REPEAT" else examples(repeated)
            own = [text * max(least, 1) for text in once] + [""] * (least == 0)
        else:
            own = [""]  # edges of words and what must not follow
        # Every part's own texts occur, but not all combinations of them.
        found = [found[i % len(found)] + own[i % len(own)] for i in range(max(len(found), len(own)))]
    return found


def test_every_signature_finds_its_texts_across_lines(spark):
    rules = license_rules.signatures()
    rows = [(r.rank, r.pattern, f"{text} ") for r in rules for text in examples(parser.parse(r.pattern))]
    rows = [row for row in rows if re.search(row[1], row[2])]
    assert {row[0] for row in rows} == {r.rank for r in rules}
    assert [(rules[row[0]].keyword, row[2]) for row in rows if rules[row[0]].keyword not in row[2].lower()] == []
    texts = spark.createDataFrame([(row[2],) for row in rows], "text string")
    found = license_scan.detect_licenses(texts).select("text_key").distinct()
    assert texts.join(found, F.xxhash64("text") == found["text_key"], "left_anti").collect() == []


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("under the GNU General\n * Public License", "gpl"),
        ("released under the Expat License", "mit"),
        ("PSF License", "python-2"),
        ("End-User License Agreement", "proprietary"),
        ("All rights\n# reserved", "all-rights-reserved"),
        ("Creative\nCommons Attribution 4.0 License", "cc-by"),
    ],
)
def test_wrapped_and_rare_names(spark, text, labels):
    found = license_scan.scan_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [r["labels"] for r in found.collect()] == [labels]


def test_signatures_are_usable(spark):
    rules = license_rules.signatures()
    assert len(rules) > 200
    assert [s.rank for s in rules] == list(range(len(rules)))
    assert all(s.keyword == s.keyword.lower() for s in rules)
    # The JVM compiles every expression, and none matches an empty text.
    table = spark.createDataFrame(rules, "rank int, label string, kind string, keyword string, pattern string")
    assert table.where(F.regexp_like(F.lit(""), F.col("pattern"))).count() == 0


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = license_scan.document_licenses(spark, folder).collect()
    assert {tuple(r)[:6] for r in found} == {(i, *plain_phrases(t)) for i, t in texts.items()}
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) for r in found)


def test_empty_table(spark):
    assert license_scan.scan_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
