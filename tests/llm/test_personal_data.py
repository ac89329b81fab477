"""Personal data against plain expressions, and identifiers found by their context.

All names, numbers and addresses are made up for the tests.
"""

import hashlib
import re

from oncelog.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for place, d in enumerate(map(int, reversed(digits))):
        total += d if place % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text: str | None) -> list[tuple]:
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((m.start(), place, kind, m.end()))
    return sorted(found)


TEXTS = [
    "Mail a.b+c@x-y.example.org, or é.x@y.z.",
    "a@b.c%d@e.f a@@b.c @b.c a@b a@b..c %@x.y",
    "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3 99999999999999999999.1.1.1 10.0.0.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 5500000000000004 4111  1111 1111 1111",
    "4111 1111 1111 1111 4111 1111 1111 1111",
    "+1 (555) 010-0100 +44 20 7946 0958x +1 23 ++49.30.901820(",
    "\U0001f600 ключ 10.0.0.1 日本 +1 (555) 010-0100",
    "5 4111111111111111 7",
    "", None, "nothing here", "a" * 50_000 + "@", "1" * 50_000, "1 " * 9_000, "a.1@b.c " * 900,
]


def test_known_formats(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "x"), (0, TEXTS[0], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, base string")
    found = personal_data.find_personal_data(documents).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(s) for s in r["base"]] == plain_spans(TEXTS[r["doc_id"] or 0])


def test_identifiers_behind_trusted_words(spark):
    people = [f"Hello there. Please call me on +1 (555) 010-{i:04d} today" for i in range(40)]
    people += ["You can call me on X7-99-41. Or not.", "We met on 12 may 1999 there", "see page 1234 now"]
    documents = spark.createDataFrame(list(enumerate(people + people[-3:])), "doc_id long, text string")
    more = {r["doc_id"]: r["more"] for r in personal_data.find_personal_data(documents).collect()}
    assert {i for i, spans in more.items() if spans} == {40, 43}
    assert [people[40][s["start"] : s["end"]] for s in more[40]] == ["X7-99-41"]


def test_trust_spreads_along_a_chain_of_patterns(spark):
    """Each stage's patterns share identifiers with the one before, and only the first has known ones."""
    edges = [("other words", f"other-{i}", i == 0) for i in range(9)]
    for stage in range(6):
        for own in range(20):
            edges += [(f"words {stage}-{own}", f"id-{stage}-{i}", stage == 0) for i in range(20)]
            edges.append((f"words {stage}-{own}", f"id-{stage + 1}-{own}", False))
    trusted = personal_data.discover(spark.createDataFrame(edges, "pattern string, found string, seed boolean"))
    assert {r["pattern"] for r in trusted.collect()} == {p for p, _, _ in edges} - {"other words"}


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = personal_data.document_personal_data(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = plain_spans(texts[r["doc_id"]])
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in PLAIN] == [sum(kind == k for _, _, kind, _ in spans) for k in PLAIN]
        assert set(listed) <= set(r["spans"].split(",") if r["spans"] else [])


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
