"""Benchmark passages found through the index against a scan of all words."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from oncelog.llm import decontaminate


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def plain_overlap(texts: list, items: list, window: int) -> list[tuple]:
    """Number of words, hit words and items with an occurrence, for each text."""
    passages: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            passages.setdefault(tuple(words[at : at + window]), set()).add(item)
    lengths = {len(p) for p in passages}
    out = []
    for text in texts:
        words, hit, found = plain_words(text), set(), set()
        for n in lengths:
            for at in range(len(words) - n + 1):
                if (same := tuple(words[at : at + n])) in passages:
                    hit.update(range(at, at + n))
                    found |= passages[same]
        out.append((len(words), len(hit), found))
    return out


ITEM = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, ITEM), (1, ITEM), (2, "Tres, TRISTES!"), (3, ""), (4, None), (10, "x " + ITEM.upper()), (5, "été"), (6, "a a a")]
TEXTS = [
    f"before {ITEM} after {ITEM}",
    ITEM.replace(" ", "--\n"),
    "one two three four five six seven eight nine",
    "one two three INSERTED four five six seven eight nine ten",
    "",
    None,
    "tres tristes tigres tres",
    "tristes",
    "été Été a a a a a",
    "seven eight nine ten eleven twelve one two three four five six",
]


@pytest.mark.parametrize("segment_words", [1, 30, 10**6])
@pytest.mark.parametrize("pass_chars", [40, 10**7])
def test_occurrences_match_a_scan(spark, monkeypatch, segment_words, pass_chars):
    monkeypatch.setattr(decontaminate, "SEGMENT_WORDS", segment_words)
    monkeypatch.setattr(decontaminate, "PASS_CHARS", pass_chars)
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, words int")
    benchmark = spark.createDataFrame([(*r, "x") for r in ITEMS], "item_id long, text string, doc_id string")
    index = decontaminate.build_index(documents)
    found = decontaminate.find_passages(index, benchmark).withColumn("n_hit", decontaminate.covered_words("runs"))
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, (n, hit, items) in enumerate(plain_overlap(TEXTS, ITEMS, decontaminate.WINDOW)):
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == (n, hit, sorted(map(str, items)))
        assert set(rows[i]["items"]) <= set(rows[i]["near_items"])
    assert rows[3]["near_items"] == ["1", "10"]
    assert [tuple(r) for r in rows[0]["runs"]] == [(1, 13), (14, 26)]


def test_contaminated_documents_go(spark):
    documents = spark.createDataFrame([(i, t, 0) for i, t in [*enumerate(TEXTS), (None, "clean"), (2, TEXTS[2])]], "doc_id long, text string, words int")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    kept = decontaminate.keep_uncontaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted("2 2 3 4 5 6 7 8 9 None".split())


def test_overlap_of_all_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    documents = read("documents")
    rows = {r["doc_id"]: r for r in decontaminate.benchmark_overlap(spark, folder).collect()}
    assert len(rows) == len(documents)
    for (i, _), (n, hit, items) in zip(documents, plain_overlap([t for _, t in documents], read("benchmark"), 10)):
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        r = rows[i]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (n, hit, len(items), digest)
        assert r["contaminated"] == (hit > 0)
    assert any(r["contaminated"] for r in rows.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.find_passages(decontaminate.build_index(none), items).count() == 0
    assert [r["items"] for r in decontaminate.find_passages(decontaminate.build_index(some), items).collect()] == [[]]


def test_segments_are_read_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SEGMENT_WORDS", 10)
    documents = spark.range(50).selectExpr("id as doc_id", "repeat('word ', 10) as text").coalesce(1)
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in decontaminate.build_index(documents).inputFiles()]
    groups = [f.metadata.row_group(k).num_rows for f in files for k in range(f.num_row_groups)]
    assert groups == [1] * 50


def test_writers_keep_nothing_of_written_segments(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SEGMENT_WORDS", 10)
    documents = spark.range(5).selectExpr("id as doc_id", "repeat('word ', 10) as text").coalesce(1)
    index = decontaminate.build_index(documents)
    assert [r["words"] for r in index.collect()] == [b"word"] * 5
    metadata = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    columns = [m.row_group(k).column(c) for m in metadata for k in range(m.num_row_groups) for c in range(m.num_columns)]
    assert len(columns) >= 25
    assert not any(c.statistics and c.statistics.has_min_max for c in columns)
