"""SimHash groups against a brute-force search over all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from oncelog.llm import simhash
from oncelog.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: dict[int, int], max_bits: int = 4) -> dict[int, int]:
    """Smallest id reachable from each id, over every pair of fingerprints."""
    root = {i: i for i in values}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in values:
        for j in values:
            if j < i and (values[i] ^ values[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in values}


def near_values(seed: int, n: int) -> list[int]:
    """Distinct fingerprints: chains of close ones, and ones on their own."""
    rng = random.Random(seed)
    values = {rng.getrandbits(64) for _ in range(n // 4)} | {0, 2**64 - 1}
    while len(values) < n:
        value = rng.choice(sorted(values)[:10])
        for _ in range(rng.randint(1, 5)):
            value ^= 1 << rng.randrange(64)
        values.add(value)
    return sorted(values)


PARTS = {
    "zero thresholds": None,
    "one and two": [(tuple(range(34)), 2), (tuple(range(34, 64)), 1)],
    "three parts": [(tuple(range(0, 64, 3)), 1), (tuple(range(1, 64, 3)), 1), (tuple(range(2, 64, 3)), 0)],
    "three and zero": [(tuple(range(12)), 3), (tuple(range(12, 64)), 0)],
}


@pytest.mark.parametrize("parts", PARTS)
@pytest.mark.parametrize("block", [1000, 7])
def test_links_connect_what_is_close(spark, monkeypatch, parts, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    if PARTS[parts]:
        chosen = [simhash.Part(*p) for p in PARTS[parts]]
        monkeypatch.setattr(simhash, "plan_parts", lambda *_: chosen)
    values = near_values(1, 300)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = plain_components(dict(zip(signed, values)))
    groups = lambda roots: {frozenset(v for v in signed if roots(v) == r) for r in map(roots, signed)}
    assert groups(lambda v: found.get(v, v)) == groups(expected.__getitem__)


def test_plans_spend_the_whole_budget_and_change_with_size():
    both = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for total in (1, 10**5, 10**9, 10**12):
        parts = simhash.plan_parts(total, both * total)
        assert sorted(b for p in parts for b in p.bits) == list(range(64))
        assert sum(p.threshold + 1 for p in parts) == simhash.MAX_BITS + 1
    assert {p.threshold for p in simhash.plan_parts(10**5, both * 10**5)} == {0}
    assert len({p.threshold for p in simhash.plan_parts(10**10, both * 10**10)}) > 1


TEXT = "The quick brown fox jumps over the lazy dog and runs away from all of them again " * 3


def test_documents_with_odd_rows(spark):
    rows = [(7, TEXT), (3, TEXT.upper()), (3, TEXT.upper()), (5, None), (9, ""), (8, " \n\t"), (1, "two words"),
            (4, "É É É É É"), (6, "é é é é é"), (None, TEXT), (2, TEXT + "x")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["fingerprint"] % 2**64) for r in found} == {(i, plain_fingerprint(t)) for i, t in rows}
    group = {r["doc_id"]: r["component_id"] for r in found}
    expected = plain_components({i: plain_fingerprint(t) for i, t in rows if i is not None})
    assert {i: g for i, g in group.items() if i is not None} == expected
    assert group[None] == expected[7]
    kept = simhash.keep_first_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, g in expected.items() if i == g} | {None}


def test_groups_of_all_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_components(prints)
    found = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.document_groups(spark, folder).collect()}
    assert found == {(i, f"{prints[i]:016x}", expected[i]) for i in texts}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
