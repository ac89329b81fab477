"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Two documents link when their 64-bit fingerprints differ in at most
``max_bits`` bits.  Links are found by the generalised pigeonhole principle:
split the 64 bits into parts with thresholds t1, t2, ... whose sum of (t + 1)
is ``max_bits`` + 1.  Fingerprints within ``max_bits`` of each other then agree
up to t bits in at least one part, so only those meet and are compared.

The parts follow the data.  Bits that correlate are put side by side, and
dynamic programming over that order chooses where parts end and which
threshold each one gets, by the number of rows and of candidate pairs that
the bits' frequencies lead to expect.  Small corpora get parts with a
threshold of zero; larger ones fewer, wider parts with unequal thresholds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from oncelog.llm.components import connected_components
from oncelog.llm.tables import store
from oncelog.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Members of a bucket that one task compares with each other; larger buckets are split.
BLOCK = 1000
#: Microseconds that a row in a bucket and a comparison cost, for choosing the parts.
ROW_COST, PAIR_COST = 8.0, 0.002


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: each bit's majority over the hashes of its shingles.

    Words are separated by ASCII white space, A-Z in lower case.  Fewer words
    than a shingle has are one shingle; a text without words, or null, is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    joined = b" ".join(words)
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a ``long`` with the same 64 bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


class Part(NamedTuple):
    """Some of a fingerprint's bits, and in how many of them close fingerprints may differ."""

    bits: tuple[int, ...]
    threshold: int


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bit i and bit j."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8)
            bits = np.unpackbits(raw.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        i, j = np.triu_indices(BITS)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(both[i, j].astype(np.int64))], ["i", "j", "n"])

    counted = prints.select("fingerprint").mapInArrow(count, "i long, j long, n long")
    both = np.zeros((BITS, BITS))
    for i, j, n in counted.groupBy("i", "j").agg(F.sum("n")).collect():
        both[i, j] = both[j, i] = n
    return prints.count(), both


def plan_parts(total: int, both: np.ndarray, max_bits: int = MAX_BITS) -> list[Part]:
    """The parts and thresholds with the lowest expected cost for ``total`` fingerprints."""
    share = np.diag(both) / max(total, 1)
    order = _correlated_order(both / max(total, 1), share)
    differ = 2 * share * (1 - share)
    # best[at][left]: lowest cost of the bits from `at` on when `left` of the budget is theirs.
    best: list[list[tuple[float, tuple]]] = [[(math.inf, ())] * (max_bits + 2) for _ in range(BITS + 1)]
    best[BITS][0] = (0.0, ())
    for at in reversed(range(BITS)):
        chance = np.zeros(max_bits + 1)  # that two fingerprints differ in 0, 1, ... of the part's bits
        chance[0] = 1
        for end in range(at + 1, BITS + 1):
            d = differ[order[end - 1]]
            chance = chance * (1 - d) + np.concatenate([[0], chance[:-1]]) * d
            for t in range(max_bits + 1):
                rows = total * sum(math.comb(end - at, k) for k in range((t + 1) // 2 + 1))
                cost = rows * ROW_COST + total * total / 2 * chance[: t + 1].sum() * PAIR_COST
                for left in range(t + 1, max_bits + 2):
                    rest, parts = best[end][left - t - 1]
                    if cost + rest < best[at][left][0]:
                        best[at][left] = (cost + rest, (Part(tuple(order[at:end]), t), *parts))
    return list(best[0][max_bits + 1][1]) or [Part(tuple(range(BITS)), max_bits)]


def _correlated_order(both: np.ndarray, share: np.ndarray) -> list[int]:
    """All bits, each followed by the one that correlates most with it among the rest."""
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    strength = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    order, rest = [0], set(range(1, BITS))
    while rest:
        order.append(max(sorted(rest), key=lambda bit: strength[order[-1], bit]))
        rest.remove(order[-1])
    return order


def _signed(bits: tuple[int, ...]) -> int:
    value = reduce(lambda mask, bit: mask | 1 << bit, bits, 0)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _buckets(prints: DataFrame, parts: list[Part]) -> DataFrame:
    """``part, value, near, fingerprint`` for each bucket that a fingerprint visits.

    Both of a pair visit buckets up to half the threshold away from their own
    value.  With an odd threshold one of them goes a bit further; such a
    visitor isn't ``near`` and is compared only with members that are.
    """
    visits = [
        F.struct(
            F.lit(i).alias("part"),
            F.col("fingerprint").bitwiseAND(F.lit(_signed(part.bits))).bitwiseXOR(F.lit(_signed(flipped))).alias("value"),
            F.lit(far <= part.threshold // 2).alias("near"),
        )
        for i, part in enumerate(parts)
        for far in range((part.threshold + 1) // 2 + 1)
        for flipped in combinations(part.bits, far)
    ]
    return prints.select("fingerprint", F.inline(F.array(*visits)))


def _in_blocks(buckets: DataFrame) -> DataFrame:
    """Buckets with a ``cell`` in which at most about two blocks of members meet.

    The members of a large bucket are dealt to blocks, and each pair of blocks
    meets in a cell of its own, so any two members still meet.
    """
    large = buckets.groupBy("part", "value").count().where(F.col("count") > BLOCK)
    large = large.select("part", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    others = F.sequence(F.lit(0), blocks - 1)
    cells = F.transform(others, lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    return buckets.join(large, ["part", "value"], "left").withColumn("cell", F.explode(cells)).drop("blocks")


def _star_links(prints: np.ndarray, near: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A link from each fingerprint to the first of its group within the cell, if it has one."""
    links, rest = [], np.arange(len(prints))
    while rest.size > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and rest.size:
            at = reached.pop()
            linked = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            if not near[at]:
                linked &= near[rest]
            if linked.any():
                found = rest[linked]
                rest = rest[~linked]
                reached.extend(found.tolist())
                links.extend((int(prints[x]), int(prints[first])) for x in found.tolist())
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``one, other`` that connect all ``fingerprint`` values within ``max_bits`` of each other.

    Values must be distinct.  A group of close fingerprints gets as many links
    as connect it, not one for each pair.
    """
    total, both = bit_statistics(prints)
    cells = _in_blocks(_buckets(prints, plan_parts(total, both, max_bits)))
    keys = ["part", "value", "cell"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by cell; the last cell of a batch may go on in the next.
        held: list[np.ndarray] = []
        for batch in batches:
            part, value, low, high, near, own = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
            held.append(np.stack([part, value, low, high, near, own]))
            rows = np.concatenate(held, axis=1)
            cuts = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)) + 1
            yield links_of(rows[:, : cuts[-1]] if cuts.size else rows[:, :0], cuts[:-1])
            held = [rows[:, cuts[-1] :] if cuts.size else rows]
        if held:
            yield links_of(held[0], np.empty(0, np.int64))

    def links_of(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        bounds = np.concatenate([[0], cuts, [rows.shape[1]]])
        links = []
        for k in np.flatnonzero(np.diff(bounds) > 1).tolist():
            cell = slice(bounds[k], bounds[k + 1])
            links += _star_links(rows[5, cell].view(np.uint64), rows[4, cell].astype(bool), max_bits)
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["one", "other"])

    dealt = cells.repartition(*keys).sortWithinPartitions(*keys)
    flat = dealt.select("part", "value", "cell.*", "near", "fingerprint")
    return flat.mapInArrow(compare, "one long, other long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``documents``.

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included.  Rows may repeat; rows without a doc_id name no component.
    """
    own = documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    own = store(own, "fingerprints")
    prints = store(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(prints, max_bits))
    grouped = prints.join(components, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "component").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each_group(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Documents without those that link, directly or through others, to one with a smaller doc_id.

    Rows that share a doc_id are one document and stay or go together.
    """
    found = near_duplicates(documents, shingle_words, max_bits)
    copies = found.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits, and the group of near copies it is in."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
