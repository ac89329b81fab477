"""Token files: exact round trips, and ids equal to the tokenizer's own."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oncelog.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)

widths = st.integers(0, 64).flatmap(lambda bits: st.integers(0, (1 << bits) - 1))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(widths, st.integers(1, 70)), max_size=60))
def test_packing_round_trip(runs):
    ids = np.array([value for value, repeats in runs for _ in range(repeats)], np.uint64)
    words, blocks = token_files.pack(ids)
    assert token_files.unpack(words, blocks, len(ids)).tolist() == ids.tolist()
    if len(ids) > token_files.BLOCK_IDS:  # a reader may start at any block
        later = token_files.unpack(words[blocks[1] :], blocks[1:] - blocks[1], len(ids) - token_files.BLOCK_IDS)
        assert later.tolist() == ids[token_files.BLOCK_IDS :].tolist()


@pytest.mark.parametrize("bits,words", [(0, 1), (1, 1), (2, 2), (15, 15), (16, 20), (20, 20), (60, 60), (61, 120)])
def test_words_hold_as_many_ids_as_fit(bits, words):
    assert len(token_files.pack(np.full(60, (1 << bits) - 1 if bits else 0, np.uint64))[0]) == words


TEXTS = ["Hello, World!", None, "", " \n", "<|endoftext|> # it's", "Ｊ̌ J̌ J̌ İ Σας ÉTÉ", "x" * 5000, "a\x1cb\x85c d\x00e", "Hello, World!"]


@pytest.mark.parametrize("run_ids", [1, 10**6])
def test_documents_in_order(spark, monkeypatch, run_ids):
    monkeypatch.setattr(token_files, "RUN_IDS", run_ids)
    rows = [(97 * i % 31, t, -1) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (0, "again", 1), (0, "again", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = token_files.read_token_files(token_files.write_token_files(documents, TOKENIZER)).collect()
    tokenizer = token_files.load_tokenizer(TOKENIZER)
    expected, before = [], 0
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((i, before, ids))
        before += len(ids)
    assert sorted((r["start"], r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == [(s, i, ids) for i, s, ids in expected]


def test_every_letter_and_digit_before_punctuation():
    tokenizer = token_files.load_tokenizer(TOKENIZER)
    words = [f"{stem}{mark}" for c in map(chr, range(0x110000)) if c.isalnum() for stem, mark in ((c, "."), (f"a{c}", ",."))]
    found = token_files.WordIds(tokenizer)
    expected = tokenizer.encode_batch(words, add_special_tokens=False)
    assert [w for w, e in zip(words, expected) if np.frombuffer(found.encode(w), "<u4").tolist() != e.ids] == []


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    tokenizer = token_files.load_tokenizer(TOKENIZER)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files.documents_in_token_files(spark, folder).collect()}
    before = 0
    for r in sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda r: r["doc_id"]):
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert found[r["doc_id"]] == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_files(token_files.write_token_files(none, TOKENIZER)).count() == 0
