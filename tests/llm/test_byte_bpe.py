"""Byte-level BPE: ids equal the library's, and decode to the text's bytes."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from oncelog.llm import byte_bpe

TEXTS = [
    None,
    "",
    "   ",
    "It's the cats' 42 toys,\n\n  isn't it?  \t",
    "naïve Über 日本語 \U0001f600́",
    "<|endoftext|>",
    "It's the cats' 42 toys,\n\n  isn't it?  \t",
]


@pytest.fixture(scope="module")
def encoding():
    return byte_bpe.load_encoding(byte_bpe.ranks_file())


def test_round_trip_keeps_ids_and_bytes(spark, encoding):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    out = byte_bpe.round_trip(spark.createDataFrame(rows, "doc_id long, text string, offset string"), byte_bpe.ranks_file())
    assert out.columns == ["doc_id", "text", "offset", "token_ids", "decoded"]
    for r in out.collect():
        assert r["token_ids"] == encoding.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
        assert r["offset"] == "mine"


def test_ids_cut_inside_a_character_decode_to_raw_bytes(spark, encoding):
    ids = encoding.encode_ordinary("\U0001f9ff")
    assert len(ids) > 1
    rows = spark.createDataFrame([(ids[:1],), (None,), ([],)], "ids array<int>")
    out = [bytes(r[0]) for r in rows.select(byte_bpe.token_bytes(F.col("ids"), byte_bpe.ranks_file())).collect()]
    assert out == [encoding.decode_bytes(ids[:1]), b"", b""]


@pytest.mark.parametrize("gap", [" ", "\n", "  \t"])
def test_parts_of_a_long_text_give_the_ids_of_the_whole(encoding, monkeypatch, gap):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 50)
    text = gap * 9 + "It's 1st. " * 40 + gap * 6000 + "x" * 300 + gap * 7000 + "été " * 90 + gap * 5500
    assert byte_bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_a_million_white_characters(encoding):
    text = "a" + " " * 1_000_000 + "b"
    assert encoding.decode_bytes(byte_bpe.encode_text(encoding, text).tolist()) == text.encode()


def test_digests_of_all_documents(spark, data_dir, encoding):
    folder = os.path.join(data_dir, "odd")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = byte_bpe.token_digests(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoding.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.round_trip(none, byte_bpe.ranks_file()).count() == 0
