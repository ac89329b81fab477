"""Byte-level BPE encoding and decoding with a tiktoken rank file.

``token_ids`` and ``token_bytes`` are column functions, so a table keeps all
its other columns whatever their names.  A null text encodes like an empty
one, to no ids; null ids decode to no bytes.

Long texts are encoded in parts.  A token never spans the border between a
non-white character and the white space after it, so cutting there gives the
ids of the whole text.  Runs of thousands of white characters, on which the
library's regular expression overflows its stack, are encoded as the single
piece that the expression would have matched.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncelog.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters per part of a long text, and the shortest white run that is encoded on its own.
PART_CHARS = 100_000
LONG_GAP_CHARS = 5_000

# Unicode's White_Space property, which is what \s means to the library.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_GAP = re.compile(f"(?<![{_WHITE}])[{_WHITE}]{{{LONG_GAP_CHARS},}}")
_BORDER = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), without special tokens."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(ranks_path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@lru_cache(maxsize=4)
def vocabulary(ranks_path: str) -> pa.Array:
    """The bytes of every token, at the position of its id."""
    encoding = load_encoding(ranks_path)
    return pa.array([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)], pa.binary())


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text of any length."""
    if len(text) <= PART_CHARS:
        return encoding.encode_to_numpy(text, disallowed_special=())
    ids, at = [], 0
    for gap in _LONG_GAP.finditer(text):
        ids += _encode_parts(encoding, text, at, gap.start())
        # The last white character before a word belongs to the next match.
        at = gap.end() - (gap.end() < len(text))
        ids.append(np.array(encoding._encode_single_piece(text[gap.start() : at]), np.uint32))
    ids += _encode_parts(encoding, text, at, len(text))
    return np.concatenate(ids)


def _encode_parts(encoding: tiktoken.Encoding, text: str, at: int, end: int) -> list[np.ndarray]:
    parts = []
    while at < end:
        border = _BORDER.search(text, min(at + PART_CHARS, end), end)
        stop = border.start() if border else end
        parts.append(encoding.encode_to_numpy(text[at:stop], disallowed_special=()))
        at = stop
    return parts


def _encode(texts: pa.Array, ranks_path: str) -> pa.Array:
    encoding = load_encoding(ranks_path)
    ids = [encode_text(encoding, text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.uint32)]).view(np.int32))


def _decode(lists: pa.Array, ranks_path: str) -> pa.Array:
    # Taking tokens from the vocabulary lays their bytes end to end, so a text is a slice.
    tokens = vocabulary(ranks_path).take(lists.flatten())
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
    _, offsets, data = tokens.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(tokens) + 1)[ends] if len(tokens) else ends.astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds), data])


def token_ids(text: Column, ranks_path: str) -> Column:
    """The token ids (``array<int>``) of each text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, ranks_path)

    return encode(text)


def token_bytes(ids: Column, ranks_path: str) -> Column:
    """The raw bytes that token ids stand for; ids cut inside a character still decode."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return _decode(lists, ranks_path)

    return decode(ids)


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Documents with ``token_ids`` and the bytes they decode to, ``decoded``, in place of columns so named."""

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, ranks_path)
        return pa.StructArray.from_arrays([ids, _decode(ids, ranks_path)], ["token_ids", "decoded"])

    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("token_ids", "decoded")]
    return documents.select(*own, both("text").alias("own_tokens")).select(*own, "own_tokens.*")


def ranks_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return round_trip(documents, ranks_file()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
