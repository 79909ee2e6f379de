"""Byte-level BPE encoding and decoding of whole texts, whatever their length.

Ordinary text is split into short pieces by the tokenizer's pattern and costs
linear time. A very long piece without any split, such as a megabyte of letters,
is encoded as a tree: its halves separately, down to short leaves, and then a
window around each join again, growing until both sides agree.
"""

from __future__ import annotations

import json
import re
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of a piece that are encoded at once.
LEAF_BYTES = 4096

_UNSPLIT = re.compile(r"(?<!\S)\S{%d}|(?<!\s)\s{%d}" % (LEAF_BYTES // 4, LEAF_BYTES // 4))


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and special tokens, with their ids, of a tokenizer file with byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # In the file, printable bytes stand for themselves and the others for characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
    return {bytes(byte_of[c] for c in t): i for t, i in tokens.items()}, special


class TokenCodec:
    """Encodes texts to token ids and back; picklable, so that Spark can broadcast it."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], leaf_bytes: int = LEAF_BYTES):
        self.ranks, self.special, self.leaf_bytes = ranks, special, leaf_bytes
        self._open()

    def _open(self) -> None:
        self._encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._pieces = regex.compile(PATTERN)

    def __getstate__(self):
        return self.ranks, self.special, self.leaf_bytes

    def __setstate__(self, state) -> None:
        self.ranks, self.special, self.leaf_bytes = state
        self._open()

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of special tokens in it become those tokens."""
        if not _UNSPLIT.search(text):
            return self._encoding.encode(text, allowed_special="all", disallowed_special=())
        ids = []
        for i, part in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                ids.append(self.special[part])
            else:
                for piece in self._pieces.findall(part):
                    ids += self._encode_piece(piece.encode())
        return ids

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode_bytes(ids).decode("utf-8", errors="replace")

    def _leaf(self, piece: bytes) -> list[int]:
        return self._encoding._encode_single_piece(piece) if piece else []

    def _encode_piece(self, piece: bytes) -> list[int]:
        if len(piece) <= self.leaf_bytes:
            return self._leaf(piece)
        level = [piece[i : i + self.leaf_bytes] for i in range(0, len(piece), self.leaf_bytes)]
        with ThreadPoolExecutor(2) as pool:  # the encoder runs outside Python's lock
            level = list(pool.map(self._leaf, level))
            while len(level) > 1:
                pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
                level = list(pool.map(lambda pair: self.join(*pair) if len(pair) == 2 else pair[0], pairs))
        return level[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring parts of one piece, from their own encodings.

        A sequence of tokens is the encoding of its bytes if every two neighbours
        are. So once the window's first token is the left side's own and its last
        token the right side's own, everything outside the window stands.
        """
        width = 4
        while True:
            before, after = left[-width:], right[:width]
            window = self._leaf(self._encoding.decode_bytes(before + after))
            left_agrees = width >= len(left) or window[0] == before[0]
            right_agrees = width >= len(right) or window[-1] == after[-1]
            if left_agrees and right_agrees:
                return left[:-width] + window + right[width:]
            width *= 2


@lru_cache(maxsize=4)
def load_codec(path: str) -> TokenCodec:
    return TokenCodec(*read_vocabulary(path))


def encode_texts(docs: DataFrame, text_column: str, tokenizer_file: str) -> DataFrame:
    """``docs`` with its text column replaced by ``token_ids``: the ids as little-endian unsigned 32-bit integers.

    This packed form is what training jobs read; ``octet_length(token_ids) / 4``
    is the number of tokens. ``tokenizer_file`` is read where the job is started
    and sent to the executors; a vocabulary has a fixed size. A NULL text is
    encoded as an empty one, to no ids. An existing column ``token_ids`` is
    replaced. Each text is encoded whole and no rows are moved.
    """
    codec = docs.sparkSession.sparkContext.broadcast(load_codec(tokenizer_file))

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array((np.array(codec.value.encode(t.as_py()), dtype="<u4").tobytes() for t in texts), pa.binary())

    ids = pack(F.coalesce(F.col(text_column), F.lit("")))
    return docs.select("*", ids.alias("_ids")).drop(text_column, "token_ids").withColumnRenamed("_ids", "token_ids")


def decode_texts(encoded: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """``encoded`` with its column ``token_ids`` replaced by the text that the ids stand for; no ids give an empty text."""
    codec = encoded.sparkSession.sparkContext.broadcast(load_codec(tokenizer_file))

    @F.arrow_udf("string")
    def unpack(ids: pa.Array) -> pa.Array:
        return pa.array((codec.value.decode(np.frombuffer(i.as_py() or b"", dtype="<u4").tolist()) for i in ids), pa.string())

    return encoded.withColumn(text_column, unpack("token_ids")).drop("token_ids")
