"""Credentials in text: keywords first, then patterns anchored at them, then embedded checksums.

One pass of an Aho-Corasick automaton finds all keywords and token prefixes;
patterns are only tried where it has hit. Tokens that carry a checksum must pass it.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "checked", "key_block", "token")

_ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Entered at the start of a run only, which keeps the search linear.
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
# Keys written on one line, as in JSON and .env files, hold backslashes: \n, \r and \/.
# The body ends at any five dashes, so that a header without an end costs no more than the way to the next one.
_KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----(?:[A-Za-z0-9+/=\s:,\\]++|-(?!----))*+-----END \1PRIVATE KEY-----")
# Tokens known by their prefix: Slack, Stripe, GitLab, GitHub (fine-grained), Google, and signed JSON web tokens.
_TOKEN = re.compile(
    r"(?<![A-Za-z0-9_-])(?:xox[abeoprs]-[A-Za-z0-9-]{10,250}|[rs]k_live_[A-Za-z0-9]{16,250}|glpat-[A-Za-z0-9_-]{20,250}|github_pat_[A-Za-z0-9_]{22,250}"
    r"|AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,})"
)

# What the automaton looks for, and the pattern to try there.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access",
    "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked", "npm_": "checked",
    "-----begin ": "key_block",
    "xox": "token", "sk_live_": "token", "rk_live_": "token", "glpat-": "token", "github_pat_": "token", "aiza": "token", "eyj": "token",
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def passes_checksum(token: str) -> bool:
    """Whether the last six characters of a prefixed token are the CRC-32, in base 62, of those behind the prefix."""
    body, check = token[token.index("_") + 1 : -6], token[-6:]
    value = 0
    for c in check:
        value = 62 * value + _BASE62.index(c)
    return value == crc32(body.encode())


def _holds(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[1]) >= 6
    if kind == "access":
        return m.end() - m.start() >= 20
    return kind != "checked" or passes_checksum(m[0])


_ANCHORED = {"assign": _ASSIGNED, "access": _ACCESS, "checked": _CHECKED, "key_block": _KEY_BLOCK, "token": _TOKEN}


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text as kind, start and end (in characters, end exclusive), by place and then kind.

    Finds of one kind come from left to right without overlap. A match that is too
    short or fails its checksum is left out, and the search goes on behind it.
    """
    lowered = text.lower() if text.isascii() else text.translate(_LOWER)
    ends = dict.fromkeys(KINDS, 0)
    found = []
    for last, (size, kind) in _automaton().iter(lowered):
        start = last + 1 - size
        if start >= ends[kind] and (m := _ANCHORED[kind].match(text, start)):
            ends[kind] = m.end()
            if _holds(kind, m):
                found.append((start, KINDS.index(kind), m.end()))
    found += [(m.start(), KINDS.index("hex"), m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def tag_secrets(docs: DataFrame, text_column: str = "text", output: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets in each whole text, sorted by place.

    Places count characters (code points); the end is exclusive. NULL and empty
    texts have none. An existing column named ``output`` is replaced.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = ([dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py() or "")] for t in texts)
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn(output, find(F.col(text_column)))


def redact(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping secrets get one. NULL stays NULL."""

    @F.arrow_udf("string")
    def cover(texts: pa.Array) -> pa.Array:
        return pa.array((None if (text := t.as_py()) is None else _covered(text, mask) for t in texts), pa.string())

    return docs.withColumn(text_column, cover(F.col(text_column)))


def _covered(text: str, mask: str) -> str:
    out, end = [], 0
    for _, start, stop in find_secrets(text):
        if start >= end:
            out += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*out, text[end:]]) if out else text
