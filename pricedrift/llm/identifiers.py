"""Personal identifiers in text, also disguised ones, with their exact places in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found as
written. Disguised ones (``jo [at] mail [dot] com``, look-alike letters, digits
spelled out) are found in a normalised copy: a transducer rewrites the disguises
and remembers where each written character came from, so that every find maps
back to the characters of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is entered at its start only, which keeps the search linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    """From each @ to the left and right; the same spans as a search from left to right."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield m.span()


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (_emails, _ips, _cards, _phones), strict=True))

# English digit words.
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

# Cyrillic and Greek letters, each with the Latin letter that it looks like.
LOOKALIKES = dict(
    pair.split("=")
    for pair in (
        "а=a с=c ԁ=d е=e һ=h і=i ј=j ӏ=l о=o р=p ѕ=s у=y х=x "
        "А=A В=B С=C Е=E Н=H І=I Ј=J К=K М=M О=O Р=P Ѕ=S Т=T У=Y Х=X "
        "α=a ο=o Α=A Β=B Ε=E Ζ=Z Η=H Ι=I Κ=K Μ=M Ν=N Ο=O Ρ=P Τ=T Υ=Y Χ=X"
    ).split()
)

# Invisible characters; full-width forms, circled and mathematical letters and digits.
_INVISIBLE = "\u00ad\u200b-\u200d\u2060\ufeff"
_STYLED = "\uff01-\uff5e\u2460-\u2468\U0001d400-\U0001d7ff"
_DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"

# What the transducer rewrites. Each alternative begins with a fixed character or class.
_DISGUISE = re.compile(
    rf"(?P<invisible>[{_INVISIBLE}]+)|(?P<lookalike>[{''.join(LOOKALIKES)}])|(?P<styled>[{_STYLED}])"
    r"|(?P<at>(?:(?<!\s)\s{1,3})?[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}|(?<!\s)\s{1,3}at\s{1,3}(?=[a-z0-9-]+\s{0,3}(?:\s|[\[({<]\s{0,3})dot\b))"
    r"|(?P<dot>(?:(?<!\s)\s{1,3})?[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}|(?<!\s)\s{1,3}dot\s{1,3}(?=[a-z0-9]))"
    rf"|(?P<plus>\bplus\s{{1,3}}(?={_DIGIT_WORD}\b|[0-9]))"
    rf"|(?P<digit>\b{_DIGIT_WORD}\b)(?:[\s-]{{1,3}}(?=(?:{_DIGIT_WORD}|[0-9])\b))?",
    re.IGNORECASE,
)

# Whether a text can hold a disguise at all: cheap, and never wrong in saying no, as it has what each alternative above needs.
_HINTS = re.compile(
    rf"[{_INVISIBLE}{''.join(LOOKALIKES)}{_STYLED}]|[\[({{<]\s{{0,3}}(?:at|dot|[@.])\s{{0,3}}[\])}}>]|[\s\[({{<]dot\b|plus\s{{1,3}}(?:{_DIGIT_WORD}\b|[0-9])|{_DIGIT_WORD}\b",
    re.IGNORECASE,
)


class Normalised:
    """A text with disguises rewritten; ``source`` maps a span of it back to the characters it came from."""

    def __init__(self, text: str):
        pieces, self._at, self._from = [], [], []
        size = end = 0

        def add(piece: str, start: int, stop: int, rewritten: bool) -> None:
            nonlocal size
            if piece:
                pieces.append(piece)
                self._at.append(size)
                self._from.append((start, stop, rewritten))
                size += len(piece)

        for m in _DISGUISE.finditer(text):
            add(text[end : m.start()], end, m.start(), False)
            add(self._plain(m), *m.span(), True)
            end = m.end()
        add(text[end:], end, len(text), False)
        self.text = "".join(pieces)

    @staticmethod
    def _plain(m: re.Match) -> str:
        kind, found = m.lastgroup, m[0]
        if kind == "lookalike":
            return LOOKALIKES.get(found, found)
        if kind == "styled":
            return unicodedata.normalize("NFKC", found)
        if kind == "digit":
            return DIGIT_WORDS[m["digit"].lower()]
        return {"invisible": "", "at": "@", "dot": ".", "plus": "+"}[kind]

    def source(self, start: int, end: int) -> tuple[Span, bool]:
        """The source span of ``start`` to ``end``, and whether anything in it was rewritten."""
        first, last = bisect_right(self._at, start) - 1, bisect_right(self._at, end - 1) - 1
        begin, _, begun = self._from[first]
        stop_from, stop, stopped = self._from[last]
        begin = begin if begun else begin + start - self._at[first]
        stop = stop if stopped else stop_from + end - self._at[last]
        return (begin, stop), begun or stopped or last > first


def find_identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text by kind and place: kind, start, end (in characters, end exclusive) and whether disguised.

    Finds as written come from left to right without overlap; disguised ones are
    added where they do not overlap those of their kind.
    """
    found = {kind: [(*span, False) for span in find(text)] for kind, find in FINDERS.items()}
    if _HINTS.search(text):
        normalised = Normalised(text)
        for kind, find in FINDERS.items():
            plain, added = found[kind], []
            starts = [s for s, _, _ in plain]
            for span in find(normalised.text):
                (start, end), rewritten = normalised.source(*span)
                before = bisect_right(starts, end - 1) - 1
                if rewritten and (before < 0 or plain[before][1] <= start):
                    added.append((start, end, True))
            found[kind] = plain + added
    return [(kind, *span) for kind in KINDS for span in sorted(found[kind])]


SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"


def tag_identifiers(docs: DataFrame, text_column: str = "text", output: str = "identifiers") -> DataFrame:
    """``docs`` with a column of the personal identifiers in each whole text, sorted by kind and place.

    Places count characters (code points); the end is exclusive. NULL and empty
    texts have none. An existing column named ``output`` is replaced.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        fields = ("kind", "start", "end", "disguised")
        rows = ([dict(zip(fields, s, strict=True)) for s in find_identifiers(t.as_py() or "")] for t in texts)
        kinds = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]
        return pa.array(rows, pa.list_(pa.struct(kinds)))

    return docs.withColumn(output, find(F.col(text_column)))
