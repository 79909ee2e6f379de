"""License notices in text, found by patience alignment with known ones.

Words that occur once in a template and once in a stretch of text anchor it; the
longest run of anchors in the same order holds, and the gaps between them are
aligned in the same way. The share of a template's words that align is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short notices by which texts and files declare their license. A word marked with ! must be there.
NOTICES = {
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "gpl": "This program is free software you can redistribute it and or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation",
    "apache-2": "Licensed under the Apache License Version !2.0",
    "mit": "under the MIT License",
    "mit-grant": "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the Software without restriction",
    "bsd": "Redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License v. !2.0",
    "reserved": "All rights reserved",
}
_CC = {"by": "!Attribution", "by-sa": "!Attribution !ShareAlike", "by-nc": "!Attribution !NonCommercial", "by-nd": "!Attribution !NoDerivatives",
       "by-nc-sa": "!Attribution !NonCommercial !ShareAlike", "by-nc-nd": "!Attribution !NonCommercial !NoDerivatives"}
_GNU = {"gpl": ("", ("1", "2", "3")), "lgpl": ("!Lesser", ("2.1", "3")), "agpl": ("!Affero", ("3",))}
# Read as a resource, so that the package also works from a zip file.
_TEXTS = files("pricedrift.llm") / "license_texts"

_WORD = re.compile(r"(!?)([^\W_]+)")


@dataclass(frozen=True)
class Template:
    name: str
    words: tuple[str, ...]
    required: frozenset[int]


def _marked(version: str) -> str:
    return " ".join(f"!{part}" for part in version.split("."))


@lru_cache(maxsize=1)
def known_licenses() -> tuple[tuple[str, str], ...]:
    """Names and wordings of all known notices, by license and version, and of whole license texts."""
    out = list(NOTICES.items())
    for kind, spelled in _CC.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"cc-{kind}" if version == "4.0" else f"cc-{kind}-{version}"
            out.append((name, f"licensed under CC {_marked(kind.replace('-', '.'))} {_marked(version)}"))
            out.append((name, f"under Creative Commons {spelled} {_marked(version)} License"))
    for kind, (word, versions) in _GNU.items():
        full = f"GNU {word} General Public License"
        grant = NOTICES["gpl"].replace("GNU General Public License", full)
        out += [(kind, f"licensed under the {full}"), (kind, grant)]
        for version in versions:
            v = _marked(version)
            out += [(f"{kind}-{version}", f"{start} {v}") for start in (f"licensed under the {full} version", f"{grant} either version", f"{grant} version")]
            first, *rest = version.split(".")
            out.append((f"{kind}-{version}", f"licensed under the {full} !v{first} {_marked('.'.join(rest)) if rest else ''}"))
            out.append((f"{kind}-{version}", f"licensed under the GNU !{kind} !v{first} {_marked('.'.join(rest)) if rest else ''}"))
            out.append((f"{kind}-{version}", f"licensed under !{kind}v{first} {_marked('.'.join(rest)) if rest else ''}"))
    found = sorted((path.name, path) for path in _TEXTS.iterdir() if path.name.endswith(".txt"))
    texts = {name.removesuffix(".txt"): path.read_text(encoding="utf-8").replace("!", " ") for name, path in found}
    # The Affero license is version 3 of the general one but for its name and a section.
    texts["agpl-3"] = texts["gpl-3"].replace("GNU GENERAL", "GNU !AFFERO GENERAL", 1)
    return (*out, *texts.items())


@lru_cache(maxsize=8)
def _templates(notices: tuple[tuple[str, str], ...]) -> tuple[tuple[Template, ...], frozenset[str]]:
    """The templates and all their words."""
    out = []
    for name, text in notices:
        found = _WORD.findall(text.lower())
        out.append(Template(name, tuple(word for _, word in found), frozenset(i for i, (mark, _) in enumerate(found) if mark)))
    return tuple(out), frozenset(w for t in out for w in t.words)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first number, in which the second rises too (patience sorting)."""
    tops, piles, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(b)
            piles.append(i)
        else:
            tops[pile], piles[pile] = b, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: list[str] | tuple[str, ...], b: list[str] | tuple[str, ...]) -> list[tuple[int, int]]:
    """Positions of words of ``a`` and ``b`` that belong together, rising in both."""
    found, stack = [], [(0, len(a), 0, len(b))]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _longest_rising([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        for i, j in anchors:
            found.append((i, j))
            stack.append((a0, i, b0, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            stack.append((a0, a1, b0, b1))
    return sorted(found)


def _stretches(template: Template, places: dict[str, list[int]], least: float) -> list[tuple[int, int]]:
    """Parts of a text that may each hold a copy of the template, given where each of its words stands.

    A copy lacks few words, so it has one of the rarest few; their places tell where it would begin.
    """
    size = len(template.words)
    lacking = int(size * (1 - least) + 1e-9)
    rarest = sorted(range(size), key=lambda i: len(places.get(template.words[i], ())))[: lacking + 1]
    slack = lacking + 1
    begins = sorted({at - i for i in rarest for at in places.get(template.words[i], ())})
    out = []
    for begin in begins:
        if not out or begin > out[-1] + slack // 2:
            out.append(begin)
    return [(max(0, b - slack), b + size + slack) for b in out]


def find_licenses(text: str, notices: tuple[tuple[str, str], ...] | None = None, least: float = 0.85) -> list[tuple[str, float, int, int]]:
    """License notices and whole license texts covered by ``least`` or more: name, coverage, and the characters from the first to the last aligned word.

    Sorted by place. Of notices that overlap, the one with most aligned words counts.
    """
    templates, known = _templates(notices or known_licenses())
    tokens = [m.span(2) for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in tokens]
    places: defaultdict[str, list[int]] = defaultdict(list)
    for i, w in enumerate(words):
        if w in known:
            places[w].append(i)
    found = []
    for template in templates:
        # Words that are not in the text cannot align, so this leaves out no notice.
        if len(words) < least * len(template.words) or not all(template.words[i] in places for i in template.required):
            continue
        if sum(w in places for w in template.words) < least * len(template.words):
            continue
        for a, b in _stretches(template, places, least):
            pairs = align(template.words, words[a:b])
            if len(pairs) >= least * len(template.words) and template.required.issubset(i for i, _ in pairs):
                first, last = a + pairs[0][1], a + pairs[-1][1]
                found.append((len(pairs), template.name, len(pairs) / len(template.words), tokens[first][0], tokens[last][1]))
    chosen = []
    for _, *notice in sorted(found, key=lambda f: (-f[0], f[3], f[1])):
        at = bisect_left(chosen, notice[2], key=lambda c: c[2])
        free = (not at or chosen[at - 1][3] <= notice[2]) and (at == len(chosen) or chosen[at][2] >= notice[3])
        if free:
            chosen.insert(at, tuple(notice))
    return chosen


FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def tag_licenses(docs: DataFrame, text_column: str = "text", output: str = "licenses") -> DataFrame:
    """``docs`` with a column of the license notices in each whole text, by place.

    Places count characters; the end is exclusive. NULL and empty texts have
    none. An existing column named ``output`` is replaced.
    """

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        fields = ("license", "coverage", "start", "end")
        rows = ([dict(zip(fields, f, strict=True)) for f in find_licenses(t.as_py() or "")] for t in texts)
        kinds = [("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct(kinds)))

    return docs.withColumn(output, find(F.col(text_column)))
