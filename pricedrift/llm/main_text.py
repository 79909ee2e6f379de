"""The main text of web pages, without the page around it.

Blocks of text give points to the elements that hold them, for their length and
commas; links take points away. The element with the most points is the article,
together with those of its neighbours that are not mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content of their own.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article.
_NOT_TEXT = frozenset(
    "aside audio button canvas dialog footer form head header iframe menu nav noscript object select svg template video".split()
)
# Elements whose content is not markup.
_RAW = "script|style|textarea|title|xmp"
# Words in class names, ids and roles of page furniture.
_FURNITURE = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "paywall popup promo promoted promotion recommended related search share sharing sidebar social sponsor sponsored subscribe "
    "subscription toolbar widget".split()
)
# Those for text by others than the author, which reads like prose too.
_BY_OTHERS = frozenset(
    "ad ads advert advertisement adverts advertising comment comments consent cookie cookies disqus gdpr promoted sponsor sponsored".split()
)
_NEVER_FURNITURE = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An unlinked stretch of so many characters is prose.
_PROSE = 80
# An open element of the first kind ends where one of the second begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_TOKEN = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<({_RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?=>|\Z)|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _furniture(tag: str, attributes: str, in_article: Callable[[], bool]) -> str:
    """Whether an element is page furniture: "yes", "" for no, or "linked" or "short" if it is when its content is so.

    Ids are often made from headings, so a section on related work or a notice
    period has a name like those of furniture. In an article its content decides.
    """
    if tag in _NOT_TEXT:
        return "yes"
    if not attributes or tag in _NEVER_FURNITURE:
        return ""
    if _HIDDEN.search(attributes):
        return "yes"
    doubt = ""
    for attribute, *values in _NAMES.findall(attributes):
        by_id = attribute.lower() == "id"
        if by_id and (tag in _HEADINGS or tag == "p"):
            continue
        for name in "".join(values).split():
            words = [w.lower() for w in _WORDS.findall(name)]
            # "has-sidebar" tells about the page, "comment-list" what the element is.
            if not words or words[0] in ("has", "with", "no", "without") or not (said := {words[0], words[-1]} & _FURNITURE):
                continue
            if attribute.lower() == "role" or not in_article() or (said & _BY_OTHERS and not (by_id and tag == "section")):
                return "yes"
            from_heading = by_id and (tag == "section" or not _FURNITURE.issuperset(words))
            doubt = doubt or "linked" if from_heading or tag in _HEADINGS else "short"
    return doubt


class _Page:
    """The elements of a page by number, 0 being the root, and its blocks of text outside page furniture."""

    def __init__(self, html: str):
        self.parent, self.tag = [0], [""]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        doubtful: dict[int, str] = {}  # elements that are furniture if their content is linked or short
        open_elements, text, linked, in_link = [0], [], [], False
        furniture = 0  # open elements from the outermost furniture inwards
        end = 0

        def close_block() -> None:
            if text:
                joined = " ".join("".join(text).split())
                if joined:
                    self.blocks.append((open_elements[-1], joined, min(len(joined), len(" ".join("".join(linked).split())))))
                text.clear()
                linked.clear()

        def close(depth: int) -> None:
            nonlocal furniture
            del open_elements[depth:]
            furniture = furniture if furniture < depth else 0

        def add(raw: str) -> None:
            if raw and not furniture:
                text.append(raw := unescape(raw))
                if in_link:
                    linked.append(raw)

        def in_article() -> bool:
            return any(self.tag[e] in ("article", "main") for e in open_elements)

        for m in _TOKEN.finditer(html):
            add(html[end : m.start()])
            end = m.end()
            if not m[3]:
                continue
            tag = m[3].lower()
            if tag == "a":
                in_link = not m[2]
            if tag == "br":
                add(" ")
            elif tag == "hr":
                close_block()
            if tag in _VOID:
                continue
            if m[2]:
                if tag in _BLOCKS:
                    close_block()
                depth = next((i for i in range(len(open_elements) - 1, 0, -1) if self.tag[open_elements[i]] == tag), 0)
                if depth:
                    close(depth)
                continue
            doubt = _furniture(tag, m[4], in_article)
            if doubt in ("linked", "short") and tag not in _BLOCKS:
                # Words within a sentence belong to it.
                doubt = "yes" if doubt == "short" and (tag == "a" or self.tag[open_elements[-1]] not in _HEADINGS | {"p"}) else ""
            junk = doubt == "yes"
            if tag in _BLOCKS:
                close_block()
                in_link = False
                if self.tag[open_elements[-1]] == "p" or tag in _ENDS.get(self.tag[open_elements[-1]], ()):
                    close(len(open_elements) - 1)
            if tag in _BLOCKS or junk:
                self.parent.append(open_elements[-1])
                self.tag.append(tag)
                open_elements.append(len(self.tag) - 1)
                if doubt and not junk:
                    doubtful[open_elements[-1]] = doubt
                furniture = furniture or (len(open_elements) - 1) * junk
        add(html[end:])
        close_block()
        if doubtful:
            self._drop_furniture(doubtful)

    def _drop_furniture(self, doubtful: dict[int, str]) -> None:
        """Leave out the blocks of those doubtful elements whose content is mostly links or, where that tells, has no prose."""
        inside = [[e for e in (element, *self.ancestors(element)) if e in doubtful] for element, _, _ in self.blocks]
        length, links, prose = Counter(), Counter(), set()
        for (_, text, linked), elements in zip(self.blocks, inside, strict=True):
            for e in elements:
                length[e] += len(text)
                links[e] += linked
                if len(text) - linked >= _PROSE:
                    prose.add(e)
        junk = {e for e in length if 2 * links[e] > length[e] or (doubtful[e] == "short" and e not in prose)}
        self.blocks = [block for block, elements in zip(self.blocks, inside, strict=True) if junk.isdisjoint(elements)]

    def ancestors(self, element: int):
        while element:
            element = self.parent[element]
            yield element


def _points(text: str, linked: int) -> float:
    """What a block is worth: longer text with more commas is prose; linked text is not."""
    commas = text.count(",") + text.count("，") + text.count("、")
    return (0.1 + (len(text) >= 25) + commas + min(len(text) / 100, 3)) * (1 - linked / len(text))


def extract_text(html: str) -> str:
    """The blocks of a page's article in page order, two line breaks between them; empty if there are none."""
    page = _Page(html)
    score = [0.0] * len(page.tag)
    length, links = [0] * len(page.tag), [0] * len(page.tag)
    holder = []
    for element, text, linked in page.blocks:
        # Headings, paragraphs and list items are blocks themselves; what holds them is the container.
        holder.append(page.parent[element] if page.tag[element] in _HEADINGS | {"p", "pre", "li"} else element)
        points = _points(text, linked)
        for level, above in enumerate([holder[-1], *page.ancestors(holder[-1])]):
            if level < 6:
                score[above] += points / (1, 2, 6, 9, 12, 15)[level]
            length[above] += len(text)
            links[above] += linked
    if not page.blocks:
        return ""
    score = [s * (1 - links[i] / length[i]) if length[i] else 0.0 for i, s in enumerate(score)]
    best = max(range(len(score)), key=lambda i: (score[i], i))
    # An article's sections belong together.
    best = next((e for e in page.ancestors(best) if page.tag[e] == "article"), best) if page.tag[best] != "article" else best
    kept, around = {best}, set()
    if page.tag[best] not in ("article", "main", "body", ""):
        # What stands beside it belongs to it, however short, unless it is mostly links; in <main> at every level.
        above = list(page.ancestors(best))
        main = next((level for level, e in enumerate(above) if page.tag[e] == "main"), 0)
        around = set(above[: main + 1])
        on_path = {best, *around}
        kept |= {
            i for i in range(1, len(score))
            if page.parent[i] in around and i not in on_path and (2 * links[i] <= length[i] or page.tag[i] in _HEADINGS or page.tag[i] == "p")
        }
    inside = [False] * len(page.tag)
    for i in range(len(page.tag)):  # parents come before their children
        inside[i] = i in kept or (i > 0 and inside[page.parent[i]])
    return "\n\n".join(text for element, text, linked in page.blocks if inside[element] or (element in around and 2 * linked <= len(text)))


def extract_pages(pages: DataFrame, html_column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in a column ``output``, which replaces one of that name.

    NULL and empty pages, and those without any text outside menus and the like,
    give an empty text. Markup need not be valid or complete.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((extract_text(p.as_py() or "") for p in pages), pa.string())

    return pages.withColumn(output, extract(F.col(html_column)))
