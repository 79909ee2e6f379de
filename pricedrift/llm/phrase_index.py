"""A positional inverted index of a corpus, and the search for test passages in it.

The index is a table of postings: term, document and word position. A phrase is
found by intersecting the postings of its rarest terms, each moved back by the
term's offset, and then comparing the remaining words. A proximity search lets
every word stand a few places off. Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedrift.sources.summary_store import work_table

WINDOW_WORDS = 10
# Rarest terms of a window whose postings are intersected before its words are compared.
RAREST_TERMS = 2

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _written_words(text: Column) -> Column:
    """The words of a text as written: runs of digits, letters and non-ASCII characters. NULL has none."""
    trimmed = F.regexp_replace(text, "^" + _NO_WORD, "")
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _NO_WORD))


def _lower(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other characters unchanged."""
    # lower() is much faster and does the same unless there are non-ASCII letters.
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _UPPER.lower()))


def index_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased. NULL has none."""
    return F.transform(F.filter(_written_words(text), lambda w: w != ""), _lower)


def build_index(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term``, ``doc``, ``position`` of every word of ``texts`` (``doc``, ``text``) listed in ``terms``.

    Stored in the shared work folder. Restricting the terms to those that will be
    searched keeps the index small; it never drops a posting of a listed term.
    """
    words = texts.select("doc", F.posexplode(_written_words(F.col("text"))).alias("position", "word"))
    words = words.where("word != ''").select("doc", "position", _lower(F.col("word")).alias("term"))
    return work_table(words.join(terms.select("term").distinct(), "term").select("term", "doc", "position"), "postings")


def _phrases(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct (id, word sequence) pairs, keyed by ``phrase``; texts without words are left out."""
    words = items.select(F.col(id_column).alias("item_id"), index_words(F.col(text_column)).alias("words"))
    words = words.where(F.size("words") > 0).distinct()
    return work_table(words.select(F.xxhash64("item_id", "words").alias("phrase"), "item_id", "words"), "phrases")


def _anchors(phrases: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """Per phrase, the rarest terms of each of its windows, with their offsets and how many a window needs.

    A window with a term that occurs nowhere cannot occur and has no anchors.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    terms = phrases.select("phrase", F.size("words").alias("n"), F.posexplode("words").alias("offset", "term"))
    terms = terms.join(counts, "term", "left")
    start = F.explode(
        F.sequence(F.greatest(F.lit(0), F.col("offset") - (window - 1)), F.greatest(F.lit(0), F.least("offset", F.col("n") - window)))
    )
    windows = terms.select("phrase", "offset", "term", "postings", start.alias("start")).groupBy("phrase", "start").agg(
        F.sort_array(F.collect_list(F.struct("postings", "offset", "term"))).alias("terms")
    )
    # NULL counts sort first: such a window has a term without postings.
    possible = windows.where(F.col("terms")[0]["postings"].isNotNull())
    rarest = possible.select("phrase", F.slice("terms", 1, RAREST_TERMS).alias("terms"))
    needed = rarest.groupBy("phrase").agg(F.min(F.size("terms")).alias("needed"))
    chosen = rarest.select("phrase", F.explode("terms").alias("t")).select("phrase", "t.offset", "t.term").distinct()
    return work_table(chosen.join(needed, "phrase"), "anchors")


def phrase_candidates(phrases: DataFrame, index: DataFrame, window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Where windows of the phrases may occur: ``doc``, ``phrase`` and ``shifts``, possible positions of the phrase's first word.

    Words may stand up to ``slack`` places before or after their place in the phrase.
    """
    anchors = _anchors(phrases, index, window)
    aligned = index.join(anchors, "term").select("doc", "phrase", "needed", (F.col("position") - F.col("offset")).alias("shift"))
    if slack:
        # Dealt by phrase and document before they multiply, so that only the postings themselves are shuffled.
        aligned = aligned.repartition("doc", "phrase").withColumn("shift", F.explode(F.sequence(F.col("shift") - slack, F.col("shift") + slack)))
    met = aligned.groupBy("doc", "phrase", "shift").agg(F.count("*").alias("met"), F.first("needed").alias("needed"))
    return met.where("met >= needed").groupBy("doc", "phrase").agg(F.collect_list("shift").alias("shifts"))


def phrase_hits(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """``docs`` with a struct ``overlap``: the words of each document that stand in a verbatim window of a test item.

    It holds ``n_words``, ``hits`` (positions of words inside any occurrence,
    sorted), ``items`` (ids of the items found, sorted as text) and
    ``near_items``. These are the items of which a window occurs with each word at
    most ``slack`` places off, which finds passages with inserted or swapped words;
    without slack they are the same as ``items``. A window is
    ``window`` consecutive item words; a shorter item is one window as a whole.
    Texts that are NULL or have no words hit nothing, items without words are
    ignored, and an item with a NULL id marks hits but is not listed. Without
    documents there are no rows, without items no hits. An existing column
    ``overlap`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "overlap")).alias("row"), text.alias("text"))
    # Rows that repeat an id are told apart by their texts.
    rows = rows.withColumn("doc", F.xxhash64(f"row.{id_column}", "text"))
    texts = docs.select(F.xxhash64(F.col(id_column), text).alias("doc"), text.alias("text"))
    phrases = _phrases(items, item_column, item_text_column)
    index = build_index(texts, phrases.select(F.explode("words").alias("term")))
    found = phrase_candidates(phrases, index, window, slack).join(phrases, "phrase")
    found = found.groupBy("doc").agg(F.collect_list(F.struct("shifts", "item_id", F.col("words").alias("item"))).alias("found"))
    found = work_table(found, "phrase-candidates")

    # Always joined by sorting: it shuffles each text once, whatever the number of finds.
    read = rows.join(found.hint("merge"), "doc", "left").select("row", "found", _written_words(F.col("text")).alias("words"))
    read = read.select(
        "row",
        "found",
        (F.size("words") - F.when(F.get("words", F.size("words") - 1) == "", 1).otherwise(0)).alias("n_words"),
        F.when(F.col("found").isNotNull(), F.transform("words", _lower)).alias("words"),
    )

    def verbatim(item: Column, shift: Column) -> Column:
        """Positions of the words of all windows that occur where the item would start at ``shift``."""
        width = F.least(F.lit(window), F.size(item))
        starts = F.filter(
            F.sequence(F.lit(0), F.size(item) - width),
            lambda s: F.when(shift + s < 0, False).otherwise(F.slice("words", shift + s + 1, width) == F.slice(item, s + 1, width)),
        )
        return F.flatten(F.transform(starts, lambda s: F.sequence(shift + s, shift + s + width - 1)))

    def nearby(item: Column, shift: Column) -> Column:
        """Whether all words of some window stand at most ``slack`` places from where they would be."""

        def mark(word: Column, i: Column) -> Column:
            first, last = F.greatest(shift + i - slack, F.lit(0)), shift + i + slack
            around = F.slice("words", first + 1, F.greatest(last - first + 1, F.lit(0)))
            return F.when(F.array_contains(around, word), "+").otherwise("-")

        return F.array_join(F.transform(item, mark), "").contains(F.repeat(F.lit("+"), F.least(F.lit(window), F.size(item))))

    def occurrences(c: Column) -> Column:
        """The found phrase with the positions of the words of all its windows that occur."""
        positions = F.array_distinct(F.flatten(F.transform(c["shifts"], lambda shift: verbatim(c["item"], shift))))
        near = F.exists(c["shifts"], lambda shift: nearby(c["item"], shift)) if slack else F.size(positions) > 0
        return F.struct(c["item_id"].cast("string").alias("item_id"), positions.alias("positions"), near.alias("near"))

    met = F.filter(F.transform("found", occurrences), lambda m: m["near"])
    matched = read.select(
        "row", "n_words", F.coalesce(met, F.array().cast("array<struct<item_id:string,positions:array<int>,near:boolean>>")).alias("met")
    )
    ids = lambda found: F.array_sort(F.array_distinct(F.array_compact(F.transform(found, lambda m: m["item_id"]))))
    return matched.select(
        "row.*",
        F.struct(
            "n_words",
            F.array_sort(F.array_distinct(F.flatten("met.positions"))).alias("hits"),
            ids(F.filter("met", lambda m: F.size(m["positions"]) > 0)).alias("items"),
            ids(F.col("met")).alias("near_items"),
        ).alias("overlap"),
    )
