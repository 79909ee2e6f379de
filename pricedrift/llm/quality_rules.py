"""Quality rules: a table of thresholds on simple text measures, compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = r"[#*$%&|<>]+"
_PUNCTUATION = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"
WINDOW_WORDS = 8

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it was for on are with as be at this have from or by not but "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "le la les de des du un une et est en que qui dans pour par sur pas au avec ce il se "
    "el los las y una por con para del su al lo como más o pero sus"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` lies from ``least`` to ``most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Thresholds follow common web-text filters: the share of symbols, of function words, of repeated lines.
RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repetitive", "repeat_share", most=0.3),
    Rule("stuttering", "stutter_share", most=0.2),
    Rule("word_length", "mean_word_length", least=2, most=12),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("punctuation", "punctuation_share", most=0.1),
    Rule("few_stop_words", "stop_word_share", least=0.02),
    Rule("repeated_lines", "duplicate_line_share", most=0.3),
)


def _count(text: Column, runs: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, runs, ""))


def _repeated_words(hashes: Column) -> Column:
    """Words that stand in a window of eight words which occurs at least twice, by the words' hashes."""
    width = WINDOW_WORDS
    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(width)))
    )
    return F.when(F.size(hashes) >= width, windows).otherwise(F.array().cast("array<bigint>"))


def measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``measures``: a struct of counts and ratios of the whole text.

    Words are runs without ASCII white space. NULL and empty texts have no words;
    ratios of nothing are 0. Windows are compared by 64-bit hashes. No rows are
    moved: everything is computed in the row, in time proportional to the text
    (times a logarithm for texts that repeat themselves).
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.trim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_SPACE)) != "")

    # Each step is a column of its own, so that no step is computed twice.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("measures", "failed_rules")))
    step = docs.select(row.alias("row"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    step = step.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").alias("n_chars"),
        _count(F.col("text"), _SYMBOLS).cast("long").alias("n_symbols"),
        _count(F.col("text"), _PUNCTUATION).alias("n_punctuation"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    again = F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1))
    step = step.withColumns({"n_stutters": F.size(again), "windows": _repeated_words(F.col("hashes"))}).drop("hashes")
    sorted_windows = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn(
        "windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), sorted_windows)
    )
    same = lambda p, j: (F.get("windows", j - 1)["h"] == p["h"]) | (F.get("windows", j + 1)["h"] == p["h"])
    starts = F.filter(F.transform("windows", lambda p, j: F.when(same(p, j), p["i"])), lambda i: i.isNotNull())
    step = step.withColumn("windows", F.sort_array(starts))
    # Each repeated window adds the words that the one before it has not covered.
    added = F.transform("windows", lambda p, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(p - F.get("windows", j - 1), F.lit(WINDOW_WORDS))))
    step = step.withColumn("n_repeat_words", F.coalesce(F.aggregate(added, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))

    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return step.select(
        "row.*",
        F.struct(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            share("n_repeat_words", "n_words").alias("repeat_share"),
            share("n_stutters", "n_words").alias("stutter_share"),
            share("word_chars", "n_words").alias("mean_word_length"),
            share("n_symbols", "n_words").alias("symbols_per_word"),
            share("n_punctuation", "n_chars").alias("punctuation_share"),
            share("n_stop_words", "n_words").alias("stop_word_share"),
            share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        ).alias("measures"),
    )


def failed_rules(rules: tuple[Rule, ...] = RULES, measured: str = "measures") -> Column:
    """The names of the rules that a text breaks, in the order of the table."""
    broken = []
    for rule in rules:
        value = F.col(measured)[rule.measure]
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        broken.append(F.when(low | high, F.lit(rule.name)))
    return F.filter(F.array(*broken), lambda name: name.isNotNull())


def apply_rules(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``measures`` and ``failed_rules``; a text that should be kept fails none."""
    return measures(docs, text_column).withColumn("failed_rules", failed_rules(rules))
