"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation and never calls into Python per
row. None of it depends on session settings such as the time zone or ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Surrounding white space is allowed and
# captured away; anything else ('NaN', '12,500', 'POA', '€2445') does not match.
PLAIN_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_value(text: str | Column) -> Column:
    """Parse uploaded price text into a double, NULL when it is not a plain number."""
    digits = F.regexp_extract(col(text), PLAIN_NUMBER, 1)
    return F.when(digits != "", digits.try_cast("double"))


def whole_number(text: str | Column) -> Column:
    """A whole number written in digits alone, with an optional sign; NULL for other text and what a bigint can't hold."""
    digits = F.regexp_extract(col(text), r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def has_price_text(text: str | Column) -> Column:
    """True when the trimmed text is not empty (it may still be unparseable)."""
    return F.regexp_replace(col(text), r"^\s+|\s+$", "") != ""


def blank_to_null(text: str | Column) -> Column:
    """Empty text becomes NULL; anything else, white space included, is kept as is."""
    c = col(text)
    return F.when(c != "", c)


def is_csv_key(key: str | Column) -> Column:
    """The object key ends in '.csv' in any letter case."""
    return F.lower(col(key)).endswith(".csv")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def end_of_day_utc(day: dt.date) -> dt.datetime:
    """First instant after ``day`` in UTC; rows landed before it landed by ``day``."""
    nxt = day + dt.timedelta(days=1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)


def landed_by(ts: str | Column, day: dt.date) -> Column:
    """``ts`` falls on or before ``day`` (UTC). A plain comparison, so it reaches the scan."""
    return col(ts) < F.lit(end_of_day_utc(day))


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def url_decode_plus(text: str | Column) -> Column:
    """Decode a URL-encoded object key: '+' is a space, %XX a UTF-8 byte.

    A '%' that is not followed by two hex digits is kept literally instead of
    failing the decoder, so a stray percent sign does not lose the key.
    """
    escaped = F.regexp_replace(col(text), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def pct_change(cur: str | Column, prev: str | Column) -> Column:
    """Percentage change of ``cur`` against ``prev``, rounded to two places.

    Rounds half away from zero by rounding ``r * 100`` to a whole number and
    dividing by 100 in doubles. NULL when either side is NULL or ``prev`` is 0;
    NaN propagates. A negative baseline flips the sign.
    """
    c, p = col(cur), col(prev)
    raw = F.try_divide(c - p, p) * 100
    return F.when(p != 0, F.round(raw * 100, 0) / 100)


def round2(x: str | Column) -> Column:
    return F.round(col(x) * 100, 0) / 100


def amount_text(x: str | Column) -> Column:
    """A number as plain text with exactly two decimals, no grouping or exponent."""
    return F.format_string("%.2f", round2(x))


def reaches(pct: str | Column, threshold: float) -> Column:
    """|pct| >= threshold; NULL and NaN never qualify."""
    p = col(pct)
    return ~F.isnan(p) & (F.abs(p) >= F.lit(float(threshold)))
