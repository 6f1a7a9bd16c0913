"""Text and date Column helpers (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ZWSP = "​"  # zero-width space, deleted from cells and names
NBSP = " "  # no-break space, turned into a plain space

# Cell texts that mean "no value" in published tables.
MISSING_MARKERS = ["", "N/A", "NA", "null"]



def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str, unicode: bool = False) -> Column:
    """Trim white space at both ends.

    The default trims spaces (Spark's ``trim``, the cheap native path);
    ``unicode=True`` also trims tabs, newlines and Unicode spaces.
    """
    if unicode:
        return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
    return F.trim(col_of(c))


def squash_ws(c: Column | str, unicode: bool = False) -> Column:
    """Make every run of white space one space, then trim."""
    if unicode:
        return strip_ws(F.regexp_replace(col_of(c), r"(?U)\s+", " "), unicode=True)
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))


def parse_month(c: Column | str) -> Column:
    """``MM/yyyy`` (month with or without a leading zero) to the month's first day.

    Anything else, including month 0 or 13, gives NULL rather than an error.
    """
    return F.try_to_date(F.trim(col_of(c)), "M/yyyy")


def month_text(c: Column | str) -> Column:
    """A date as the ``MM/yyyy`` text used by snapshot extracts."""
    return F.date_format(col_of(c), "MM/yyyy")


def visa_subclass(c: Column | str) -> Column:
    """``'subclass '`` plus the three digits in the text; NULL when absent."""
    digits = F.regexp_extract(col_of(c), r"(\d{3})", 1)
    return F.when(digits != "", F.concat(F.lit("subclass "), digits))


def leading_code(c: Column | str, width: int = 6) -> Column:
    """The leading ``width`` digits of the trimmed text; NULL when there are none."""
    code = F.regexp_extract(strip_ws(c), rf"^(\d{{{width}}})", 1)
    return F.when(code != "", code)


def months_between_whole(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (first-of-month dates)."""
    a, b = col_of(later), col_of(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def clean_cell(c: Column | str, nbsp: bool = True) -> Column:
    """Published-table cell cleaning: drop U+200B, optionally U+00A0 to space,
    runs of white space to one space, trim; missing markers become NULL."""
    text = col_of(c)
    text = F.translate(text, NBSP + ZWSP, " ") if nbsp else F.translate(text, ZWSP, "")
    text = squash_ws(text, unicode=True)
    return F.when(~text.isin(MISSING_MARKERS), text)


def whole_number(c: Column | str) -> Column:
    """Text with optional thousands commas to a bigint; NULL if not a number."""
    text = F.regexp_replace(strip_ws(c), ",", "")
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))


def wildcard_regex(pattern: str) -> str:
    """A ``*``/``?`` wildcard as an anchored, case-insensitive Java regex.

    Every character other than ``*`` and ``?`` stands for itself, so ``%``
    and ``_`` are literal.
    """
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?is)^" + "".join(parts) + "$"


def file_safe(c: Column | str) -> Column:
    """Slashes and backslashes to ``-``, spaces to ``_`` (for file names)."""
    return F.translate(col_of(c), "/\\ ", "--_")
