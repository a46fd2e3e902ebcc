"""Column expressions for parsing raw feed lines.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and never ship a row to Python.  They are written to be total: a
malformed value yields null instead of raising, and the loaders decide what a
null means (drop the line, quarantine it, or fail the run).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only.  \A and \z anchor the
# whole string (Java's $ would also accept a trailing line terminator).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A patient id on the patient feed: ASCII digits only, no sign.
DIGITS_PATTERN = r"\A[0-9]+\z"
# A zero-padded ISO calendar date as text: YYYY-MM-DD.
PADDED_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Leading/trailing white space in the Unicode sense (Java's \s with UNICODE_CHARACTER_CLASS).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_field(line: Column | str, position: int) -> Column:
    """Field at a 1-based position of a comma-separated line, '' when the line is shorter.

    ``split_part`` scans the text once and allocates no array, so typing
    many fields of one line stays cheap even when Catalyst inlines the
    expression into several filters and projections.
    """
    if position == 1:
        # Everything before the first comma: exact for any line, no array.
        return F.substring_index(_col(line), ",", 1)
    return F.split_part(_col(line), F.lit(","), F.lit(position))


def present_field(text: Column | str, position: int, sep: str = ",") -> Column:
    """Field at a 1-based position of a text known to have at least that many fields.

    Two ``substring_index`` scans and no array, roughly twice as fast as
    ``split_part``; on a shorter text it would return the last field, so it
    is only for values that already passed a field-count check.
    """
    t = _col(text)
    head = F.substring_index(t, sep, position)
    return head if position == 1 else F.substring_index(head, sep, -1)


def field_count(line: Column | str) -> Column:
    """Number of comma-separated fields, counting empty and trailing ones (a blank line has 1)."""
    t = _col(line)
    return F.length(t) - F.length(F.replace(t, F.lit(","), F.lit(""))) + 1


def strict_int(text: Column | str) -> Column:
    """Parse an optionally signed ASCII-digit integer within 32 bits, else null.

    ``try_cast`` alone would trim spaces and accept other forms, so the
    pattern guard comes first; values outside the int range become null.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_digits(text: Column | str) -> Column:
    """True when the text is one or more ASCII digits (no sign, no spaces)."""
    return F.coalesce(_col(text).rlike(DIGITS_PATTERN), F.lit(False))


def date_part(date_text: Column | str, n: int) -> Column:
    """The n-th '-'-separated part of a date text, '' when missing."""
    return F.split_part(_col(date_text), F.lit("-"), F.lit(n))


def year_month(date_text: Column | str) -> Column:
    """The date text before its second '-', exactly as written (2024-3 stays 2024-3)."""
    return F.substring_index(_col(date_text), "-", 2)


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: 12 * year + month - 1, so consecutive months differ by 1 (64-bit: any 32-bit year fits)."""
    return _col(year).cast("long") * 12 + _col(month) - 1


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The Gregorian date for integer parts, or null when they name no real date."""
    y, m, d = _col(year), _col(month), _col(day)
    in_range = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    month_length = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(in_range, F.when(d <= month_length, F.make_date(y, m, d)))


def folded_text(text: Column | str) -> Column:
    """The text without outer white space, in lower case, so that forms differing only by those are equal."""
    return F.lower(F.regexp_replace(_col(text), EDGE_SPACE_PATTERN, ""))
