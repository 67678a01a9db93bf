"""Parsing dates written in mixed layouts.

The layouts are told apart by their separators and digit counts, so at most
one matches a text. Each non-ISO layout is first rewritten into ISO order
(``y-M-d``) with ``regexp_replace``; the digit groups are then extracted once
at fixed positions, the calendar is checked explicitly (30 February is
rejected, not rolled over) and ``make_timestamp_ntz`` builds the value. The
expression stays small, so it compiles inside whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three digit groups (1-4, 1-2, 1-4 digits) split by '-', '/', '.' or one
# white-space character: the shape of a date written without a time of day.
DATE_LIKE_PATTERN = r"^\d{1,4}[-/.\s]\d{1,2}[-/.\s]\d{1,4}$"

_TIME = r" \d{1,2}:\d{1,2}:\d{1,2}"

# Parsing: y-M-d with or without a time of day, M/d/y, y/M/d and d.M.y
# (month-first before day-first); y has 4 digits, the other parts 1 or 2.
PARSE_REWRITES = (
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2"),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "$1-$2-$3"),
    (r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", "$3-$2-$1"),
)
PARSE_ISO = r"^\d{4}-\d{1,2}-\d{1,2}(" + _TIME + ")?$"

# Whole-column date check: the four date layouts, each optionally followed
# by a time of day.
CHECK_REWRITES = (
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})((?:" + _TIME + ")?)$", "$3-$1-$2$4"),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})((?:" + _TIME + ")?)$", "$1-$2-$3$4"),
    (r"^(\d{1,2})\.(\d{1,2})\.(\d{4})((?:" + _TIME + ")?)$", "$3-$2-$1$4"),
)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (a one-element
    ``transform``), so a costly sub-expression is never recomputed, even where
    Spark does not eliminate common subexpressions (filters)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _from_parts(p: Column) -> Column:
    def part(i: int) -> Column:
        return F.coalesce(F.try_element_at(p, F.lit(i)).cast("int"), F.lit(0))

    y, m, d = part(1), part(2), part(3)
    hh, mi, ss = part(4), part(5), part(6)
    month_ok = (y >= 1) & (m >= 1) & (m <= 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    valid = month_ok & (d >= 1) & (d <= last_day) & (hh <= 23) & (mi <= 59) & (ss <= 59)
    return F.when(F.coalesce(valid, F.lit(False)), F.make_timestamp_ntz(y, m, d, hh, mi, ss))


def _parse(c: Column, rewrites) -> Column:
    t = F.trim(c)
    for pattern, replacement in rewrites:
        t = F.regexp_replace(t, pattern, replacement)

    def on_text(s: Column) -> Column:
        return F.when(s.rlike(PARSE_ISO), _let(F.regexp_extract_all(s, F.lit(r"\d+"), 0), _from_parts))

    return _let(t, on_text)


def parse_mixed_timestamp(c: Column) -> Column:
    """Timestamp (without zone) of text in the supported layouts, else null."""
    return _parse(c, PARSE_REWRITES)


def parses_as_date(c: Column) -> Column:
    """True where the text is a date (optionally with a time) in a known layout."""
    return _parse(c, CHECK_REWRITES).isNotNull()
