"""Parsing numbers out of text, strictly.

``try_cast('double')`` also accepts ``1d``, ``5f`` and ``0x1p3``; the patterns
below admit only plain decimal numbers, so parsing matches what a user sees.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional point and fraction (or point and
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optional sign and digits.
LONG_PATTERN = r"^[+-]?[0-9]+$"
# Non-finite spellings accepted as doubles, in any case.
NON_FINITE_PATTERN = r"^(?i)[+-]?(inf|infinity|nan)$"


def is_decimal_text(c: Column) -> Column:
    """True where the (already trimmed) text is a plain decimal number."""
    return c.rlike(DECIMAL_PATTERN)


def is_long_text(c: Column) -> Column:
    """True where the text is an optional sign and digits within 64 bits."""
    return c.rlike(LONG_PATTERN) & c.try_cast("long").isNotNull()


def parse_plain_number(c: Column, allow_non_finite: bool = False) -> Column:
    """Double value of a plain decimal number after trimming, else null."""
    t = F.trim(c)
    ok = is_decimal_text(t)
    if allow_non_finite:
        ok = ok | t.rlike(NON_FINITE_PATTERN)
        t = F.regexp_replace(t, r"(?i)infinity$", "inf")
        t = F.regexp_replace(t, r"(?i)inf$", "Infinity")
        t = F.regexp_replace(t, r"(?i)nan$", "NaN")
    return F.when(ok, t.try_cast("double"))


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def format_double(c: Column) -> Column:
    """Shortest round-trip text of a double with at least one digit after the
    point, switching to exponent form (``1e+16``, ``1.5e-05``) outside
    1e-4 <= |x| < 1e16; infinities are ``inf`` and ``-inf``, NaN is ``nan``.

    Spark prints the shortest digits too, but in Java's layout (``1.2E7``);
    this rewrites them into the common positional layout."""
    s = c.cast("string")
    mant = F.regexp_extract(s, r"^(-?[0-9.]+)E(-?[0-9]+)$", 1)
    exp = F.regexp_extract(s, r"^(-?[0-9.]+)E(-?[0-9]+)$", 2).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    neg = F.when(digits.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(digits, "^-", "")
    # Java writes d.dddE<exp>: the point sits after the first digit.
    point = exp + 1
    ndig = F.length(digits)
    int_part = F.when(point >= ndig, F.concat(digits, F.repeat(F.lit("0"), point - ndig))).otherwise(F.substring(digits, 1, point))
    frac_part = F.when(point >= ndig, F.lit("0")).otherwise(F.substring(digits, point + 1, 1000))
    pos_text = F.concat(neg, int_part, F.lit("."), frac_part)
    # Exponent form: mantissa without a trailing ".0", two-digit exponent.
    sci_mant = F.regexp_replace(mant, r"\.0$", "")
    sci = F.concat(
        sci_mant,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    small_positional = F.concat(
        neg,
        F.lit("0."),
        F.repeat(F.lit("0"), -exp - 1),
        F.regexp_replace(digits, "0+$", ""),
    )
    has_exp = s.contains("E")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when(~has_exp, s)
        .when((exp >= 16) | (exp < -4), sci)
        .when(exp < 0, small_positional)
        .otherwise(pos_text)
    )
