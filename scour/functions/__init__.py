"""Column-expression helpers shared by the operators (all JVM-side)."""

from scour.functions.rounding import round_half_even, round_half_up
from scour.functions.nulls import NULL_TOKENS, null_token_free, nan_free
from scour.functions.numbers import (
    parse_plain_number,
    is_long_text,
    is_decimal_text,
    is_finite,
)
from scour.functions.dates import parse_mixed_timestamp, DATE_LIKE_PATTERN

__all__ = [
    "round_half_even",
    "round_half_up",
    "NULL_TOKENS",
    "null_token_free",
    "nan_free",
    "parse_plain_number",
    "is_long_text",
    "is_decimal_text",
    "is_finite",
    "parse_mixed_timestamp",
    "DATE_LIKE_PATTERN",
]
