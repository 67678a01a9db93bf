"""Null-like tokens and NaN handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 text tokens that a CSV reader of the pandas family treats as missing:
# exact, case-sensitive matches, compared without trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
    "None",
)


def null_token_free(c: Column, tokens=NULL_TOKENS) -> Column:
    """The text value, or null where it equals one of ``tokens`` exactly."""
    return F.when(~c.isin(list(tokens)), c)


def nan_free(c: Column) -> Column:
    """The double value, or null where it is NaN."""
    return F.when(~F.isnan(c), c)
