"""Small helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.session import work_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so that
    later steps see the same rows even after an executor is lost."""
    work_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of all columns of a row; equal rows have equal hashes."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]
