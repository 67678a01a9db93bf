"""Grid-style browsing over a whole table: quick search, column filters,
multi-key sorts, pages and row grouping with subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.numbers import format_double
from scour.operators.ordered import with_global_position
from scour.operators.profile import FLOAT_TYPES, col

PAGE_SIZES = (50, 100, 150, 200)


def display_text(field: T.StructField) -> Column:
    """Text a user sees for a value: strings as stored, numbers in shortest
    decimal form, timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    c = col(field.name)
    dt = field.dataType
    if isinstance(dt, FLOAT_TYPES):
        return format_double(c.cast("double"))
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def quick_search(df: DataFrame, text: str) -> DataFrame:
    """Keep rows in which every white-space separated word of ``text`` is a
    case-insensitive substring of at least one column's text. Different words
    may match different columns; a match never spans two columns."""
    words = [w.lower() for w in text.split()]
    if not words:
        return df
    lowered = [F.lower(display_text(f)) for f in df.schema.fields]
    cond = F.lit(True)
    for w in words:
        any_col = F.lit(False)
        for t in lowered:
            any_col = any_col | F.coalesce(t.contains(F.lit(w)), F.lit(False))
        cond = cond & any_col
    return df.where(cond)


def _condition(c: Column, op: str, value) -> Column:
    text = F.lower(c.cast("string"))
    if op == "in":
        return c.isin(list(value))
    if op == "equals":
        return c == F.lit(value)
    if op == "not_equal":
        return c != F.lit(value)
    if op == "contains":
        return text.contains(str(value).lower())
    if op == "not_contains":
        return ~text.contains(str(value).lower())
    if op == "starts_with":
        return text.startswith(str(value).lower())
    if op == "ends_with":
        return text.endswith(str(value).lower())
    if op == "less_than":
        return c < F.lit(value)
    if op == "less_than_or_equal":
        return c <= F.lit(value)
    if op == "greater_than":
        return c > F.lit(value)
    if op == "greater_than_or_equal":
        return c >= F.lit(value)
    if op == "in_range":
        lo, hi = value
        return (c >= F.lit(lo)) & (c <= F.lit(hi))
    if op == "blank":
        return c.isNull() | (c.cast("string") == "")
    if op == "not_blank":
        return c.isNotNull() & (c.cast("string") != "")
    raise ValueError(f"unknown filter operation {op!r}")


def filter_rows(df: DataFrame, conditions: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Keep rows meeting every ``(column, operation, value)`` condition.

    Operations: in, equals, not_equal, contains, not_contains, starts_with,
    ends_with (text, ignoring case), less_than, less_than_or_equal,
    greater_than, greater_than_or_equal, in_range (inclusive pair), blank and
    not_blank. A null value fails every operation but ``blank``."""
    cond = F.lit(True)
    for name, op, value in conditions:
        cond = cond & F.coalesce(_condition(col(name), op, value), F.lit(False))
    return df.where(cond)


def sort_keys(keys: Sequence[tuple[str, str]]) -> list[Column]:
    """Sort columns with nulls lowest: first ascending, last descending."""
    out = []
    for name, direction in keys:
        c = col(name)
        out.append(c.asc_nulls_first() if direction == "asc" else c.desc_nulls_last())
    return out


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]], position: str | None = "pos") -> DataFrame:
    """The whole table in ``keys`` order (``(column, 'asc'|'desc')`` pairs,
    nulls lowest). With ``position`` the rows are numbered 1..n in that order
    by a distributed range sort, never in a single task."""
    order = sort_keys(keys)
    if position is None:
        return df.orderBy(*order)
    numbered = with_global_position(df, order, out=position)
    return numbered.select(position, *[col(c) for c in df.columns])


def page_rows(
    df: DataFrame,
    keys: Sequence[tuple[str, str]],
    page: int,
    size: int = 100,
    columns: Sequence[str] | None = None,
    position: str = "pos",
) -> DataFrame:
    """Rows of 1-based ``page`` of ``size`` rows in ``keys`` order, numbered by
    ``position``, with only ``columns`` visible. A top-k of ``page * size``
    rows, so cost does not grow with the table beyond one scan."""
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    if page < 1:
        raise ValueError("pages are numbered from 1")
    order = sort_keys(keys)
    top = df.orderBy(*order).limit(page * size)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
    visible = [col(c) for c in (columns or df.columns)]
    return numbered.where(F.col(position) > (page - 1) * size).select(position, *visible)


#: Rows of a sorted snapshot that are stored together.
BLOCK_ROWS = 100_000


def write_snapshot(df: DataFrame, keys: Sequence[tuple[str, str]], path: str, position: str = "pos") -> None:
    """Store the table in ``keys`` order, numbered by ``position``, in a folder for
    every ``BLOCK_ROWS`` rows, so that any page can be read without the rest.
    ``path`` must hold no rows yet."""
    numbered = sort_rows(df, keys, position).withColumn("_block", F.floor((F.col(position) - 1) / BLOCK_ROWS))
    numbered.write.mode("append").partitionBy("_block").parquet(path)


def snapshot_page(snapshot: DataFrame, page: int, size: int = 100, columns: Sequence[str] | None = None, position: str = "pos") -> DataFrame:
    """Rows of 1-based ``page`` of a stored snapshot, as :func:`page_rows` gives
    them. Only the one or two blocks that hold the page are read."""
    if size not in PAGE_SIZES or page < 1:
        raise ValueError(f"pages are numbered from 1 and their size is one of {PAGE_SIZES}")
    first, last = (page - 1) * size + 1, page * size
    blocks = sorted({(first - 1) // BLOCK_ROWS, (last - 1) // BLOCK_ROWS})
    rows = snapshot.where(F.col("_block").isin(blocks) & F.col(position).between(first, last))
    return rows.select(position, *[col(c) for c in (columns or [c for c in snapshot.columns if c not in (position, "_block")])])


def group_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row counts at every grouping level of ``columns`` (a rollup): level 0 is
    the finest groups, each higher level rolls up one more trailing column,
    and the top level is the grand total. Null is its own group."""
    cols = [col(c) for c in columns]
    level = sum((F.grouping(c) for c in cols), F.lit(0)).cast("int")
    return df.rollup(*cols).agg(level.alias("level"), F.count("*").alias("rows")).select(
        "level", *[col(c) for c in columns], "rows"
    )
