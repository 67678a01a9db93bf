"""Cleaning operators: drop columns and rows, de-duplicate, impute, replace
infinities and scale.

Each fitted operator computes its statistics in one aggregate over all target
columns and applies them in a single projection. Statistics are brought to
the driver as literals: they are one value per column, and literals keep long
cleaning plans from referring to their input twice per step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    PySparkTypeError,
    PySparkValueError,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.operators.profile import FLOAT_TYPES, NUMERIC_TYPES, col, melt, quote
from scour.operators.quantiles import exact_quantiles


class CleaningError(ValueError):
    """An operator cannot apply to the given table or column."""


#: Errors that follow from the data or the settings, so that trying again is of no
#: use. Others, such as lost executors, end a run and are tried again by the next.
DATA_ERRORS = (
    CleaningError,
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    PySparkTypeError,
    PySparkValueError,
)


def _field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise CleaningError(f"column {name!r} does not exist")


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC_TYPES)


def delete_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove ``columns`` (exact names); an unknown name is an error."""
    for c in columns:
        _field(df, c)
    return df.drop(*[col(c) for c in columns])


def drop_na_rows(df: DataFrame) -> DataFrame:
    """Remove rows holding a null in any column (NaN and text tokens stay)."""
    cond = F.lit(True)
    for f in df.schema.fields:
        cond = cond & col(f.name).isNotNull()
    return df.where(cond)


def drop_rows_where_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove rows with a null in any of ``columns`` (targets, ids)."""
    for c in columns:
        _field(df, c)
    cond = F.lit(True)
    for c in columns:
        cond = cond & col(c).isNotNull()
    return df.where(cond)


def drop_duplicate_rows(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Keep one of each set of identical rows (nulls equal, NaN equal): with a
    ``row_id`` column, rows that are alike but for it, and the lowest of them."""
    if row_id is None:
        return df.dropDuplicates()
    rest = [col(c) for c in df.columns if c != row_id]
    return df.groupBy(*rest).agg(F.min(col(row_id)).alias(row_id)).select(*[col(c) for c in df.columns])


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.select(*[exprs[f.name].alias(f.name) if f.name in exprs else col(f.name) for f in df.schema.fields])


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean; the columns become double."""
    fields = [_field(df, c) for c in columns]
    for f in fields:
        if not is_numeric(f):
            raise CleaningError(f"column {f.name!r} is not numeric")
    stats = df.agg(*[F.avg(col(f.name)).alias(f"_m{i}") for i, f in enumerate(fields)]).first()
    exprs = {}
    for i, f in enumerate(fields):
        exprs[f.name] = F.coalesce(col(f.name).cast("double"), F.lit(stats[f"_m{i}"]).cast("double"))
    return _replace(df, exprs)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column's non-null values."""
    if not columns:
        return {}
    values = melt(df.select(*[col(c) for c in columns])).select("col_name", F.col("num").alias("v"))
    q = exact_quantiles(values, ["col_name"], "v", [0.5], ["median"]).collect()
    found = {r["col_name"]: r["median"] for r in q}
    return {c: found.get(c) for c in columns}


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the exact interpolated median; columns become double."""
    fields = [_field(df, c) for c in columns]
    for f in fields:
        if not is_numeric(f):
            raise CleaningError(f"column {f.name!r} is not numeric")
    medians = column_medians(df, [f.name for f in fields])
    exprs = {f.name: F.coalesce(col(f.name).cast("double"), F.lit(medians[f.name]).cast("double")) for f in fields}
    return _replace(df, exprs)


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value of each column; ties go to the smallest
    (numbers by value, text by code point, false before true).

    Built on value counts rather than ``mode``, whose buffer holds every
    distinct value of a column in one task."""
    fields = [_field(df, c) for c in columns]
    if not fields:
        return {}
    counts = (
        melt(df.select(*[col(f.name) for f in fields]))
        .where(F.col("value").isNotNull())
        .groupBy("col_name", "value", "num")
        .agg(F.count("*").alias("cnt"))
    )
    best = counts.groupBy("col_name").agg(F.max("cnt").alias("best"))
    tied = counts.join(best, "col_name").where(F.col("cnt") == F.col("best"))
    picked = tied.groupBy("col_name").agg(
        F.coalesce(F.min_by("value", "num"), F.min("value")).alias("mode")
    ).collect()
    found = {r["col_name"]: r["mode"] for r in picked}
    out = {}
    for f in fields:
        text = found.get(f.name)
        out[f.name] = None if text is None else _cast_text(text, f.dataType)
    return out


def _cast_text(text: str, dtype: T.DataType):
    if isinstance(dtype, T.BooleanType):
        return text == "true"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(text)
    if isinstance(dtype, NUMERIC_TYPES):
        return float(text)
    return text


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the most frequent value (smallest on ties); any type."""
    modes = column_modes(df, columns)
    exprs = {}
    for f in (_field(df, c) for c in columns):
        m = modes[f.name]
        exprs[f.name] = col(f.name) if m is None else F.coalesce(col(f.name), F.lit(m).cast(f.dataType))
    return _replace(df, exprs)


def impute_constant(df: DataFrame, column: str, value: str, widen: bool = True) -> DataFrame:
    """Fill nulls with ``value`` (given as text) cast to the column type.

    When the text does not fit the type, the column is widened to text and
    filled with the raw value, or with ``widen=False`` it is an error."""
    f = _field(df, column)
    cast = F.lit(value).try_cast(f.dataType)
    if isinstance(f.dataType, T.BooleanType):
        # Only the two words are booleans; Spark's cast also takes 0, yes, t and the like.
        cast = F.when(F.lower(F.trim(F.lit(value))).isin("true", "false"), cast)
    probe = df.sparkSession.range(1).select(cast.alias("v")).first()["v"]
    if probe is None and value is not None:
        if not widen:
            raise CleaningError(f"{value!r} does not fit column {column!r} of type {f.dataType.simpleString()}")
        expr = F.coalesce(col(column).cast("string"), F.lit(value))
    else:
        expr = F.coalesce(col(column), cast)
    return _replace(df, {column: expr})


def replace_infinities(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn +/-Infinity (and NaN) in float columns into null."""
    inf = F.lit(float("inf"))
    exprs = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, FLOAT_TYPES) and (columns is None or f.name in columns):
            c = col(f.name)
            exprs[f.name] = F.when(~F.isnan(c) & (F.abs(c) != inf), c)
    return _replace(df, exprs)


def _scale_guard(df: DataFrame, column: str, suffix: str) -> tuple[T.StructField, bool]:
    f = _field(df, column)
    if f"{column}_{suffix}" in df.columns:
        return f, False
    if not is_numeric(f):
        raise CleaningError(f"column {column!r} is not numeric")
    return f, True


def standard_scale(df: DataFrame, column: str) -> DataFrame:
    """Append ``<column>_standard_scaled``: z-score with the population
    deviation; 0 when the deviation is 0. Unchanged when that column exists;
    non-numeric input or any null is an error."""
    f, todo = _scale_guard(df, column, "standard_scaled")
    if not todo:
        return df
    c = col(column).cast("double")
    s = df.agg(F.count_if(c.isNull()).alias("nulls"), F.avg(c).alias("m"), F.stddev_pop(c).alias("sd")).first()
    if s["nulls"]:
        raise CleaningError(f"column {column!r} holds {s['nulls']} nulls; impute before scaling")
    sd = s["sd"] or 0.0
    scaled = F.lit(0.0) if sd == 0 else (c - F.lit(s["m"])) / F.lit(sd)
    return df.withColumn(f"{column}_standard_scaled", scaled)


def min_max_scale(df: DataFrame, column: str) -> DataFrame:
    """Append ``<column>_minmax_scaled`` in [0, 1]; 0 when the column is
    constant. Same guards as :func:`standard_scale`."""
    f, todo = _scale_guard(df, column, "minmax_scaled")
    if not todo:
        return df
    c = col(column).cast("double")
    s = df.agg(F.count_if(c.isNull()).alias("nulls"), F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    if s["nulls"]:
        raise CleaningError(f"column {column!r} holds {s['nulls']} nulls; impute before scaling")
    lo, hi = s["lo"], s["hi"]
    scaled = F.lit(0.0) if lo is None or hi == lo else (c - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumn(f"{column}_minmax_scaled", scaled)


__all__ = [
    "CleaningError",
    "delete_columns",
    "drop_na_rows",
    "drop_rows_where_null",
    "drop_duplicate_rows",
    "impute_mean",
    "impute_median",
    "impute_mode",
    "impute_constant",
    "replace_infinities",
    "standard_scale",
    "min_max_scale",
    "column_medians",
    "column_modes",
    "quote",
]
