"""Type detection: physical type inference for text cells, storage classes,
date-shaped columns and semantic types.

Semantic typing reads only aggregates of value counts, so it costs one
shuffle of distinct (column, value) pairs plus, when samples are taken in row
order, a per-column top-k that Spark limits on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.dates import DATE_LIKE_PATTERN, parses_as_date
from scour.functions.numbers import DECIMAL_PATTERN, LONG_PATTERN, NON_FINITE_PATTERN, parse_plain_number
from scour.operators.profile import INTEGRAL_TYPES, NUMERIC_TYPES, col

BOOLEAN_WORDS = ("True", "False", "true", "false", "TRUE", "FALSE")


def date_like_columns(df: DataFrame) -> DataFrame:
    """Per string column: col_name, match_share (share of non-null values that
    are three digit groups split by '-', '/', '.' or one white-space
    character; null without values) and is_date_like (share above 0.75)."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not fields:
        return df.sparkSession.createDataFrame([], "col_name string, match_share double, is_date_like boolean")
    aggs = []
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs.append(F.avg(F.when(c.isNotNull(), c.rlike(DATE_LIKE_PATTERN).cast("double"))).alias(f"_s{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("col_name"), F.col(f"_s{i}").alias("match_share")) for i, f in enumerate(fields)])
    return wide.select(F.inline(rows)).withColumn("is_date_like", F.coalesce(F.col("match_share") > 0.75, F.lit(False)))


def stored_type_name(dt: T.DataType) -> str:
    """long, double, boolean or string for a Spark type (others as string)."""
    if isinstance(dt, INTEGRAL_TYPES):
        return "long"
    if isinstance(dt, NUMERIC_TYPES):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "string"


def storage_class(spark_type: Column, has_nulls: Column) -> Column:
    """integer for long or boolean without nulls; float for double, or long
    with nulls; categorical otherwise (strings, booleans with nulls)."""
    return (
        F.when(spark_type.isin("long", "boolean") & ~has_nulls, "integer")
        .when((spark_type == "double") | (spark_type == "long"), "float")
        .otherwise("categorical")
    )


def infer_cell_types(cells: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Narrowest physical type of text cells per ``keys``: long if every
    trimmed non-null value is a sign and digits within 64 bits; else double if
    every one is a decimal number or inf/infinity/nan in any case; else boolean
    if every one is a boolean word; else string. No values: double. Also
    has_nulls."""
    t = F.trim(F.col(value))
    present = F.col(value).isNotNull()
    is_long = t.rlike(LONG_PATTERN) & t.try_cast("long").isNotNull()
    is_double = t.rlike(DECIMAL_PATTERN) | t.rlike(NON_FINITE_PATTERN)
    is_bool = t.isin(list(BOOLEAN_WORDS))
    agg = cells.groupBy(*keys).agg(
        F.count_if(present).alias("_n"),
        F.count_if(present & is_long).alias("_l"),
        F.count_if(present & is_double).alias("_d"),
        F.count_if(present & is_bool).alias("_b"),
        F.count_if(~present).alias("_nulls"),
    )
    spark_type = (
        F.when(F.col("_n") == 0, "double")
        .when(F.col("_l") == F.col("_n"), "long")
        .when(F.col("_d") == F.col("_n"), "double")
        .when(F.col("_b") == F.col("_n"), "boolean")
        .otherwise("string")
    )
    return agg.select(*keys, spark_type.alias("spark_type"), (F.col("_nulls") > 0).alias("has_nulls"))


def text_number(c: Column) -> Column:
    """Number parsed from text by the inference rules (trimmed decimal, or
    inf/infinity/nan in any case), else null."""
    return parse_plain_number(c, allow_non_finite=True)


def value_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How often each column holds each value: keys, value, num and cnt."""
    return cells.groupBy(*keys, "value", "num").agg(F.count("*").alias("cnt"))


def semantic_types(
    cells: DataFrame,
    columns: DataFrame,
    keys: Sequence[str],
    order: str | None = None,
    sample: int = 1000,
    date_sample: int = 20,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Semantic type of every column in ``columns`` (a frame of ``keys``).

    ``cells`` holds keys, value (exact text, null when missing) and num (the
    value as a number, or null where it does not parse). V is a column's
    non-null values; S its first ``sample`` and D its first ``date_sample``
    values by ``order`` (all of V when ``order`` is None). ``counts`` may give the
    cells' ``value_counts`` where they are known. First rule wins:

    * no values: empty;
    * over 90% of S numeric: float if one is fractional or infinite, else
      identifier if distinct / parsed > 0.95, else integer;
    * over 75% of D shaped like a date, and all of S parse as dates: date;
    * distinct / count over V above 0.95: identifier; below 0.5, or fewer than
      50 distinct values: categorical; else text.
    """
    keys = list(keys)
    present = F.col("value").isNotNull()
    counts = (value_counts(cells, keys) if counts is None else counts).where(present)
    cnt, num = F.col("cnt"), F.col("num")
    if order is None:
        sampled = counts.withColumn("first", cnt)
    else:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        ranked = cells.where(present).withColumn("_rk", rank).where(F.col("_rk") <= sample)
        sampled = ranked.groupBy(*keys, "value", "num").agg(F.count("*").alias("cnt"), F.count_if(F.col("_rk") <= date_sample).alias("first"))
    fraction = num.isNotNull() & (F.isnan(num) | (F.abs(num) == F.lit(float("inf"))) | (num != F.floor(num)))
    ev = sampled.groupBy(*keys).agg(
        F.sum(cnt).alias("s_n"),
        F.sum(F.when(num.isNotNull(), cnt).otherwise(0)).alias("s_parsed"),
        F.max(fraction.cast("int")).alias("s_frac"),
        F.count_distinct(num).alias("s_num_distinct"),
        F.sum(F.when(~parses_as_date(F.col("value")), cnt).otherwise(0)).alias("s_not_date"),
        F.sum("first").alias("d_n"),
        F.sum(F.when(F.col("value").rlike(DATE_LIKE_PATTERN), F.col("first")).otherwise(0)).alias("d_date_like"),
    )
    ev = counts.groupBy(*keys).agg(F.sum(cnt).alias("v_n"), F.count("*").alias("v_distinct")).join(ev, keys)
    n = F.col("v_n")
    parsed_share = F.col("s_parsed") / F.col("s_n")
    ratio = F.col("v_distinct") / n
    semantic = (
        F.when(n.isNull() | (n == 0), "empty")
        .when(
            parsed_share > 0.9,
            F.when(F.col("s_frac") == 1, "float")
            .when(F.col("s_num_distinct") / F.col("s_parsed") > 0.95, "identifier")
            .otherwise("integer"),
        )
        .when((F.col("d_date_like") / F.col("d_n") > 0.75) & (F.col("s_not_date") == 0), "date")
        .when(ratio > 0.95, "identifier")
        .when((ratio < 0.5) | (F.col("v_distinct") < 50), "categorical")
        .otherwise("text")
    )
    return columns.join(ev, keys, "left").select("*", semantic.alias("semantic_type"))
