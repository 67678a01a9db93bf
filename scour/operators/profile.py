"""Table and column profiles: missing cells, duplicates, quality score,
per-column counts, moments and robust statistics.

Two plan shapes cover almost everything:

* one wide aggregate over all columns at once (counts, sums, moments), which
  Spark combines on the map side and sends only partial rows through the
  shuffle;
* value counts of a melted table, ``groupBy(column, value).count()``, which
  yields distinct counts, modes and type evidence for every column with one
  shuffle of distinct values instead of one ``count(DISTINCT)`` per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.rounding import round_half_even

FLOAT_TYPES = (T.DoubleType, T.FloatType)
INTEGRAL_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
NUMERIC_TYPES = FLOAT_TYPES + INTEGRAL_TYPES + (T.DecimalType,)


def quote(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col`` and SQL text."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_missing(field: T.StructField) -> Column:
    """True where a value is missing: null, or NaN in a float column."""
    c = col(field.name)
    if isinstance(field.dataType, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_count_in_row(df: DataFrame) -> Column:
    """Number of missing cells in each row."""
    return sum((is_missing(f).cast("int") for f in df.schema.fields), F.lit(0))


def score_columns(missing_pct: Column, duplicate_pct: Column) -> list[Column]:
    """score, quality_score and status from the two percentages.

    The score is ``max(0, 100 - missing% - duplicate%)``; the status comes from
    the unrounded score (above 90 cleaned, above 60 cleaning, else raw), and the
    reported score is rounded half to even."""
    score = F.greatest(F.lit(0.0), F.lit(100.0) - missing_pct - duplicate_pct)
    return [
        score.alias("score"),
        round_half_even(score).cast("int").alias("quality_score"),
        F.when(score > 90, "CLEANED").when(score > 60, "CLEANING").otherwise("RAW").alias("status"),
    ]


def row_digest(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a whole row, equal for equal rows (nulls equal, NaN
    equal). Among a million million rows, two different ones agree in both with a
    chance of about one in 10^14."""
    # Spark's hash passes over nulls, so it also gets where they are.
    cells = [x for c in df.columns for x in (col(c), col(c).isNull())]
    return [F.xxhash64(*cells).alias("_h1"), F.xxhash64(F.lit(1), *cells).alias("_h2")]


def quality_summary(df: DataFrame) -> DataFrame:
    """One row: rows, columns, total_cells, null_cells, missing_pct,
    duplicate_rows, duplicate_pct, score, quality_score, status.

    Rows are grouped by their digests; the group sizes give the row count and the
    duplicate count (rows beyond the first of each group). So the whole summary
    costs one shuffle of 128 bits and two counts for each distinct row, however
    wide it is, combined on the map side even when one row repeats a third of the
    table."""
    ncols = len(df.columns)
    digests = df.select(*row_digest(df), missing_count_in_row(df).alias("_m"))
    groups = digests.groupBy("_h1", "_h2").agg(F.count("*").alias("_n"), F.sum("_m").alias("_m"))
    agg = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("null_cells"),
    )
    total = F.col("rows") * F.lit(ncols)
    missing_pct = F.try_divide(F.col("null_cells") * 100.0, total.cast("double"))
    duplicate_pct = F.try_divide(F.col("duplicate_rows") * 100.0, F.col("rows").cast("double"))
    staged = agg.select(
        "rows",
        F.lit(ncols).alias("columns"),
        total.cast("long").alias("total_cells"),
        "null_cells",
        F.coalesce(missing_pct, F.lit(0.0)).alias("missing_pct"),
        "duplicate_rows",
        F.coalesce(duplicate_pct, F.lit(0.0)).alias("duplicate_pct"),
    )
    return staged.select("*", *score_columns(F.col("missing_pct"), F.col("duplicate_pct")))


def canonical_text(field: T.StructField) -> Column:
    """Text form of a value that is equal exactly when the values are equal.

    Doubles fold -0.0 into 0.0 and NaN into null; other types use their
    string cast, which is exact for integers, booleans, timestamps and text."""
    c = col(field.name)
    if isinstance(field.dataType, FLOAT_TYPES):
        c = F.when(F.isnan(c), F.lit(None)).when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def numeric_value(field: T.StructField) -> Column | None:
    """The value as a double for numeric and boolean columns, else None."""
    c = col(field.name)
    dt = field.dataType
    if isinstance(dt, FLOAT_TYPES):
        return F.when(~F.isnan(c), c.cast("double"))
    if isinstance(dt, NUMERIC_TYPES):
        return c.cast("double")
    if isinstance(dt, T.BooleanType):
        return c.cast("int").cast("double")
    return None


def melt(df: DataFrame, columns: Sequence[str] | None = None, parse_text=None) -> DataFrame:
    """Long form of a wide table: one row per cell with col_pos (1-based, in
    schema order), col_name, value (canonical text, null when missing) and
    num (the value as a double, or ``parse_text(value)`` for text columns)."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    positions = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
    structs = []
    for f in fields:
        text = canonical_text(f)
        num = numeric_value(f)
        if num is None:
            num = parse_text(text) if parse_text is not None else F.lit(None).cast("double")
        structs.append(
            F.struct(
                F.lit(positions[f.name]).alias("col_pos"),
                F.lit(f.name).alias("col_name"),
                text.alias("value"),
                num.alias("num"),
            )
        )
    return df.select(F.inline(F.array(*structs)))


def column_frame(spark, df: DataFrame) -> DataFrame:
    """One row per column: col_pos, col_name, spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "col_pos int, col_name string, data_type string")


def column_counts(df: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column: col_pos, col_name, null_count (null or NaN), null_pct,
    non_null, distinct_values (exact, or HyperLogLog++ with relative standard
    deviation ``rsd`` when ``approx``) and completeness = 100 - null_pct."""
    fields = df.schema.fields
    wide = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(is_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    per_col = wide.select(
        "_rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("col_pos"), F.lit(f.name).alias("col_name"), F.col(f"_m{i}").alias("null_count"))
                    for i, f in enumerate(fields)
                ]
            )
        ),
    )
    cells = melt(df).where(F.col("value").isNotNull())
    if approx:
        distinct = cells.groupBy("col_pos").agg(F.approx_count_distinct("value", rsd).alias("distinct_values"))
    else:
        distinct = cells.select("col_pos", "value").distinct().groupBy("col_pos").agg(F.count("*").alias("distinct_values"))
    rows = F.col("_rows")
    null_pct = F.coalesce(F.try_divide(F.col("null_count") * 100.0, rows.cast("double")), F.lit(0.0))
    return (
        per_col.join(distinct, "col_pos", "left")
        .select(
            F.col("col_pos").cast("int"),
            "col_name",
            F.col("null_count").cast("long"),
            null_pct.alias("null_pct"),
            (rows - F.col("null_count")).cast("long").alias("non_null"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
            (F.lit(100.0) - null_pct).alias("completeness"),
        )
    )


def robust_stats(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Per long or double column: q1, median, q3 (linear interpolation at
    p * (n - 1); infinities are values), iqr, row_count (all rows) and values
    (non-null count). ``exact=False`` uses a bounded-memory sketch instead."""
    from scour.operators.quantiles import approx_quantiles, exact_quantiles

    fields = [
        f
        for f in df.schema.fields
        if isinstance(f.dataType, INTEGRAL_TYPES + FLOAT_TYPES) and (columns is None or f.name in columns)
    ]
    spark = df.sparkSession
    names = spark.createDataFrame([(f.name, i) for i, f in enumerate(fields)], "col_name string, _i int")
    values = melt(df.select(*[col(f.name) for f in fields])).select("col_name", F.col("num").alias("v"))
    solver = exact_quantiles if exact else approx_quantiles
    q = solver(values, ["col_name"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    rows = df.count()
    return (
        names.join(q, "col_name", "left")
        .orderBy("_i")
        .select(
            "col_name",
            "q1",
            "median",
            "q3",
            (F.col("q3") - F.col("q1")).alias("iqr"),
            F.lit(rows).cast("long").alias("row_count"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("values"),
        )
    )
