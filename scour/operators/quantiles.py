"""Exact and approximate quantiles over long-format values.

``percentile`` keeps every distinct value of a group in one buffer, which a
high-cardinality column at scale cannot afford. The exact path here selects the
wanted order statistics by radix: numbers are given whole-number codes in the same
order, and each pass over the values counts them by the next digit of the code
among those that share the digits found so far. So a pass shuffles counts only, and
nothing is sorted or sampled. Quantiles use linear interpolation between order
statistics at position ``p * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.session import new_output_path
from scour.sources.tables import write_parquet

#: Bits of a code that come after each of its digits, the highest first.
DIGITS = (42, 21, 0)
_SMALLEST_NORMAL = 2.0**-1022


def number_code(number: Column) -> Column:
    """A long for each double, in the same order; equal numbers have equal codes.

    It is the number's exponent followed by its 52-bit fraction, as a floating-point
    number is stored. NaN comes last, as in Spark's own order."""
    size = F.abs(number.cast("double"))
    guess = F.floor(F.log2(size))

    def power(e: Column) -> Column:
        return F.pow(F.lit(2.0), e)

    # The logarithm may round to the next whole number.
    exponent = guess + F.when(size / power(guess) >= 2, 1).when(size / power(guess) < 1, -1).otherwise(0)
    code = (
        F.when(F.isnan(size), F.lit((2047 << 52) + 1))
        .when(size < _SMALLEST_NORMAL, (size / 2.0**-1074).cast("long"))
        .when(size == float("inf"), F.lit(2047 << 52))
        .otherwise(F.transform(F.array(exponent), lambda e: (e + 1023) * (1 << 52) + ((size / power(e) - 1) * 2.0**52).cast("long"))[0])
    )
    return F.when(number < 0, -code).otherwise(code)


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """One row per key with columns ``names`` (quantiles at ``probs``) and
    ``n`` (non-null values). ``values`` holds (keys..., value) rows, each
    counted ``weight`` times when given (value counts); nulls are ignored,
    NaN must already be removed. Keys with no value are absent.

    ``values`` is read once for each digit. What a pass found is written to the
    work folder: Spark then knows its size, and broadcasts it if that is small."""
    keys = list(keys)
    spark = values.sparkSession
    count = (F.sum(weight) if weight else F.count("*")).cast("long").alias("_cnt")
    coded = values.where(F.col(value).isNotNull()).withColumn("_code", number_code(F.col(value)))
    found = None
    for after, before in zip(DIGITS, (None, *DIGITS)):
        digit = F.shiftright("_code", after).alias("_digit")
        if found is None:
            counts = coded.groupBy(*keys, digit).agg(count, F.min(value).alias("_v"))
            counts = counts.withColumn("n", F.sum("_cnt").over(Window.partitionBy(*keys)))
            at = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
            ranks = F.array_distinct(F.array(*[r(p).cast("long") for p in at for r in (F.floor, F.ceil)]))
            running = Window.partitionBy(*keys).orderBy("_digit")
            placed = counts.withColumn("_until", F.sum("_cnt").over(running)).withColumn("_rank", F.explode(ranks)).withColumn("_left", F.col("_rank"))
        else:
            inside = coded.withColumn("_prefix", F.shiftright("_code", before)).join(found, [*keys, "_prefix"])
            counts = inside.groupBy(*keys, "n", "_rank", "_left", digit).agg(count, F.min(value).alias("_v"))
            running = Window.partitionBy(*keys, "_rank").orderBy("_digit")
            placed = counts.withColumn("_until", F.sum("_cnt").over(running))
        start = F.col("_until") - F.col("_cnt")
        hit = placed.where((F.col("_left") >= start) & (F.col("_left") < F.col("_until")))
        hit = hit.select(*keys, "n", "_rank", (F.col("_left") - start).alias("_left"), F.col("_digit").alias("_prefix"), "_v")
        found = write_parquet(hit, new_output_path(spark, "quantile_ranks"))
        found = found if after == 0 else found.drop("_v")

    at_rank = found.groupBy(*keys).agg(F.first("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    def quantile(p: float) -> Column:
        place = F.lit(float(p)) * (F.col("n") - 1)
        low, high = (F.col("_at")[r(place).cast("long")] for r in (F.floor, F.ceil))
        return F.when(low == high, low).otherwise(low + (place - F.floor(place)) * (high - low))

    return at_rank.select(*keys, *[quantile(p).alias(name) for p, name in zip(probs, names)], "n")


def approx_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """One row per key with approximate quantiles (actual values of the
    column; rank error about 1 / accuracy of n) and ``n``, from a mergeable
    sketch that uses bounded memory per key."""
    keys = list(keys)
    agg = values.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("_qs"), F.count("*").alias("n")
    )
    return agg.select(*keys, *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)], "n")
