"""Order-dependent operations that stay distributed.

A window over a whole group puts every row of that group into one task, and
one group (a hot file, product or customer) may hold a large share of a
table. These helpers cut each group into buckets of an expression that is
monotone in the sort order, work inside (group, bucket) windows, and stitch
buckets together through a small per-bucket table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.session import work_root

_B = "_scour_bucket"
#: The most rows that a task should sort.
ROWS_TO_SORT = 2_000_000


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence,
    bucket: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Append ``out``: inclusive running sum of ``value`` within
    ``partition_by`` in ``order_by`` order.

    ``bucket`` must not decrease along ``order_by`` inside a partition (for
    example ``line_no div 65536``). Ties in ``order_by`` must not span rows
    with different values of ``value``.
    """
    part = list(partition_by)
    keys = part + [_B]
    staged = df.withColumn(_B, bucket).withColumn("_scour_v", value)
    inner = Window.partitionBy(*keys).orderBy(*_cols(order_by)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumn("_scour_local", F.sum("_scour_v").over(inner))
    totals = staged.groupBy(*keys).agg(F.sum("_scour_v").alias("_scour_bt"))
    before = Window.partitionBy(*part).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_scour_bt").over(before), F.lit(0)).alias("_scour_off"))
    return (
        local.join(offsets, keys, "left")
        .withColumn(out, F.col("_scour_local") + F.col("_scour_off"))
        .drop(_B, "_scour_v", "_scour_local", "_scour_off")
    )


def fill_forward(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence,
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Append ``out``: ``value`` where non-null, else the nearest earlier
    non-null ``value`` of the same partition in ``order_by`` order (leading
    nulls stay null)."""
    part = list(partition_by)
    keys = part + [_B]
    order = _cols(order_by)
    staged = df.withColumn(_B, bucket)
    inner = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_scour_local", F.last(F.col(value), ignorenulls=True).over(inner))
    has = F.col(value).isNotNull()
    last_in_bucket = staged.groupBy(*keys).agg(
        F.max_by(F.when(has, F.col(value)), F.when(has, F.struct(*order))).alias("_scour_bl")
    )
    before = Window.partitionBy(*part).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(*keys, F.last("_scour_bl", ignorenulls=True).over(before).alias("_scour_carry"))
    return (
        local.join(carry, keys, "left")
        .withColumn(out, F.coalesce(F.col("_scour_local"), F.col("_scour_carry")))
        .drop(_B, "_scour_local", "_scour_carry")
    )


def with_global_position(df: DataFrame, order_by: Sequence, out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Append ``out``: 1-based position of each row in a total order.

    The table is range-partitioned on the sort keys and sorted inside each
    partition; ``monotonically_increasing_id`` then numbers rows inside a
    partition, and a one-row-per-partition table of counts (bounded by the
    partition count, so safe to broadcast) supplies each partition's offset.
    The numbered rows are stored in the checkpoint folder before they are
    counted: a range shuffle samples its boundaries, so running it twice could
    put rows into other partitions. Rows tied on every key must be
    interchangeable.
    """
    order = _cols(order_by)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ided = ranged.sortWithinPartitions(*order).withColumn("_scour_mid", F.monotonically_increasing_id())
    work_root(df.sparkSession)
    ided = ided.checkpoint()
    ided = ided.withColumn("_scour_pid", F.shiftright(F.col("_scour_mid"), 33))
    counts = ided.groupBy("_scour_pid").agg(F.count("*").alias("_scour_n"))
    w = Window.orderBy("_scour_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_scour_pid", F.coalesce(F.sum("_scour_n").over(w), F.lit(0)).alias("_scour_off"))
    local = F.col("_scour_mid") - F.shiftleft(F.col("_scour_pid"), 33)
    return (
        ided.join(F.broadcast(offsets), "_scour_pid")
        .withColumn(out, F.col("_scour_off") + local + F.lit(1))
        .drop("_scour_mid", "_scour_pid", "_scour_off")
    )


def tasks_to_sort(spark: SparkSession, rows: int) -> int | None:
    """How many tasks should sort ``rows``; None if the session's shuffles have enough of them."""
    tasks = -(-rows // ROWS_TO_SORT)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def in_ranges(df: DataFrame, order_by: Sequence, out: str = "_scour_range", tasks: int | None = None) -> DataFrame:
    """Append ``out``: a number that never decreases along ``order_by``, equal for
    about as many rows as one task can sort.

    The whole sort key sets the boundaries, so rows that agree in its first columns
    (one product's sales of one day) are spread too; rows that agree in all of it
    stay together. The boundaries come from a sample, which may differ if it is
    drawn again, so the numbered rows are stored in the checkpoint folder. There are
    ``tasks`` ranges, or at most as many as the session's shuffles have tasks."""
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(tasks, *_cols(order_by)) if tasks else df.repartitionByRange(*_cols(order_by))
    return ranged.withColumn(out, F.spark_partition_id()).checkpoint()
