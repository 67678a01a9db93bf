"""Streaming jobs over the ledger as it arrives.

Each job reads the ledger with ``readStream`` (declared schema, files of a
bounded total size per micro-batch), keeps its progress in a checkpoint, and
commits a partial result per micro-batch. The answer is an aggregate of the
committed partials. A batch therefore never reads what earlier batches stored,
the earliest row of an entry wins in whichever batch it comes, and a restarted
stream neither loses a batch nor counts it twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.dates import parse_mixed_timestamp
from scour.functions.numbers import is_finite
from scour.operators.profile import missing_count_in_row
from scour.streaming.commits import read_committed, write_batch


#: Size of the files in a micro-batch, whose tasks are spread over the cluster.
BATCH_BYTES = 1 << 30


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream over ``path`` (a folder of arriving files, or a glob). Each
    micro-batch takes files up to ``max_bytes`` together, and at least one, so that
    many small files don't each cost a batch."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch, id)``."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def first_arrivals(rows: DataFrame, key: str = "entry_id", time: str = "recorded_at") -> DataFrame:
    """The row with the earliest ``time`` of each key; rows without a time come
    last, and a hash of the row decides ties."""
    order = F.struct(F.col(time).isNull(), F.col(time), F.xxhash64(*rows.columns))
    return rows.groupBy(key).agg(F.min_by(F.struct(*rows.columns), order).alias("row")).select("row.*")


def dedupe_stream(spark: SparkSession, source: str, schema: T.StructType, out: str) -> DataFrame:
    """Keep the first arrival of each entry id; returns the kept rows."""
    root = os.path.join(out, "rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, first_arrivals(batch), root, batch_id)

    run_available(stream_source(spark, source, schema), handle, os.path.join(out, "checkpoint"))
    return first_arrivals(read_committed(spark, root, schema).drop("batch"))


DAY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()), T.StructField("null_cells", T.LongType())]
)
ARRIVAL_SCHEMA = T.StructType([T.StructField("entry_id", T.LongType()), T.StructField("day", T.DateType())])


def daily_quality_stream(spark: SparkSession, source: str, schema: T.StructType, out: str) -> DataFrame:
    """Per arrival day: rows received, missing cells (nulls and NaN) and rows
    repeating an entry id received earlier. Each batch commits its totals per
    day and the entry id and day of every row; first days are found once, over all batches."""
    days_root, firsts_root = os.path.join(out, "days"), os.path.join(out, "first_days")
    day = F.to_date("recorded_at").alias("day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        missing = F.sum(missing_count_in_row(batch)).cast("long")
        write_batch(spark, batch.groupBy(day).agg(F.count("*").alias("rows"), missing.alias("null_cells")), days_root, batch_id)
        write_batch(spark, batch.select("entry_id", day), firsts_root, batch_id)

    run_available(stream_source(spark, source, schema), handle, os.path.join(out, "checkpoint"))
    firsts = read_committed(spark, firsts_root, ARRIVAL_SCHEMA).groupBy("entry_id").agg(F.min("day").alias("day"))
    totals = read_committed(spark, days_root, DAY_SCHEMA).select("day", "rows", "null_cells", F.lit(0).alias("firsts"))
    totals = totals.unionByName(firsts.select("day", F.lit(0).alias("rows"), F.lit(0).alias("null_cells"), F.lit(1).alias("firsts")))
    return totals.groupBy("day").agg(
        F.sum("rows").alias("rows"), F.sum("null_cells").alias("null_cells"), (F.sum("rows") - F.sum("firsts")).alias("repeats")
    )


LATE_SCHEMA = T.StructType(
    [
        T.StructField("sale_day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("too_late", T.LongType()),
    ]
)


def late_cutoff_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, allowed_days: int = 7) -> DataFrame:
    """Daily sales by event time (the parsed sale date), counting only rows
    that arrive before the end of the ``allowed_days``-th day after the sale
    day; rows arriving later are counted as too late instead."""
    root = os.path.join(out, "partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(
            F.to_date(parse_mixed_timestamp(F.col("sale_date"))).alias("sale_day"), "recorded_at", "total_amount"
        ).where(F.col("sale_day").isNotNull())
        cutoff = F.date_add(F.col("sale_day"), allowed_days + 1).cast("timestamp_ntz")
        on_time = F.col("recorded_at") < cutoff
        amount = F.when(on_time & is_finite(F.col("total_amount")), F.col("total_amount"))
        partial = staged.groupBy("sale_day").agg(
            F.count_if(on_time).cast("long").alias("rows"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"),
            F.count_if(~on_time).cast("long").alias("too_late"),
        )
        write_batch(spark, partial, root, batch_id)

    stream = stream_source(spark, source, schema)
    run_available(stream, handle, os.path.join(out, "checkpoint"))
    parts = read_committed(spark, root, LATE_SCHEMA)
    return parts.groupBy("sale_day").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("amount").alias("amount"), F.sum("too_late").cast("long").alias("too_late")
    ).where(F.col("rows") > 0)
