"""Writing result tables to new locations, with a row audit."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (which must be new) and return the
    table read back, so later steps start from the written files."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing is written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_with_row_audit(spark: SparkSession, before: DataFrame, after: DataFrame, path: str) -> DataFrame:
    """Write ``after`` to ``path/data`` and a one-row audit (rows_before,
    rows_after, rows_dropped) to ``path/audit``; return the written table.

    Both counts come from Parquet footers or a counting scan, never from a
    second evaluation of the cleaning plan."""
    written = write_parquet(after, f"{path}/data")
    rows_before = before.count()
    rows_after = written.count()
    audit = spark.createDataFrame(
        [(rows_before, rows_after, rows_before - rows_after)],
        "rows_before long, rows_after long, rows_dropped long",
    )
    audit.coalesce(1).write.mode("errorifexists").parquet(f"{path}/audit")
    log.info("wrote %s: %d rows in, %d out, %d dropped", path, rows_before, rows_after, rows_before - rows_after)
    return written
