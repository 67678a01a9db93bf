"""Streaming jobs over the ledger and the uploaded lines, run to the end of
the available input and returned as their final results. Progress is kept per
stored table: a job that was stopped, or whose table got new files, goes on
where it was."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scour.session import lasting_path, table_path
from scour.streaming import ledger as ledger_streams
from scour.streaming.uploads import ingest_stream


def _source(data_dir: str, name: str) -> str:
    # A brace glob names exactly one stored file; a live feed would be a folder.
    return os.path.join(data_dir, "{" + os.path.basename(table_path(data_dir, name)) + "}")


def _schema(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name)).schema


def stream_dedupe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming de-duplication: the first arrival of each ledger entry id."""
    out = lasting_path(spark, "stream_dedupe_ledger", table_path(data_dir, "sales_ledger"))
    return ledger_streams.dedupe_stream(spark, _source(data_dir, "sales_ledger"), _schema(spark, data_dir, "sales_ledger"), out)


def stream_ledger_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming quality monitor per arrival day: rows, missing cells and
    repeated entry ids."""
    out = lasting_path(spark, "stream_ledger_quality_daily", table_path(data_dir, "sales_ledger"))
    return ledger_streams.daily_quality_stream(spark, _source(data_dir, "sales_ledger"), _schema(spark, data_dir, "sales_ledger"), out)


def daily_sales_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales by sale date counting only rows that arrive within seven
    days after the sale day ends, with the too-late rows counted."""
    out = lasting_path(spark, "daily_sales_late_cutoff", table_path(data_dir, "sales_ledger"))
    return ledger_streams.late_cutoff_stream(spark, _source(data_dir, "sales_ledger"), _schema(spark, data_dir, "sales_ledger"), out)


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded lines as a stream into the parsed cell table."""
    out = lasting_path(spark, "stream_upload_ingest", table_path(data_dir, "upload_lines"))
    return ingest_stream(spark, _source(data_dir, "upload_lines"), out)
