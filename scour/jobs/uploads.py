"""Jobs over uploaded CSV files kept as lines (``upload_lines``) and their
catalog (``upload_files``): parsing, validation, typing, statistics,
diagnostics and dashboard scorecards for every file at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.nulls import NULL_TOKENS
from scour.functions.rounding import round_half_even, round_half_up
from scour.operators import reports
from scour.operators.types import infer_cell_types, semantic_types, text_number
from scour.session import new_output_path, table_path
from scour.sources import csv_lines
from scour.sources.tables import write_parquet

KEYS = ["file_id", "col_pos"]


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines, read with their declared schema."""
    return spark.read.schema(csv_lines.LINES_SCHEMA).parquet(table_path(data_dir, "upload_lines"))


def upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "upload_files"))


def parse_upload_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every file's lines into cells (header from line 1, blank and
    over-long records skipped, short ones padded), write them as a table and
    return it."""
    cells = csv_lines.parse_lenient(upload_lines(spark, data_dir))
    return write_parquet(cells, new_output_path(spark, "upload_cells"))


def parse_upload_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: 'error' with the first over-long record's line, or 'ok' with
    the number of data rows."""
    return csv_lines.strict_check(upload_lines(spark, data_dir))


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record the lenient read skips or pads, with the reason, written
    to its own table."""
    q = csv_lines.quarantine(upload_lines(spark, data_dir))
    return write_parquet(q, new_output_path(spark, "upload_quarantine"))


def parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept data rows of every file, parsed once and written to the work
    folder; reports read this table instead of re-running the parser for
    each of their branches."""
    rows = csv_lines.data_rows(upload_lines(spark, data_dir))
    return write_parquet(rows, new_output_path(spark, "upload_rows"))


def null_token_cells(cells: DataFrame, column: str = "value") -> DataFrame:
    """Values that equal a null token exactly become null; ``column`` may also
    hold arrays of values."""
    def known(v):
        return F.when(~v.isin(list(NULL_TOKENS)), v)

    is_array = isinstance(cells.schema[column].dataType, T.ArrayType)
    return cells.withColumn(column, F.transform(column, known) if is_array else known(F.col(column)))


def normalized_cells(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else parsed_rows(spark, data_dir)
    return null_token_cells(csv_lines.cells_from_rows(rows))


def normalize_upload_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed cells with the 19 null tokens turned into nulls."""
    return normalized_cells(spark, data_dir)


def _columns(cells: DataFrame) -> DataFrame:
    return cells.select("file_id", "col_pos", "col_name").distinct()


def infer_upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest physical type (long, double, boolean, string) per column."""
    cells = normalized_cells(spark, data_dir)
    types = infer_cell_types(cells, KEYS)
    return _columns(cells).join(types, KEYS).select("file_id", "col_pos", "col_name", "spark_type", "has_nulls")


def _typed_cells(cells: DataFrame) -> DataFrame:
    return cells.withColumn("num", text_number(F.col("value")))


def upload_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic type of every uploaded column, from its first 1,000 values."""
    cells = _typed_cells(normalized_cells(spark, data_dir))
    sem = semantic_types(cells, _columns(cells), KEYS, order="row_no")
    return sem.select("file_id", "col_pos", "col_name", "semantic_type")


def upload_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded column: semantic type, null and distinct counts, and mean,
    median and modes for numeric columns."""
    cells = _typed_cells(normalized_cells(spark, data_dir))
    return reports.column_statistics(cells, _columns(cells), KEYS, order="row_no")


def _rows_frame(rows: DataFrame) -> DataFrame:
    return null_token_cells(rows, "values").select("file_id", "values", F.size("names").alias("columns"))


def statistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_rows(spark, data_dir)
    cells = _typed_cells(normalized_cells(spark, data_dir, rows))
    types = semantic_types(cells, _columns(cells), KEYS, order="row_no").select("file_id", "semantic_type")
    return reports.dataset_summary(_rows_frame(rows), ["file_id"], types)


def upload_statistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: cells, missing and duplicate shares, quality score and status,
    and numeric versus text column counts; stored as a report table."""
    summary = statistics_summary(spark, data_dir)
    return write_parquet(summary, new_output_path(spark, "upload_statistics_summary"))


def upload_diagnostic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded column: storage class, missing share, constant flag,
    skewness and kurtosis or category cardinality, with file totals; stored
    as a report table partitioned by file."""
    rows = parsed_rows(spark, data_dir)
    cells = _typed_cells(normalized_cells(spark, data_dir, rows))
    types = infer_cell_types(cells, KEYS)
    columns = _columns(cells).join(types, KEYS)
    diag = reports.column_diagnostics(cells, columns, KEYS)
    totals = reports.dataset_summary(
        _rows_frame(rows), ["file_id"], columns.select("file_id", F.lit("text").alias("semantic_type"))
    ).select(
        "file_id",
        F.col("rows").alias("row_count"),
        F.col("columns").alias("column_count"),
        F.col("duplicate_rows").alias("duplicate_row_count"),
    )
    report = diag.join(totals, "file_id")
    return write_parquet(report, new_output_path(spark, "upload_diagnostic_report"), partition_by=["file_id"]).select(
        F.col("file_id").cast("long"), "col_pos", "col_name", "storage_class", "missing_count", "missing_pct", "is_constant", "skewness",
        "kurtosis", "unique_count", "unique_ratio", "row_count", "column_count", "duplicate_row_count",
    )


def dataset_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard scorecard per uploaded dataset: size, rows, columns, score,
    status, band, rounded missing and duplicate shares, modified date."""
    summary = statistics_summary(spark, data_dir)
    files = upload_files(spark, data_dir)
    band = F.when(F.col("quality_score") >= 90, "high").when(F.col("quality_score") >= 60, "medium").otherwise("low")
    return summary.join(files, "file_id").select(
        "file_id",
        "file_name",
        "rows",
        "columns",
        "quality_score",
        "status",
        band.alias("band"),
        round_half_even(F.col("missing_pct")).cast("int").alias("missing_pct"),
        round_half_even(F.col("duplicate_pct")).cast("int").alias("duplicate_pct"),
        round_half_even(F.col("size_bytes") / 1048576.0, 1).alias("size_mb"),
        F.to_date("modified_at").alias("modified_date"),
    )


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals: datasets, alerts (score below 70), average score
    (half up) and datasets still being cleaned."""
    cards = dataset_scorecards(spark, data_dir)
    return cards.agg(
        F.count("*").alias("datasets"),
        F.count_if(F.col("quality_score") < 70).alias("alerts"),
        F.coalesce(round_half_up(F.avg("quality_score")), F.lit(0)).cast("int").alias("avg_score"),
        F.count_if(F.col("status") == "CLEANING").alias("cleaning"),
    )
