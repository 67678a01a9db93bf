"""The datasets behind a folder of CSV files: each file's typed table and its
quality figures, kept in step with the folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.jobs.file_tables import file_columns, typed_value
from scour.jobs.uploads import null_token_cells, parsed_rows, upload_files
from scour.operators import reports
from scour.operators.types import infer_cell_types, text_number
from scour.session import new_output_path, work_root
from scour.sources import csv_lines
from scour.sources.csv_folder import list_csv_files, read_csv_folder
from scour.sources.tables import read_if_written, write_parquet

#: Column by which the stored tables are laid out in one folder for each file.
FILE = "_file_id"
FIGURES = "rows long, columns int, null_cells long, duplicate_rows long, quality_score int, status string"
CATALOGUE = f"run long, file_id long, file_name string, size_bytes long, modified_ms long, table_path string, {FIGURES}"


def _typed_columns(columns, cell) -> list[Column]:
    """Each of ``columns`` (col_name, spark_type) typed from its text ``cell(column)``. Names that
    differ from an earlier one only in case, as Spark ignores it, get their place as a suffix."""
    names, typed = {FILE}, []
    for i, c in enumerate(columns, 1):
        name = c["col_name"] if c["col_name"].lower() not in names else f"{c['col_name']}_{i}"
        names.add(name.lower())
        typed.append(typed_value(cell(c), c["spark_type"]).alias(name))
    return typed


def save_tables(rows: DataFrame, columns: DataFrame, path: str) -> None:
    """Write every file's typed table to its own folder ``<path>/_file_id=<file_id>``.

    ``rows`` are parsed data rows and ``columns`` the files' typed columns. Files
    with equal columns are written by one job, so many small files don't take one
    each."""
    layout = F.to_json(F.array_sort(F.collect_list(F.struct("col_pos", "col_name", "spark_type"))))
    layouts = columns.groupBy("file_id").agg(layout.alias("layout"))
    kind = "array<struct<col_pos:int,col_name:string,spark_type:string>>"
    for found in layouts.select("layout", F.from_json("layout", kind).alias("columns")).distinct().toLocalIterator():
        own = layouts.where(F.col("layout") == found["layout"]).select("file_id")
        values = null_token_cells(rows.join(own, "file_id"), "values")
        typed = _typed_columns(found["columns"], lambda c: F.col("values")[c["col_pos"] - 1])
        values.select(F.col("file_id").alias(FILE), *typed).write.mode("append").partitionBy(FILE).parquet(path)


def _figures(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Size and quality of every file with data rows."""
    values = null_token_cells(rows, "values").select("file_id", "values", F.size("names").alias("columns"))
    summary = reports.dataset_summary(values, ["file_id"], columns.select("file_id", F.lit("text").alias("semantic_type")))
    return summary.select("file_id", "rows", "columns", "null_cells", "duplicate_rows", "quality_score", "status")


def catalogue_path(spark: SparkSession, folder: str) -> str:
    """Where the catalogue of the files in ``folder`` is kept, one set of rows for each run that changed it."""
    return os.path.join(work_root(spark), f"datasets-{hashlib.sha256(folder.encode()).hexdigest()[:16]}")


def sync_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the catalogue of datasets in step with the CSV files in ``folder``,
    and return every dataset's name, size and quality.

    A file is imported when it is new or its size or time of change differs from
    the catalogue's; the others aren't opened. Removed files leave the catalogue.
    Their tables stay in the work folder until that is cleaned, since a run deletes
    nothing that an earlier one wrote. Files without data rows are no datasets."""
    catalogue = catalogue_path(spark, folder)
    stored = read_if_written(spark, catalogue, CATALOGUE).collect()
    last = max((r["run"] for r in stored), default=0)
    known = {r["file_name"]: r for r in stored if r["run"] == last}
    unchanged = {(name, r["size_bytes"], r["modified_ms"]) for name, r in known.items()}
    files = list_csv_files(spark, folder, {name: r["file_id"] for name, r in known.items()})
    new = [f for f in files if (f.file_name, f.size_bytes, f.modified_ms) not in unchanged]
    figures = {}
    if new:
        tables = new_output_path(spark, "dataset_tables")
        lines = write_parquet(read_csv_folder(spark, folder, new), new_output_path(spark, "dataset_lines"))
        rows = write_parquet(csv_lines.data_rows(lines), new_output_path(spark, "dataset_rows"))
        columns = file_columns(lines, null_token_cells(csv_lines.cells_from_rows(rows)))
        columns = write_parquet(columns, new_output_path(spark, "dataset_columns"))
        save_tables(rows, columns, tables)
        figures = {r["file_id"]: (os.path.join(tables, f"{FILE}={r['file_id']}"), *r[1:]) for r in _figures(rows, columns).collect()}
    nothing = (None, 0, None, None, None, None, None)
    now = []
    for f in files:
        found = figures.get(f.file_id, nothing) if f in new else known[f.file_name][5:]
        now.append((last + 1, f.file_id, f.file_name, f.size_bytes, f.modified_ms, *found))
    current = spark.createDataFrame(now, CATALOGUE)
    if new or len(files) != len(known):
        current.coalesce(1).write.mode("append").parquet(catalogue)
    return current.where("rows > 0").drop("run", "file_id", "size_bytes", "modified_ms", "table_path")


def series_of(file_name: Column) -> Column:
    """What files that continue one another have in common: the name without its ending and its number or date."""
    return F.regexp_replace(F.regexp_replace(file_name, r"\.csv$", ""), r"[0-9 _()-]+$", "")


def merged_columns(cells: DataFrame) -> DataFrame:
    """Every column of every series: how many files have it, its type over all of their
    values, its gaps, and how many files would give it another type.

    ``cells`` holds series, file_id, row_no, col_pos, col_name and value."""
    keys = ["series", "col_name"]
    rows = cells.where("col_pos = 1").groupBy("series").agg(F.count("*").alias("rows"))
    merged = infer_cell_types(cells, keys).select(*keys, "spark_type")
    own = infer_cell_types(cells, [*keys, "file_id"]).select(*keys, "file_id", F.col("spark_type").alias("own_type"))
    number = text_number(F.col("value"))
    counts = cells.groupBy(*keys, "file_id").agg(F.count("value").alias("present"), F.count_if(F.isnan(number)).alias("nan"))
    clash = (F.col("present") > 0) & (F.col("own_type") != F.col("spark_type"))
    by_column = counts.join(own, [*keys, "file_id"]).join(merged, keys).groupBy(*keys, "spark_type").agg(
        F.count("*").alias("files"), F.sum("present").alias("present"), F.sum("nan").alias("nan"), F.count_if(clash).alias("clashing_files")
    )
    gaps = F.col("rows") - F.col("present") + F.when(F.col("spark_type") == "double", F.col("nan")).otherwise(0)
    return by_column.join(rows, "series").select(*keys, "files", "rows", "spark_type", gaps.alias("null_count"), "clashing_files")


def merge_upload_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploaded files that continue one another, such as monthly exports, into
    one typed table per series with each row's file_id, and return its columns."""
    files = upload_files(spark, data_dir).select("file_id", series_of(F.col("file_name")).alias("series")).distinct()
    rows = parsed_rows(spark, data_dir).join(files, "file_id")
    cells = null_token_cells(csv_lines.cells_from_rows(rows)).join(files, "file_id")
    columns = write_parquet(merged_columns(cells), new_output_path(spark, "series_columns"))
    path = new_output_path(spark, "series")
    by_series = columns.groupBy("series").agg(F.array_sort(F.collect_list(F.struct("col_name", "spark_type"))).alias("columns"))
    for i, found in enumerate(by_series.toLocalIterator()):
        own = null_token_cells(rows.where(F.col("series") == found["series"]), "values")
        texts = own.select("file_id", F.map_from_arrays("names", "values").alias("cells"))
        typed = _typed_columns(found["columns"], lambda c: F.try_element_at("cells", F.lit(c["col_name"])))
        texts.select(F.col("file_id").alias(FILE), *typed).write.parquet(os.path.join(path, str(i)))
    return columns
