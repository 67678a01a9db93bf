"""Datasets kept in step with a folder of CSV files made up for the tests."""

import glob
import os

from pyspark.sql import functions as F

import scour.jobs.datasets as datasets
from scour.jobs.datasets import catalogue_path, sync_csv_folder
from scour.session import work_root

NAMES = ["2.csv", "sales_2.csv", "customers.csv", "été [1]*.csv", "_own {a}.csv", "a b%20c.csv"]


def _found(df):
    return {r["file_name"]: (r["rows"], r["columns"], r["null_cells"], r["duplicate_rows"]) for r in df.collect()}


def test_tables_keep_their_types(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("id,Price,price,seen\n1,1.5,x,true\n2,NA,,false\n")
    sync_csv_folder(spark, str(tmp_path))
    path = spark.read.parquet(catalogue_path(spark, str(tmp_path))).first()["table_path"]
    table = spark.read.parquet(path)
    assert table.dtypes == [("id", "bigint"), ("Price", "double"), ("price_3", "string"), ("seen", "boolean")]
    assert [tuple(r) for r in table.orderBy(F.col("id")).collect()] == [(1, 1.5, "x", True), (2, None, None, False)]


def test_series_are_merged_by_column_name(spark, tmp_path):
    files = {1: ("sales_2024-01.csv", ["day,n,x", "a,1,1.5", "b,,nan"]), 2: ("sales_2024-02 (1).csv", ["x,n,N", "2,7,q", "3,many,NA"]), 3: ("sales.csv", ["n"]), 4: ("Sales 3.csv", ["n", "0"])}
    stamp = "timestamp_ntz '2024-01-01 00:00:00'"
    spark.createDataFrame([(i, name) for i, (name, _) in files.items()], "file_id long, file_name string").selectExpr("*", f"{stamp} AS modified_at").write.parquet(str(tmp_path / "upload_files.parquet"))
    lines = [(i, n, line) for i, (_, rows) in files.items() for n, line in enumerate(rows, 1)]
    spark.createDataFrame(lines, "file_id long, line_no long, line string").write.parquet(str(tmp_path / "upload_lines.parquet"))
    before = set(glob.glob(f"{work_root(spark)}/series-*"))
    found = {tuple(r) for r in datasets.merge_upload_series(spark, str(tmp_path)).collect()}
    assert found == {
        ("sales", "day", 1, 4, "string", 2, 0), ("sales", "n", 2, 4, "string", 1, 1), ("sales", "x", 2, 4, "double", 1, 1), ("sales", "N", 1, 4, "string", 3, 0),
        ("Sales", "n", 1, 1, "long", 0, 0),
    }
    (path,) = set(glob.glob(f"{work_root(spark)}/series-*")) - before
    tables = [sorted(map(tuple, spark.read.parquet(t).collect()), key=str) for t in glob.glob(f"{path}/*")]
    assert sorted(tables, key=len) == [[(4, 0)], [(1, None, "a", "1", 1.5), (1, None, "b", None, None), (2, "q", None, "7", 2.0), (2, None, None, "many", 3.0)]]
