import pytest
from pyspark.sql import functions as F

from scour.functions.dates import parse_mixed_timestamp
from scour.functions.numbers import is_finite
from scour.jobs import streams
from scour.streaming.commits import committed
from scour.streaming.ledger import daily_quality_stream, dedupe_stream, late_cutoff_stream
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_dedupe_keeps_earliest_arrival(spark, data_dir):
    got = streams.stream_dedupe_ledger(spark, data_dir).select("entry_id", "recorded_at")
    sql = "SELECT entry_id, min(recorded_at) FROM sales_ledger GROUP BY entry_id"
    assert_same(got, duck(data_dir), sql)


def test_daily_quality_matches_sql(spark, data_dir):
    sql = """
    WITH f AS (SELECT entry_id, CAST(min(recorded_at) AS DATE) AS day FROM sales_ledger GROUP BY entry_id),
    d AS (SELECT CAST(recorded_at AS DATE) AS day, count(*) AS rows,
            sum((entry_id IS NULL)::INT + (sale_date IS NULL)::INT + (recorded_at IS NULL)::INT + (customer_ref IS NULL)::INT
              + (product_name IS NULL)::INT + (region IS NULL)::INT + (sales_rep IS NULL)::INT + (channel IS NULL)::INT
              + (quantity IS NULL)::INT + (unit_price IS NULL)::INT + (total_amount IS NULL OR isnan(total_amount))::INT
              + (discount_code IS NULL)::INT + (comment IS NULL)::INT) AS null_cells
          FROM sales_ledger GROUP BY 1)
    SELECT d.day, d.rows, CAST(d.null_cells AS BIGINT), d.rows - coalesce((SELECT count(*) FROM f WHERE f.day = d.day), 0)
    FROM d
    """
    assert_same(streams.stream_ledger_quality_daily(spark, data_dir), duck(data_dir), sql)


def test_late_cutoff_matches_batch(spark, data_dir):
    got = streams.daily_sales_late_cutoff(spark, data_dir)
    ledger = spark.read.parquet(f"{data_dir}/sales_ledger.parquet")
    day = F.to_date(parse_mixed_timestamp(F.col("sale_date")))
    staged = ledger.select(day.alias("sale_day"), "recorded_at", "total_amount").where("sale_day IS NOT NULL")
    on_time = F.col("recorded_at") < F.date_add("sale_day", 8).cast("timestamp_ntz")
    want = staged.groupBy("sale_day").agg(
        F.count_if(on_time).alias("rows"),
        F.coalesce(F.sum(F.when(on_time & is_finite(F.col("total_amount")), F.col("total_amount"))), F.lit(0.0)).alias("amount"),
        F.count_if(~on_time).alias("too_late"),
    ).where("rows > 0")
    g = {r.sale_day: (r.rows, round(r.amount, 6), r.too_late) for r in got.collect()}
    w = {r.sale_day: (r.rows, round(r.amount, 6), r.too_late) for r in want.collect()}
    assert g == w


@pytest.fixture(scope="module")
def small_files(spark, tmp_path_factory):
    """Ten sales in several small files, and their schema."""
    path = str(tmp_path_factory.mktemp("arriving") / "sales")
    rows = spark.range(10).selectExpr("id % 7 AS entry_id", "timestamp_ntz '2024-03-05 10:00:00' AS recorded_at", "'2024-03-04' AS sale_date", "1.5D AS total_amount")
    rows.repartition(5, "entry_id").write.option("maxRecordsPerFile", 2).parquet(path)
    return path, spark.read.parquet(path).schema


def test_small_files_share_a_batch_of_the_cutoff(spark, small_files, tmp_path):
    got = late_cutoff_stream(spark, *small_files, str(tmp_path)).collect()
    assert [(r["rows"], r["amount"], r["too_late"]) for r in got] == [(10, 15.0, 0)]
    assert len(committed(spark, str(tmp_path / "partials"))) == 1


def test_small_files_share_a_batch_of_daily_quality(spark, small_files, tmp_path):
    got = daily_quality_stream(spark, *small_files, str(tmp_path)).collect()
    assert [(r["rows"], r["null_cells"], r["repeats"]) for r in got] == [(10, 0, 3)]
    assert len(committed(spark, str(tmp_path / "days"))) == 1


def test_small_files_share_a_batch_of_first_arrivals(spark, small_files, tmp_path):
    got = dedupe_stream(spark, *small_files, str(tmp_path)).collect()
    assert sorted(r["entry_id"] for r in got) == list(range(7))
    assert len(committed(spark, str(tmp_path / "rows"))) == 1


def test_daily_quality_stores_days_without_grouping_them(spark, tmp_path):
    rows = spark.sql("SELECT id % 4 AS entry_id, TIMESTAMP_NTZ '2024-01-01 12:00:00' + make_dt_interval(CAST(id AS INT)) AS recorded_at FROM range(10)")
    rows.coalesce(1).write.parquet(str(tmp_path / "in"))
    got = daily_quality_stream(spark, str(tmp_path / "in"), rows.schema, str(tmp_path / "out"))
    assert [r["repeats"] for r in got.orderBy("day").collect()] == [0] * 4 + [1] * 6
    assert spark.read.parquet(*committed(spark, str(tmp_path / "out" / "first_days")).values()).count() == 10
