import shutil

import pytest
from pyspark.sql import functions as F

from scour.jobs import ledger
from scour.operators import browse, profile
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize(
    "job,sql",
    [
        (ledger.quality_score_ledger, ledger.LEDGER_QUALITY_SCORE_SQL),
        (ledger.filter_rows_ledger, ledger.LEDGER_FILTER_ROWS_SQL),
        (ledger.page_rows_ledger, ledger.LEDGER_PAGE_ROWS_SQL),
        (ledger.last_page_ledger, ledger.LEDGER_LAST_PAGE_SQL),
        (ledger.group_rows_ledger, ledger.LEDGER_GROUP_ROWS_SQL),
        (ledger.coerce_unit_price, ledger.LEDGER_UNIT_PRICE_SQL),
    ],
)
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_sort_positions_follow_keys(spark, data_dir):
    got = ledger.sort_rows_ledger(spark, data_dir)
    con = duck(data_dir)
    want = con.sql(
        "SELECT row_number() OVER (ORDER BY quantity DESC NULLS LAST, entry_id, recorded_at) AS pos, "
        "entry_id, quantity, recorded_at FROM sales_ledger"
    ).fetchall()
    rows = sorted((r.pos, r.entry_id, r.quantity, r.recorded_at) for r in got.select("pos", "entry_id", "quantity", "recorded_at").collect())
    assert rows == sorted(want)


def test_dedupe_keeps_one_of_each(spark, data_dir):
    got = ledger.dedupe_ledger(spark, data_dir)
    con = duck(data_dir)
    n = con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM sales_ledger)").fetchall()[0][0]
    assert got.count() == n
    assert got.distinct().count() == n


def test_column_counts_exact_and_approx(spark, data_dir):
    exact = {r.col_name: r for r in ledger.column_counts_ledger(spark, data_dir).collect()}
    approx = {r.col_name: r for r in ledger.approx_distinct_ledger(spark, data_dir).collect()}
    con = duck(data_dir)
    n = con.sql("SELECT count(DISTINCT comment), count(*) - count(comment) FROM sales_ledger").fetchall()[0]
    assert exact["comment"].distinct_values == n[0]
    assert exact["comment"].null_count == n[1]
    nan_nulls = con.sql("SELECT count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) FROM sales_ledger").fetchall()[0][0]
    assert exact["total_amount"].null_count == nan_nulls
    for name, r in exact.items():
        assert approx[name].null_count == r.null_count
        if r.distinct_values < 100:
            assert approx[name].approx_distinct == r.distinct_values
        else:
            assert abs(approx[name].approx_distinct - r.distinct_values) <= 0.05 * r.distinct_values


def test_quick_search_every_word_in_some_column(spark, data_dir):
    got = ledger.quick_search_ledger(spark, data_dir)
    for r in got.limit(50).collect():
        texts = [str(v).lower() for v in r if v is not None]
        assert any("amber" in t for t in texts) and any("north" in t for t in texts)


def test_null_tokens_idempotent(spark, data_dir):
    once = ledger.normalize_ledger_null_tokens(spark, data_dir)
    twice = ledger.normalize_null_tokens(once)
    assert once.exceptAll(twice).count() == 0
    assert once.where(F.col("unit_price").isin("N/A", "null", "NaN", "")).count() == 0


def test_pages_of_a_snapshot_read_only_their_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(browse, "BLOCK_ROWS", 120)
    df = spark.createDataFrame([((i * 7919) % 1000, f"r{i}") for i in range(1000)], "k int, t string")
    browse.write_snapshot(df, [("k", "desc")], str(tmp_path / "sorted"))
    snapshot = spark.read.parquet(str(tmp_path / "sorted"))
    for page in (1, 2, 13, 20, 21):
        found = browse.snapshot_page(snapshot, page, 50)
        want = browse.page_rows(df, [("k", "desc")], page, 50)
        assert found.columns == want.columns and sorted(found.collect()) == sorted(want.collect())
    for block in (tmp_path / "sorted").glob("_block=*"):
        if block.name != "_block=5":
            shutil.move(block, tmp_path / f"other{block.name}")
    assert browse.snapshot_page(spark.read.parquet(str(tmp_path / "sorted")), 13, 50).count() == 50


def test_rows_differ_where_only_their_nulls_do(spark):
    rows = [(None, 1, 0.0), (1, None, 0.0), (1, None, -0.0), (1, 1, float("nan")), (1, 1, float("nan")), (1, 1, None)]
    found = profile.quality_summary(spark.createDataFrame(rows, "a int, b int, x double")).first()
    assert (found["rows"], found["duplicate_rows"], found["null_cells"]) == (6, 2, 6)
