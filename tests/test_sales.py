"""The curated ledger on rows made up for each rule, and its join to customers against SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scour.jobs import sales
from scour.session import read_table
from tests.oracle import assert_same, duck

DAY = dt.datetime(2024, 1, 5)


def _entry(entry_id, at=0, **given):
    row = {
        "entry_id": entry_id, "sale_date": "2024-01-05", "recorded_at": DAY + dt.timedelta(hours=at), "customer_ref": "CUST-000000007", "product_name": "Kettle",
        "region": "North", "sales_rep": "Ana", "channel": "web", "quantity": 2, "unit_price": "1.5", "total_amount": 3.0, "discount_code": None, "comment": None,
    }
    return tuple((row | given).values())


def test_each_rule_of_the_curated_ledger(spark, sf001):
    rows = [
        _entry(1, 5, region="South"), _entry(1, 2, region=" North"), _entry(1, 2, region=" North"),  # sent again later, and copied
        _entry(2), _entry(2, quantity=3),  # two versions at one time
        _entry(3, sale_date="soon"), _entry(4, total_amount=float("nan"), unit_price="N/A"),
        _entry(5, total_amount=float("inf"), customer_ref=" cust-12 "), _entry(6, total_amount=None, quantity=-1, customer_ref="CUST-99999999999999999999"),
        _entry(7, product_name="KETTLE ", comment=" n/a ", customer_ref="X"), _entry(8, sale_date=None, total_amount=None, unit_price=None),
    ]
    schema = read_table(spark, sf001, "sales_ledger").select(*[F.col(c) for c in ("entry_id", "sale_date", "recorded_at", "customer_ref", "product_name", "region", "sales_rep", "channel", "quantity", "unit_price", "total_amount", "discount_code", "comment")]).schema
    found = {r["entry_id"]: r for r in sales.curated(spark.createDataFrame(rows, schema)).collect()}
    assert {i: r["status"] for i, r in found.items()} == {1: "clean", 2: "conflict", 3: "no_date", 4: "no_amount", 5: "clean", 6: "clean", 7: "clean", 8: "no_date"}
    assert (found[1]["region"], found[1]["recorded_at"], found[1]["customer_id"]) == ("North", DAY + dt.timedelta(hours=2), 7)
    assert (found[5]["total_amount"], found[5]["customer_id"]) == (3.0, 12) and (found[6]["total_amount"], found[6]["customer_id"]) == (-1.5, None)
    assert (found[7]["product_name"], found[7]["comment"], found[7]["customer_id"]) == ("Kettle", None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_equal_sql_over_the_curated_ledger(spark, data_root, folder, tmp_path, monkeypatch):
    data_dir = f"{data_root}/{folder}"
    curated = sales.curate_ledger(spark, data_dir)
    curated.write.parquet(str(tmp_path / "curated"))
    monkeypatch.setattr(sales, "curate_ledger", lambda *_: spark.read.parquet(str(tmp_path / "curated")))
    ledger = read_table(spark, data_dir, "sales_ledger")
    assert 0 < curated.count() == curated.select("entry_id").distinct().count() < ledger.select("entry_id").distinct().count()
    con = duck(data_dir)
    con.execute(f"CREATE VIEW curated AS SELECT * FROM '{tmp_path}/curated/*.parquet'")
    assert_same(sales.customer_sales_features(spark, data_dir), con, sales.CUSTOMER_SALES_FEATURES_SQL)
