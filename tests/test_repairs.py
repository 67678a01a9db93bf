"""Numbering, encoding, filling and counting on small rows made up for the tests."""

import os


from scour.jobs import ledger
from scour.operators.spellings import inconsistent_spellings
from scour.sources import csv_lines
from tests.oracle import assert_same, duck


def test_sorted_ledger_is_numbered_without_gaps(spark, data_root):
    rows = ledger.sort_rows_ledger(spark, os.path.join(data_root, "sf0.01")).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["quantity"] if r["quantity"] is not None else float("inf"), r["entry_id"], r["recorded_at"]) for r in rows]
    assert keys == sorted(keys)


def test_a_stray_quote_stays_in_its_record(spark):
    lines = spark.createDataFrame([(1, 1, "a,b"), (1, 2, '"x,1'), (1, 3, "y,2"), (1, 4, '"p\nq",3')], "file_id long, line_no long, line string")
    rows = {r["line_no"]: r["values"] for r in csv_lines.data_rows(lines).collect()}
    assert rows[3] == ["y", "2"] and rows[4] == ["p\nq", "3"] and len(rows) == 3


def test_spellings(spark, data_root):
    df = spark.createDataFrame([("Ab c", 1), (" ab  C", 2), ("Ab c", 3), ("áb c", 4), (None, 5), (" ", 6)], "t string, n int")
    got = {(r["value"], r["rows"], r["preferred"]) for r in inconsistent_spellings(df).collect()}
    assert got == {("Ab c", 2, "Ab c"), (" ab  C", 1, "Ab c")}
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(ledger.inconsistent_spellings_ledger(spark, data_dir), duck(data_dir), ledger.LEDGER_INCONSISTENT_SPELLINGS_SQL)
