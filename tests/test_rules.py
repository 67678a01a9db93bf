"""Rules of the reports, each on rows made up so that changing the rule changes the result."""

import csv
import glob
import math

import numpy as np
import pytest

from scour.jobs import uploads
from scour.operators.types import date_like_columns, infer_cell_types

TYPES = {
    "long": ["1", " -2", "+3 ", "9223372036854775807", "-9223372036854775808"],
    "double": ["1", "2.5", ".5", "1e3", " -Infinity", "nan", "INF"],
    "double, too long": ["1", "9223372036854775808"],
    "boolean": ["True", "FALSE ", "true"],
    "string, odd boolean": ["True", "tRUE"],
    "string, thousands": ["1,000", "2"],
    "string, currency": ["$5", "5"],
    "string, hexadecimal": ["0x10", "1d"],
    "double, no values": [None, None],
}


def test_physical_types(spark):
    rows = [(name, v) for name, values in TYPES.items() for v in values]
    found = {r["col"]: (r["spark_type"], r["has_nulls"]) for r in infer_cell_types(spark.createDataFrame(rows, "col string, value string"), ["col"]).collect()}
    assert found == {name: (name.split(",")[0], None in values) for name, values in TYPES.items()}


def test_date_like_shares(spark):
    dates = ["2024-01-05", "1/2/24", "3.4.2024", "2024 1 5"]
    rows = [(dates[i % 4] if i < 76 else "soon", dates[i % 4] if i < 75 else "2024-01-05 10:00", None, 7) for i in range(100)]
    found = {r["col_name"]: (r["match_share"], r["is_date_like"]) for r in date_like_columns(spark.createDataFrame(rows, "a string, b string, c string, d int")).collect()}
    assert found == {"a": (0.76, True), "b": (0.75, False), "c": (None, False)}


def test_overview_adds_up_the_scorecards(spark, sf001):
    cards = uploads.dataset_scorecards(spark, sf001).collect()
    found = uploads.quality_overview(spark, sf001).first()
    assert found["datasets"] == len(cards) and found["alerts"] == sum(c["quality_score"] < 70 for c in cards)
    assert found["avg_score"] == math.floor(sum(c["quality_score"] for c in cards) / len(cards) + 0.5)
    assert found["cleaning"] == sum(c["status"] == "CLEANING" for c in cards)
