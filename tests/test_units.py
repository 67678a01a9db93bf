import math

import pandas as pd
import pytest
from scour.operators import profile


def test_quality_thresholds(spark):
    # 10 rows x 1 column, one null: missing 10%, score 90 is not above 90.
    df = spark.createDataFrame([(None,)] + [(i,) for i in range(9)], "a long")
    s = profile.quality_summary(df).first()
    assert s.missing_pct == 10.0 and s.quality_score == 90 and s.status == "CLEANING"
