import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scour.jobs import churn
from scour.operators.clean import CleaningError
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize(
    "job,sql",
    [
        (churn.delete_columns_churn, churn.CHURN_DELETE_COLUMNS_SQL),
        (churn.drop_incomplete_rows_churn, churn.CHURN_COMPLETE_ROWS_SQL),
        (churn.drop_rows_missing_target, churn.CHURN_WITH_TARGET_SQL),
        (churn.impute_mean_churn, churn.CHURN_IMPUTE_MEAN_SQL),
        (churn.impute_median_churn, churn.CHURN_IMPUTE_MEDIAN_SQL),
        (churn.impute_mode_churn, churn.CHURN_IMPUTE_MODE_SQL),
        (churn.impute_constant_churn, churn.CHURN_IMPUTE_CONSTANT_SQL),
        (churn.replace_infinities_churn, churn.CHURN_REPLACE_INFINITIES_SQL),
        (churn.log_transform_income, churn.CHURN_LOG_TRANSFORM_SQL),
        (churn.clip_outliers_churn, churn.CHURN_CLIP_OUTLIERS_SQL),
        (churn.interaction_balance_tenure, churn.CHURN_INTERACTION_SQL),
        (churn.missing_flags_churn, churn.CHURN_MISSING_FLAGS_SQL),
        (churn.label_encode_region, churn.CHURN_LABEL_ENCODE_SQL),
        (churn.billing_flag_auc, churn.CHURN_BILLING_AUC_SQL),
    ],
)
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (churn.standard_scale_churn, churn.CHURN_STANDARD_SCALE_SQL),
        (churn.min_max_scale_churn, churn.CHURN_MIN_MAX_SCALE_SQL),
    ],
)
def test_scaling_matches_sql_or_refuses_nulls(spark, data_dir, job, sql):
    con = duck(data_dir)
    column = "tenure_months" if job is churn.standard_scale_churn else "transaction_qty"
    nulls = con.sql(f"SELECT count(*) - count({column}) FROM churn_profiles").fetchall()[0][0]
    if nulls:
        with pytest.raises(CleaningError):
            job(spark, data_dir)
    else:
        assert_same(job(spark, data_dir), con, sql)


def test_robust_and_approx_quantiles(spark, data_dir):
    con = duck(data_dir)
    exact = {r.col_name: r for r in churn.robust_stats_churn(spark, data_dir).collect()}
    approx = {r.col_name: r for r in churn.approx_quantiles_churn(spark, data_dir).collect()}
    for name, r in exact.items():
        vals = np.array(
            [v[0] for v in con.sql(f"SELECT CAST({name} AS DOUBLE) FROM churn_profiles WHERE {name} IS NOT NULL AND NOT isnan({name})").fetchall()]
        )
        assert r.values == len(vals) == approx[name].values
        if len(vals) == 0:
            assert r.median is None
            continue
        want = np.quantile(vals, [0.25, 0.5, 0.75])
        for got, w in zip((r.q1, r.median, r.q3), want):
            assert got == w or math.isclose(got, w, rel_tol=1e-9, abs_tol=1e-9)
        srt = np.sort(vals)
        n = len(vals)
        for p, got in zip((0.25, 0.5, 0.75), (approx[name].approx_q1, approx[name].approx_median, approx[name].approx_q3)):
            assert got in set(vals)
            lo = np.searchsorted(srt, got, side="left")
            hi = np.searchsorted(srt, got, side="right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_target_correlations_and_leakage(spark, data_dir):
    con = duck(data_dir)
    got = {r.col_name: r.r for r in churn.target_correlations_churn(spark, data_dir).collect()}
    for name in ("age", "balance", "billing_issue_flag", "annual_income"):
        want = con.sql(
            f"SELECT corr(CAST(churned AS DOUBLE), CAST({name} AS DOUBLE)) FROM churn_profiles "
            f"WHERE churned IS NOT NULL AND {name} IS NOT NULL AND isfinite({name})"
        ).fetchall()[0][0]
        assert math.isclose(got[name], want, rel_tol=1e-9, abs_tol=1e-12)
    leaks = {(r.col_name, r.kind) for r in churn.leakage_warnings_churn(spark, data_dir).collect()}
    assert ("billing_issue_flag", "correlation") in leaks
    ratio = con.sql("SELECT count(DISTINCT customer_transaction_id) / count(*) FROM churn_profiles").fetchall()[0][0]
    assert (("customer_transaction_id", "id_like") in leaks) == (ratio > 0.95)
    assert not any(c == "termination_status" for c, _ in leaks)


def test_missingness_correlations_match_pairwise_corr(spark, data_dir):
    con = duck(data_dir)
    got = {(r.col_name, r.other_col): r.r for r in churn.missingness_correlations_churn(spark, data_dir).collect()}
    want = con.sql(
        "SELECT round_even(corr(CAST(annual_income IS NULL AS INTEGER), CAST(age AS DOUBLE)) * 100, 0) / 100 "
        "FROM churn_profiles WHERE age IS NOT NULL"
    ).fetchall()[0][0]
    assert got[("annual_income", "age")] == want


def test_holdout_split_is_stable(spark, data_dir):
    a = churn.holdout_split_churn(spark, data_dir)
    b = churn.holdout_split_churn(spark, data_dir).repartition(7)
    assert a.exceptAll(b).count() == 0
    per_id = a.groupBy("customer_id").agg(F.countDistinct("is_test").alias("sides"))
    assert per_id.where("sides > 1").count() == 0
