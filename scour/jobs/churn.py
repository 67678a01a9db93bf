"""Jobs over the customer export used to predict churn (``churn_profiles``).

Single-column cleaning actions, feature actions, quantile audits and the
target diagnostics that come before modelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.operators import clean, diagnose, features, profile
from scour.operators.evaluate import binary_auc, holdout_flag
from scour.session import new_output_path, read_table
from scour.sources.tables import write_parquet, write_with_row_audit

CHURN = "churn_profiles"
TARGET = "churned"
TIME_COLUMN = "signup_date"


def churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHURN)


def delete_columns_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the free-text columns legacy_notes and notes."""
    return clean.delete_columns(churn_table(spark, data_dir), ["legacy_notes", "notes"])


CHURN_DELETE_COLUMNS_SQL = "SELECT * EXCLUDE (legacy_notes, notes) FROM churn_profiles"


def drop_incomplete_rows_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick clean: keep rows with no null in any column; write them to a new
    folder with a row audit (rows dropped) and return the written table."""
    churn = churn_table(spark, data_dir)
    return write_with_row_audit(spark, churn, clean.drop_na_rows(churn), new_output_path(spark, "drop_incomplete_rows"))


CHURN_COMPLETE_ROWS_SQL = "SELECT * FROM churn_profiles WHERE COLUMNS(*) IS NOT NULL"


def drop_rows_missing_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose churn target is null, before modelling."""
    return clean.drop_rows_where_null(churn_table(spark, data_dir), [TARGET])


CHURN_WITH_TARGET_SQL = "SELECT * FROM churn_profiles WHERE churned IS NOT NULL"


def impute_mean_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing age, annual income and credit score with column means."""
    return clean.impute_mean(churn_table(spark, data_dir), ["age", "annual_income", "credit_score"])


CHURN_IMPUTE_MEAN_SQL = """
SELECT * REPLACE (
  coalesce(CAST(age AS DOUBLE), avg(age) OVER ()) AS age,
  coalesce(annual_income, avg(annual_income) OVER ()) AS annual_income,
  coalesce(CAST(credit_score AS DOUBLE), avg(credit_score) OVER ()) AS credit_score)
FROM churn_profiles
"""


def impute_median_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing annual income, credit score and lifetime value with each
    column's exact interpolated median."""
    return clean.impute_median(churn_table(spark, data_dir), ["annual_income", "credit_score", "lifetime_value"])


CHURN_IMPUTE_MEDIAN_SQL = """
SELECT * REPLACE (
  coalesce(annual_income, (SELECT quantile_cont(annual_income, 0.5) FROM churn_profiles)) AS annual_income,
  coalesce(CAST(credit_score AS DOUBLE), (SELECT quantile_cont(credit_score, 0.5) FROM churn_profiles)) AS credit_score,
  coalesce(lifetime_value, (SELECT quantile_cont(lifetime_value, 0.5) FROM churn_profiles)) AS lifetime_value)
FROM churn_profiles
"""


def impute_mode_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing plan tier, region, promo flag and support calls with the
    most frequent value (smallest on ties)."""
    return clean.impute_mode(churn_table(spark, data_dir), ["plan_tier", "region", "is_promo", "support_calls"])


CHURN_IMPUTE_MODE_SQL = """
SELECT * REPLACE (
  coalesce(plan_tier, (SELECT plan_tier FROM churn_profiles WHERE plan_tier IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS plan_tier,
  coalesce(region, (SELECT region FROM churn_profiles WHERE region IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS region,
  coalesce(is_promo, (SELECT is_promo FROM churn_profiles WHERE is_promo IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS is_promo,
  coalesce(support_calls, (SELECT support_calls FROM churn_profiles WHERE support_calls IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS support_calls)
FROM churn_profiles
"""


def impute_constant_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing credit score, region and balance with constants given as
    text ('0', 'unknown', '3.5'), each cast to its column's type."""
    df = churn_table(spark, data_dir)
    for column, value in (("credit_score", "0"), ("region", "unknown"), ("balance", "3.5")):
        df = clean.impute_constant(df, column, value)
    return df


CHURN_IMPUTE_CONSTANT_SQL = """
SELECT * REPLACE (coalesce(credit_score, 0) AS credit_score, coalesce(region, 'unknown') AS region,
  coalesce(balance, 3.5) AS balance)
FROM churn_profiles
"""


def replace_infinities_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn +/-Infinity and NaN in every double column into null."""
    return clean.replace_infinities(churn_table(spark, data_dir))


CHURN_REPLACE_INFINITIES_SQL = """
SELECT * REPLACE (
  CASE WHEN isinf(billing_issue_flag) OR isnan(billing_issue_flag) THEN NULL ELSE billing_issue_flag END AS billing_issue_flag,
  CASE WHEN isinf(balance) OR isnan(balance) THEN NULL ELSE balance END AS balance,
  CASE WHEN isinf(annual_income) OR isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income,
  CASE WHEN isinf(lifetime_value) OR isnan(lifetime_value) THEN NULL ELSE lifetime_value END AS lifetime_value)
FROM churn_profiles
"""


def standard_scale_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the population z-score of tenure; fails when tenure holds nulls.
    The median and interquartile range of the input are written as an audit."""
    churn = churn_table(spark, data_dir)
    scaled = clean.standard_scale(churn, "tenure_months")
    audit = profile.robust_stats(churn, ["tenure_months"])
    write_parquet(audit.coalesce(1), new_output_path(spark, "standard_scale_audit"))
    return scaled


CHURN_STANDARD_SCALE_SQL = """
SELECT *, CASE WHEN stddev_pop(tenure_months) OVER () = 0 THEN 0.0
  ELSE (tenure_months - avg(tenure_months) OVER ()) / stddev_pop(tenure_months) OVER () END AS tenure_months_standard_scaled
FROM churn_profiles
"""


def min_max_scale_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append transaction quantity rescaled to [0, 1]; fails on nulls."""
    return clean.min_max_scale(churn_table(spark, data_dir), "transaction_qty")


CHURN_MIN_MAX_SCALE_SQL = """
SELECT *, CASE WHEN max(transaction_qty) OVER () = min(transaction_qty) OVER () THEN 0.0
  ELSE (transaction_qty - min(transaction_qty) OVER ()) / (max(transaction_qty) OVER () - min(transaction_qty) OVER ()) END
  AS transaction_qty_minmax_scaled
FROM churn_profiles
"""


def log_transform_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace annual income and balance by ln(1 + x); x <= -1 gives null."""
    return features.log_transform(churn_table(spark, data_dir), ["annual_income", "balance"])


CHURN_LOG_TRANSFORM_SQL = """
SELECT * REPLACE (
  CASE WHEN annual_income > -1 THEN ln(1 + annual_income) END AS annual_income,
  CASE WHEN balance > -1 THEN ln(1 + balance) END AS balance)
FROM churn_profiles
"""


def clip_outliers_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp annual income and transaction quantity to their IQR fences."""
    return features.clip_outliers(churn_table(spark, data_dir), ["annual_income", "transaction_qty"])


CHURN_CLIP_OUTLIERS_SQL = """
WITH q AS (
  SELECT quantile_cont(annual_income, 0.25) AS a1, quantile_cont(annual_income, 0.75) AS a3,
         quantile_cont(transaction_qty, 0.25) AS t1, quantile_cont(transaction_qty, 0.75) AS t3
  FROM churn_profiles),
f AS (SELECT a1 - 1.5 * (a3 - a1) AS alo, a3 + 1.5 * (a3 - a1) AS ahi,
             t1 - 1.5 * (t3 - t1) AS tlo, t3 + 1.5 * (t3 - t1) AS thi FROM q)
SELECT c.* REPLACE (
  CASE WHEN annual_income < alo THEN alo WHEN annual_income > ahi THEN ahi ELSE annual_income END AS annual_income,
  CASE WHEN transaction_qty < tlo THEN tlo WHEN transaction_qty > thi THEN thi ELSE CAST(transaction_qty AS DOUBLE) END AS transaction_qty)
FROM churn_profiles c, f
"""


def interaction_balance_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append balance times tenure months as a new feature."""
    return features.create_interaction(churn_table(spark, data_dir), "balance", "tenure_months")


CHURN_INTERACTION_SQL = "SELECT *, balance * tenure_months AS balance_x_tenure_months FROM churn_profiles"


def date_features_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append year, quarter, month, day and weekday of the parsed signup date."""
    return features.create_date_features(churn_table(spark, data_dir), TIME_COLUMN)


def missing_flags_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 0/1 missing flags for age, annual income and credit score."""
    return features.create_missing_flag(churn_table(spark, data_dir), ["age", "annual_income", "credit_score"])


CHURN_MISSING_FLAGS_SQL = """
SELECT *, CAST(age IS NULL AS INTEGER) AS age_is_missing, CAST(annual_income IS NULL AS INTEGER) AS annual_income_is_missing,
  CAST(credit_score IS NULL AS INTEGER) AS credit_score_is_missing
FROM churn_profiles
"""


def label_encode_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace region text by its code 0..k-1 in sorted order of regions."""
    return features.label_encode(churn_table(spark, data_dir), ["region"])


CHURN_LABEL_ENCODE_SQL = """
WITH codes AS (SELECT region AS r, CAST(row_number() OVER (ORDER BY region) - 1 AS BIGINT) AS code
               FROM (SELECT DISTINCT region FROM churn_profiles WHERE region IS NOT NULL))
SELECT c.* REPLACE (codes.code AS region) FROM churn_profiles c LEFT JOIN codes ON c.region = codes.r
"""


def one_hot_plan_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand plan_tier into one 0/1 column per category (reverting when more
    than 50 columns would be added)."""
    return features.one_hot_encode(churn_table(spark, data_dir), ["plan_tier"])


def robust_stats_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles and IQR of every numeric column (exact)."""
    return profile.robust_stats(churn_table(spark, data_dir))


def approx_quantiles_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric column from a bounded sketch
    (rank error well within 1% of the values)."""
    r = profile.robust_stats(churn_table(spark, data_dir), exact=False)
    return r.select(
        "col_name",
        F.col("q1").alias("approx_q1"),
        F.col("median").alias("approx_median"),
        F.col("q3").alias("approx_q3"),
        "values",
    )


def target_correlations_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every other numeric column with the churn target."""
    return diagnose.target_correlations(churn_table(spark, data_dir), TARGET)


def leakage_warnings_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns almost perfectly correlated with churn, and near-unique ids."""
    return diagnose.leakage_warnings(churn_table(spark, data_dir), TARGET)


def missingness_correlations_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, the numeric columns its missingness correlates with
    beyond 0.3."""
    return diagnose.missingness_correlations(churn_table(spark, data_dir))


def holdout_split_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of rows with a churn target, by customer id."""
    rows = clean.drop_rows_where_null(churn_table(spark, data_dir), [TARGET])
    return rows.select("customer_id", holdout_flag(F.col("customer_id")).alias("is_test"))


def billing_flag_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the billing issue flag as a score for churn."""
    return binary_auc(churn_table(spark, data_dir), TARGET, "billing_issue_flag")


CHURN_BILLING_AUC_SQL = """
WITH r AS (SELECT churned AS y, billing_issue_flag AS s FROM churn_profiles WHERE churned IS NOT NULL AND billing_issue_flag IS NOT NULL),
p AS (SELECT s FROM r WHERE y = (SELECT max(y) FROM r)), n AS (SELECT s FROM r WHERE y <> (SELECT max(y) FROM r)),
c AS (SELECT (SELECT count(*) FROM p) AS pos, (SELECT count(*) FROM n) AS neg,
  (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) FROM p, n) AS w)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN w / (pos * neg) END AS auc, pos AS positives, neg AS negatives FROM c
"""
