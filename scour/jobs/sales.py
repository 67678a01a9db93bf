"""Jobs that turn the raw ledger into sales that can be relied on, and join them to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.dates import parse_mixed_timestamp
from scour.functions.nulls import null_token_free
from scour.functions.numbers import is_finite, parse_plain_number
from scour.jobs.churn import churn_table
from scour.jobs.ledger import LEDGER
from scour.operators.profile import row_digest
from scour.operators.spellings import inconsistent_spellings
from scour.session import new_output_path, read_table
from scour.sources.tables import write_parquet

TEXTS = ("product_name", "region", "sales_rep", "channel", "discount_code", "comment")
CLEAN = "clean"


def first_arrivals(ledger: DataFrame) -> DataFrame:
    """One row for each entry, the one that arrived first, and ``conflict``: whether
    a different row of the entry arrived at the same time.

    Everything is combined before the shuffle, so an entry that was sent again and
    again costs no more than any other."""
    rows = ledger.select(F.struct(*ledger.columns).alias("row"), row_digest(ledger)[0])
    arrival = F.col("row.recorded_at")
    first = rows.groupBy("row.entry_id").agg(
        F.min_by("row", F.struct(arrival, "_h1")).alias("row"),
        F.min(F.struct(arrival, F.col("_h1").alias("h"))).alias("least"),
        F.min(F.struct(arrival, F.bitwise_not("_h1").alias("h"))).alias("most"),
    )
    return first.select("row.*", (F.col("least.h") != F.bitwise_not("most.h")).alias("conflict"))


def curated(ledger: DataFrame) -> DataFrame:
    """Every entry once, typed and with one spelling for each thing, and its ``status``:
    'clean', or why it can't be repaired ('conflict', 'no_date', 'no_amount')."""
    spellings = inconsistent_spellings(ledger.select(*TEXTS)).select("col_name", "value", "preferred")
    # Stored, so that Spark knows its size and broadcasts it if that is small.
    spellings = write_parquet(spellings, new_output_path(ledger.sparkSession, "spellings"))
    entries = first_arrivals(ledger)
    for c in TEXTS:
        known = spellings.where(F.col("col_name") == c).select(F.col("value").alias(c), F.col("preferred").alias("_preferred"))
        text = F.regexp_replace(F.coalesce("_preferred", c), r"^\s+|\s+$", "")
        entries = entries.join(known, c, "left").withColumn(c, null_token_free(text)).drop("_preferred")
    price = parse_plain_number(F.col("unit_price"))
    typed = entries.select(
        "entry_id",
        parse_mixed_timestamp(F.col("sale_date")).alias("sale_ts"),
        "recorded_at",
        F.regexp_extract("customer_ref", r"(?i)^\s*CUST-([0-9]+)\s*$", 1).try_cast("long").alias("customer_id"),
        "product_name", "region", "sales_rep", "channel", "quantity",
        price.alias("unit_price"),
        "total_amount", "discount_code", "comment", "conflict",
    )
    amount = F.when(is_finite(F.col("total_amount")), F.col("total_amount")).otherwise(F.col("quantity") * F.col("unit_price"))
    typed = typed.withColumn("total_amount", amount)
    status = (
        F.when(F.col("conflict"), "conflict")
        .when(F.col("sale_ts").isNull(), "no_date")
        .when(F.coalesce(is_finite(F.col("total_amount")), F.lit(False)), CLEAN)
        .otherwise("no_amount")
    )
    return typed.withColumn("status", status).drop("conflict")


def curate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as one clean, typed row per sale. Written in one pass together with
    the entries that can't be repaired, which get a folder for each reason."""
    path = new_output_path(spark, "curated_ledger")
    entries = write_parquet(curated(read_table(spark, data_dir, LEDGER)), path, partition_by=["status"])
    return entries.where(F.col("status") == CLEAN).drop("status")


def sales_features(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Buying behaviour of every customer in ``customers`` (customer_id), also of those who bought nothing.

    Sales are first counted by customer and product, so a customer with a tenth of
    all sales is no heavier than the number of products."""
    day, product = F.col("sale_ts").cast("date"), F.col("product_name")
    latest = sales.agg(F.max(day)).first()[0]
    by_product = sales.where("customer_id IS NOT NULL").groupBy("customer_id", "product_name").agg(
        F.count("*").alias("n"), F.count_if(F.col("quantity") < 0).alias("returns"), F.sum("total_amount").alias("amount"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    features = by_product.groupBy("customer_id").agg(
        F.sum("n").alias("sales"), F.sum("returns").alias("returns"), F.sum("amount").alias("amount"), F.count("product_name").alias("products"),
        F.min(F.when(product.isNotNull(), F.struct((-F.col("n")).alias("n"), product)))["product_name"].alias("top_product"),
        F.min("first").alias("first_sale"), F.max("last").alias("last_sale"),
    )
    none = F.lit(0).cast("long")
    return customers.select("customer_id").distinct().join(features, "customer_id", "left").select(
        "customer_id", F.coalesce("sales", none).alias("sales"), F.coalesce("returns", none).alias("returns"), F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("products", none).alias("products"), "top_product", "first_sale", "last_sale",
        F.datediff(F.lit(latest).cast("date"), "last_sale").alias("days_since_last"),
    )


def customer_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying behaviour of every customer from the curated ledger. Sales of nobody in
    the customer table are written to a table of their own."""
    customers, sales = churn_table(spark, data_dir), curate_ledger(spark, data_dir)
    known = sales.where("customer_id IS NOT NULL")
    unmatched = known.join(customers.select("customer_id").distinct(), "customer_id", "left_anti").unionByName(sales.where("customer_id IS NULL"))
    unmatched.write.parquet(new_output_path(spark, "unmatched_sales"))
    return sales_features(customers, sales)


CUSTOMER_SALES_FEATURES_SQL = """
WITH by_product AS (
  SELECT customer_id, product_name, count(*) AS n FROM curated WHERE product_name IS NOT NULL GROUP BY ALL
), top AS (
  SELECT customer_id, first(product_name ORDER BY n DESC, product_name) AS top_product FROM by_product GROUP BY customer_id
), f AS (
  SELECT customer_id, count(*) AS sales, count(*) FILTER (WHERE quantity < 0) AS returns, sum(total_amount) AS amount,
         count(DISTINCT product_name) AS products, min(sale_ts)::DATE AS first_sale, max(sale_ts)::DATE AS last_sale
  FROM curated GROUP BY customer_id
)
SELECT customer_id, coalesce(sales, 0) AS sales, coalesce(returns, 0) AS returns, coalesce(amount, 0) AS amount, coalesce(products, 0) AS products,
       top_product, first_sale, last_sale, ((SELECT max(sale_ts)::DATE FROM curated) - last_sale)::INTEGER AS days_since_last
FROM (SELECT DISTINCT customer_id FROM churn_profiles) LEFT JOIN f USING (customer_id) LEFT JOIN top USING (customer_id)
"""
