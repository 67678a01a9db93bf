"""Jobs over the point-of-sale ledger (``sales_ledger``).

The ledger arrives as exported: text prices and dates, copies, re-sends,
NaN and infinities. These jobs profile it, parse it, clean it and browse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scour.functions.dates import parse_mixed_timestamp
from scour.functions.nulls import NULL_TOKENS
from scour.functions.numbers import is_finite, parse_plain_number
from scour.operators import browse, clean, profile
from scour.operators.spellings import inconsistent_spellings
from scour.session import lasting_path, new_output_path, read_table, table_path
from scour.sources.tables import read_if_written, write_with_row_audit

LEDGER = "sales_ledger"


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER)


def quality_score_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clean is the ledger: missing cells (nulls and NaN), duplicate rows
    (nulls and NaN equal), the 0-100 quality score and its status."""
    s = profile.quality_summary(_ledger(spark, data_dir))
    return s.select(
        "rows", "columns", "total_cells", "null_cells", "missing_pct", "duplicate_rows", "duplicate_pct", "quality_score", "status"
    )


LEDGER_QUALITY_SCORE_SQL = """
WITH t AS (SELECT * FROM sales_ledger),
c AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE entry_id IS NULL) + count(*) FILTER (WHERE sale_date IS NULL)
    + count(*) FILTER (WHERE recorded_at IS NULL) + count(*) FILTER (WHERE customer_ref IS NULL)
    + count(*) FILTER (WHERE product_name IS NULL) + count(*) FILTER (WHERE region IS NULL)
    + count(*) FILTER (WHERE sales_rep IS NULL) + count(*) FILTER (WHERE channel IS NULL)
    + count(*) FILTER (WHERE quantity IS NULL) + count(*) FILTER (WHERE unit_price IS NULL)
    + count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount))
    + count(*) FILTER (WHERE discount_code IS NULL) + count(*) FILTER (WHERE comment IS NULL) AS null_cells
  FROM t),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM t)),
s AS (
  SELECT rows, 13 AS columns, rows * 13 AS total_cells, null_cells,
    null_cells * 100.0 / (rows * 13) AS missing_pct,
    rows - distinct_rows AS duplicate_rows,
    (rows - distinct_rows) * 100.0 / rows AS duplicate_pct
  FROM c, d)
SELECT CAST(rows AS BIGINT) AS rows, CAST(columns AS INTEGER) AS columns, CAST(total_cells AS BIGINT) AS total_cells,
  CAST(null_cells AS BIGINT) AS null_cells, missing_pct, CAST(duplicate_rows AS BIGINT) AS duplicate_rows, duplicate_pct,
  CAST(round_even(greatest(0, 100 - missing_pct - duplicate_pct), 0) AS INTEGER) AS quality_score,
  CASE WHEN greatest(0, 100 - missing_pct - duplicate_pct) > 90 THEN 'CLEANED'
       WHEN greatest(0, 100 - missing_pct - duplicate_pct) > 60 THEN 'CLEANING' ELSE 'RAW' END AS status
FROM s
"""


def column_counts_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column completeness of the ledger: null count and share, non-null
    count and exact distinct count (text compared exactly)."""
    return profile.column_counts(_ledger(spark, data_dir))


def approx_distinct_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column exact null counts and HyperLogLog++ distinct estimates
    (relative standard deviation 1%), for tables too large to count exactly.
    Columns with few values, by their estimate, are counted exactly."""
    table = _ledger(spark, data_dir)
    c = profile.column_counts(table, approx=True, rsd=0.01).persist()
    few = [r["col_name"] for r in c.where("distinct_values < 150").collect()]
    if few:
        exact = profile.column_counts(table.select(*few)).select("col_name", F.col("distinct_values").alias("exact"))
        c = c.join(exact, "col_name", "left").withColumn("distinct_values", F.coalesce("exact", "distinct_values"))
    return c.select("col_name", "null_count", F.col("distinct_values").alias("approx_distinct"))


def inconsistent_spellings_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger texts that differ only in case or white space, with the spelling to keep."""
    return inconsistent_spellings(_ledger(spark, data_dir))


LEDGER_INCONSISTENT_SPELLINGS_SQL = r"""
WITH counts AS (
  SELECT col_name, value, count(*) AS "rows", trim(regexp_replace(lower(value), '\s+', ' ', 'g')) AS plain
  FROM (UNPIVOT (SELECT sale_date, customer_ref, product_name, unit_price, region, sales_rep, channel, discount_code, comment FROM sales_ledger)
        ON COLUMNS(*) INTO NAME col_name VALUE value)
  GROUP BY ALL
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY col_name, plain) AS spellings,
         first_value(value) OVER (PARTITION BY col_name, plain ORDER BY "rows" DESC, value) AS preferred
  FROM counts WHERE plain <> ''
)
SELECT col_name, value, "rows", preferred FROM ranked WHERE spellings > 1
"""


def dedupe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one copy of each set of identical ledger rows, write the result to
    a new folder with a row audit, and return the written table."""
    ledger = _ledger(spark, data_dir)
    path = new_output_path(spark, "dedupe_ledger")
    return write_with_row_audit(spark, ledger, clean.drop_duplicate_rows(ledger), path)


def filter_rows_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid column filters combined with AND: channel web or phone, quantity
    2 to 10, product name containing 'kettle' (any case), region not blank."""
    return browse.filter_rows(
        _ledger(spark, data_dir),
        [
            ("channel", "in", ["web", "phone"]),
            ("quantity", "in_range", (2, 10)),
            ("product_name", "contains", "kettle"),
            ("region", "not_blank", None),
        ],
    )


LEDGER_FILTER_ROWS_SQL = """
SELECT * FROM sales_ledger
WHERE channel IN ('web', 'phone') AND quantity BETWEEN 2 AND 10
  AND contains(lower(product_name), 'kettle') AND region IS NOT NULL AND region <> ''
"""


def quick_search_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid quick search for 'amber north': rows where each word occurs, in any
    case, in the text of some column."""
    return browse.quick_search(_ledger(spark, data_dir), "amber north")


def sort_rows_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger sorted by quantity descending (nulls last), entry id
    and arrival time ascending, with positions 1..n."""
    return browse.sort_rows(
        _ledger(spark, data_dir), [("quantity", "desc"), ("entry_id", "asc"), ("recorded_at", "asc")]
    )


def page_rows_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 of 100 rows in arrival order with a chosen set of columns."""
    return browse.page_rows(
        _ledger(spark, data_dir),
        [("recorded_at", "asc"), ("entry_id", "asc")],
        page=3,
        size=100,
        columns=["entry_id", "sale_date", "customer_ref", "quantity", "unit_price"],
    )


LEDGER_PAGE_ROWS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY recorded_at, entry_id) AS pos, entry_id, sale_date, customer_ref, quantity, unit_price
  FROM sales_ledger) WHERE pos BETWEEN 201 AND 300
"""


def last_page_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump to the last page of 100 rows in arrival order. The first call stores the
    ledger in that order; later ones, for whatever page, read only where it is."""
    ledger = _ledger(spark, data_dir)
    path = lasting_path(spark, "ledger_by_arrival", table_path(data_dir, LEDGER))
    schema = StructType([*ledger.schema, StructField("pos", LongType()), StructField("_block", LongType())])
    if read_if_written(spark, path, schema).isEmpty():
        browse.write_snapshot(ledger, [("recorded_at", "asc"), ("entry_id", "asc")], path)
    snapshot = read_if_written(spark, path, schema)
    last = max(1, -(-snapshot.count() // 100))
    return browse.snapshot_page(snapshot, last, 100, ["entry_id", "recorded_at", "product_name", "quantity", "unit_price"])


LEDGER_LAST_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY recorded_at, entry_id) AS pos, entry_id, recorded_at, product_name, quantity, unit_price
  FROM sales_ledger) WHERE pos > (SELECT (count(*) - 1) // 100 * 100 FROM sales_ledger)
"""


def group_rows_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by region, channel within region, and a grand total."""
    return browse.group_rows(_ledger(spark, data_dir), ["region", "channel"])


LEDGER_GROUP_ROWS_SQL = """
SELECT CAST(grouping(region) + grouping(channel) AS INTEGER) AS level, region, channel, count(*) AS rows
FROM sales_ledger GROUP BY ROLLUP (region, channel)
"""


def coerce_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text unit price as a plain number (null otherwise), flag
    failures, and tell on every row whether the whole column parsed."""
    ledger = _ledger(spark, data_dir)
    parsed = ledger.select(
        "entry_id",
        "recorded_at",
        F.col("unit_price").alias("unit_price_text"),
        parse_plain_number(F.col("unit_price")).alias("unit_price"),
    ).withColumn("failed", F.col("unit_price_text").isNotNull() & F.col("unit_price").isNull())
    # The all-parsed flag is one scalar aggregate; carry it as a literal.
    any_failed = parsed.agg(F.max(F.col("failed").cast("int")).alias("f")).first()["f"]
    return parsed.withColumn("all_parsed", F.lit(not bool(any_failed)))


LEDGER_UNIT_PRICE_SQL = """
WITH p AS (
  SELECT entry_id, recorded_at, unit_price AS unit_price_text,
    CASE WHEN regexp_full_match(trim(unit_price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(unit_price) AS DOUBLE) END AS unit_price
  FROM sales_ledger)
SELECT *, unit_price_text IS NOT NULL AND unit_price IS NULL AS failed,
  NOT bool_or(unit_price_text IS NOT NULL AND unit_price IS NULL) OVER () AS all_parsed
FROM p
"""


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-layout sale date into a timestamp without zone."""
    ledger = _ledger(spark, data_dir)
    return ledger.select("entry_id", "recorded_at", "sale_date", parse_mixed_timestamp(F.col("sale_date")).alias("sale_ts"))


def normalize_ledger_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-like text tokens and NaN doubles become nulls; nothing else changes."""
    return normalize_null_tokens(_ledger(spark, data_dir))


def normalize_null_tokens(df: DataFrame) -> DataFrame:
    """Every string column: exact null tokens become null; every float column:
    NaN becomes null. Idempotent."""
    exprs = []
    for f in df.schema.fields:
        c = profile.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.when(~c.isin(list(NULL_TOKENS)), c)
        elif isinstance(f.dataType, profile.FLOAT_TYPES):
            c = F.when(~F.isnan(c), c)
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def date_like_columns_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each text column's values shaped like a date (three digit
    groups), over all values, and whether it exceeds 75%."""
    from scour.operators.types import date_like_columns

    return date_like_columns(_ledger(spark, data_dir))


def neg_rmse_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negated RMSE between total amount and quantity times parsed unit price."""
    from scour.operators.evaluate import neg_rmse

    ledger = _ledger(spark, data_dir)
    scored = ledger.select(
        F.col("total_amount").alias("y"),
        (F.col("quantity").cast("double") * parse_plain_number(F.col("unit_price"))).alias("p"),
    ).where(is_finite(F.col("y")) & is_finite(F.col("p")))
    return neg_rmse(scored, "y", "p")


def temporal_profile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-1 autocorrelation of each numeric ledger column in sale-time order
    (ties by entry id, arrival time, value)."""
    from scour.operators.diagnose import temporal_profile

    return temporal_profile(_ledger(spark, data_dir), tie_breakers=["entry_id", "recorded_at"])


def forward_fill_ledger_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry each product's last known unit price forward in sale-time order
    into rows whose price is missing or unparsable. Rows without a product or
    a sale time are never filled and never carry. The fill runs in ranges of
    the whole sort order, so not even one product's sales of one day are one task."""
    from scour.operators.ordered import fill_forward, in_ranges

    ledger = _ledger(spark, data_dir)
    base = ledger.select(
        "entry_id",
        "recorded_at",
        "product_name",
        parse_mixed_timestamp(F.col("sale_date")).alias("sale_ts"),
        parse_plain_number(F.col("unit_price")).alias("_price"),
    )
    eligible = F.col("product_name").isNotNull() & F.col("sale_ts").isNotNull()
    order = ["sale_ts", "entry_id", "recorded_at"]
    filled = fill_forward(
        in_ranges(base.where(eligible), ["product_name", *order]), ["product_name"], order, F.col("_scour_range"), "_price", "unit_price"
    )
    filled = filled.select(
        "entry_id", "recorded_at", "product_name", "sale_ts", "unit_price", (F.col("_price").isNull() & F.col("unit_price").isNotNull()).alias("filled")
    )
    rest = base.where(~eligible).select(
        "entry_id", "recorded_at", "product_name", "sale_ts", F.col("_price").alias("unit_price"), F.lit(False).alias("filled")
    )
    return filled.unionByName(rest)
