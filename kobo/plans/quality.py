"""Data-quality jobs over the raw sheets: validation with reasons, arithmetic checks, orphan
and repeated keys, late exports, value and NULL profiles, and the reconciliation of reported
monthly actuals with recorded sales."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kobo.functions.calendar import days_between
from kobo.functions.values import canonical, money_sum, ratio
from kobo.operators.versions import current_sales as current_sales_of
from kobo.session import run_id, work_folder
from kobo.sources.catalog import RAW, register_table
from kobo.sources.sheets import BUSINESS_SHEETS, TRANSACTIONS, Sheets

# Validation rule codes in the order they are reported.
RULES = ("no_date", "bad_quantity", "no_revenue", "unknown_product", "orphan_distributor")


def _known_keys(dimension: DataFrame, key: str, flag: str) -> DataFrame:
    return dimension.select(key).distinct().withColumn(flag, F.lit(True))


def with_reasons(transactions: DataFrame, products: DataFrame,
                 distributors: DataFrame) -> DataFrame:
    """Every transaction row with ``reasons``: the validation rules it fails, in rule order."""
    checked = (
        transactions
        .join(_known_keys(products, "product_id", "_known_product"), "product_id", "left")
        .join(_known_keys(distributors, "distributor_id", "_known_distributor"),
              "distributor_id", "left")
    )
    failed = [
        F.col("transaction_date").isNull(),
        F.col("quantity").isNull() | (F.col("quantity") <= 0),
        F.col("revenue_ngn").isNull(),
        F.col("product_id").isNull() | F.col("_known_product").isNull(),
        F.col("distributor_id").isNotNull() & F.col("_known_distributor").isNull(),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for cond, code in zip(failed, RULES)]),
        lambda r: r.isNotNull(),
    )
    return checked.select(*transactions.columns, reasons.alias("reasons"))


def split_invalid(spark: SparkSession, transactions: DataFrame, products: DataFrame,
                  distributors: DataFrame, out_root: str) -> tuple[str, str]:
    """Write passing rows and failing rows (with reasons) in one pass into the new folder
    ``out_root``; returns both folders.

    The rows are written once, partitioned by verdict, so the input is read a single time and
    passing plus quarantined rows always equal the input rows.
    """
    rows = with_reasons(transactions, products, distributors).withColumn(
        "verdict", F.when(F.size("reasons") > 0, "quarantined").otherwise("valid")
    )
    rows.write.mode("errorifexists").partitionBy("verdict").parquet(out_root)
    return os.path.join(out_root, "verdict=valid"), os.path.join(out_root, "verdict=quarantined")


def quarantine_invalid_transactions(spark: SparkSession, tables_dir: str,
                                    out_root: str | None = None) -> DataFrame:
    """Validate transactions, store valid and quarantined rows (catalog tables
    raw.clean_transactions and raw.quarantined_transactions), return one row per failing
    sheet row with its reasons."""
    sheets = Sheets(spark, tables_dir)
    out_root = out_root or work_folder(spark, "validated_transactions", run_id())
    valid, quarantined = split_invalid(spark, sheets.transactions, sheets.products,
                                       sheets.distributors, out_root)
    register_table(spark, RAW, "clean_transactions", valid, TRANSACTIONS)
    with_reasons_schema = T.StructType(
        TRANSACTIONS.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    name = register_table(spark, RAW, "quarantined_transactions", quarantined,
                          with_reasons_schema)
    return spark.table(name).select("source_file", "source_row", "transaction_id", "reasons") \
        .dropDuplicates(["source_file", "source_row"])


def amount_arithmetic_check(spark: SparkSession, tables_dir: str,
                            tolerance: float = 0.01) -> DataFrame:
    """Sale lines whose revenue or profit does not follow from their other amounts."""
    rows = Sheets(spark, tables_dir).transactions.select(
        "source_file", "source_row", "transaction_id", "quantity", "unit_price_ngn",
        "discount_amount_ngn", "revenue_ngn", "cogs_ngn", "gross_profit_ngn",
    ).where(
        F.col("quantity").isNotNull() & F.col("unit_price_ngn").isNotNull()
        & F.col("discount_amount_ngn").isNotNull() & F.col("revenue_ngn").isNotNull()
    ).distinct()
    revenue_gap = (F.col("quantity") * F.col("unit_price_ngn") - F.col("discount_amount_ngn")
                   - F.col("revenue_ngn"))
    profit_gap = F.when(
        F.col("cogs_ngn").isNotNull() & F.col("gross_profit_ngn").isNotNull(),
        F.col("revenue_ngn") - F.col("cogs_ngn") - F.col("gross_profit_ngn"),
    )
    gaps = rows.select("source_file", "source_row", "transaction_id",
                       revenue_gap.alias("revenue_gap"), profit_gap.alias("profit_gap"))
    return gaps.where((F.abs("revenue_gap") > tolerance)
                      | F.coalesce(F.abs("profit_gap") > tolerance, F.lit(False)))



def discount_amount_check(spark: SparkSession, tables_dir: str,
                          tolerance: float = 0.01) -> DataFrame:
    """Sale lines whose discount amount is not quantity x unit price x discount % / 100."""
    rows = Sheets(spark, tables_dir).transactions.select(
        "source_file", "source_row", "transaction_id", "quantity", "unit_price_ngn",
        "discount_pct", "discount_amount_ngn",
    ).where(
        F.col("quantity").isNotNull() & F.col("unit_price_ngn").isNotNull()
        & F.col("discount_pct").isNotNull() & F.col("discount_amount_ngn").isNotNull()
    ).distinct()
    expected = F.col("quantity") * F.col("unit_price_ngn") * F.col("discount_pct") / 100.0
    checked = rows.select("source_file", "source_row", "transaction_id",
                          expected.alias("expected_discount"),
                          (F.col("discount_amount_ngn") - expected).alias("discount_gap"))
    return checked.where(F.abs("discount_gap") > tolerance)

def _keyed(rows: DataFrame, checks: dict[str, str]) -> DataFrame:
    """(check_name, key_value) for every non-NULL key, one row per row and check."""
    pairs = F.array(*[F.struct(F.lit(check).alias("check_name"),
                               F.col(column).cast("bigint").alias("key_value"))
                      for check, column in checks.items()])
    return rows.select(F.inline(pairs)).where(F.col("key_value").isNotNull())


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign keys in the facts that no dimension row carries, with how often they occur.

    The three transaction keys are unpivoted so that one scan and one aggregation count them
    all; each dimension's keys are labelled with the checks they answer and removed with a
    single anti join.
    """
    s = Sheets(spark, tables_dir)
    fact_keys = _keyed(s.transactions, {"product": "product_id",
                                        "distributor": "distributor_id",
                                        "salesperson": "salesperson_id"}) \
        .unionByName(_keyed(s.monthly_targets, {"target_salesperson": "salesperson_id"}))
    counts = fact_keys.groupBy("check_name", "key_value").agg(F.count("*").alias("n_rows"))
    known = (_keyed(s.products, {"product": "product_id"})
             .unionByName(_keyed(s.distributors, {"distributor": "distributor_id"}))
             .unionByName(_keyed(s.salespersons, {"salesperson": "salesperson_id",
                                                  "target_salesperson": "salesperson_id"}))
             .distinct())
    return counts.join(known, ["check_name", "key_value"], "left_anti")


def _repeated_keys(dimension: DataFrame, key: str, table: str) -> DataFrame:
    per_row = dimension.groupBy(*dimension.columns).agg(F.count("*").alias("copies"))
    return per_row.groupBy(key).agg(
        F.sum("copies").alias("n_rows"), F.count("*").alias("n_versions")
    ).where(F.col("n_rows") > 1).select(
        F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
        F.col("n_rows").cast("long"), F.col("n_versions").cast("long"),
    )


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys listed more than once, with how many distinct versions they have."""
    s = Sheets(spark, tables_dir)
    return (
        _repeated_keys(s.products, "product_id", "products")
        .unionByName(_repeated_keys(s.distributors, "distributor_id", "distributors"))
        .unionByName(_repeated_keys(s.salespersons, "salesperson_id", "salespersons"))
    )


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_days: int = 3) -> DataFrame:
    """Per export workbook: rows, rows exported ``threshold_days`` or more after the sale,
    and the longest delay."""
    delay = days_between("extracted_at", "transaction_date")
    return Sheets(spark, tables_dir).transactions.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_if(delay >= threshold_days).alias("n_late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


PROFILED_COLUMNS = ("payment_method", "delivery_status", "transaction_status")


def value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each raw value of the coded text columns, with its canonical form."""
    t = Sheets(spark, tables_dir).transactions
    pairs = ", ".join(f"'{c}', {c}" for c in PROFILED_COLUMNS)
    long = t.selectExpr(f"stack({len(PROFILED_COLUMNS)}, {pairs}) AS (column_name, value)")
    return long.groupBy("column_name", "value").agg(F.count("*").alias("n_rows")).select(
        "column_name", "value", canonical("value").alias("canonical_value"), "n_rows"
    )


def _null_counts(df: DataFrame, table: str) -> DataFrame:
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    long = counts.selectExpr("_rows AS n_rows",
                             f"stack({len(df.columns)}, {pairs}) AS (column_name, n_null)")
    return long.select(
        F.lit(table).alias("table_name"), "column_name", "n_rows",
        F.col("n_null").cast("long").alias("n_null"),
        ratio("n_null", "n_rows").alias("null_share"),
    )


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column of the six sheets (NaN and empty text are values)."""
    s = Sheets(spark, tables_dir)
    parts = [_null_counts(getattr(s, name), name) for name in BUSINESS_SHEETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_targets_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported monthly actuals against the revenue of recorded current sales."""
    s = Sheets(spark, tables_dir)
    sales = current_sales_of(s.transactions, ["transaction_date", "salesperson_id", "revenue_ngn"],
                             dated_only=True)
    booked = sales.groupBy(
        "salesperson_id",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
    ).agg(money_sum("revenue_ngn").alias("sales_revenue"))
    reported = s.monthly_targets.groupBy(
        "salesperson_id", F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    ).agg(F.max("actual_revenue_ngn").alias("reported_revenue"))
    joined = reported.join(booked, ["salesperson_id", "year", "month"], "full_outer")
    return joined.select(
        "salesperson_id", "year", "month", "reported_revenue", "sales_revenue",
        (F.col("reported_revenue") - F.col("sales_revenue")).alias("difference"),
    )


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
QUARANTINED_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT source_file, source_row, transaction_id, transaction_date, quantity,
                  revenue_ngn, product_id, distributor_id FROM transactions),
r AS (
  SELECT t.source_file, t.source_row, t.transaction_id,
         list_filter([
           CASE WHEN t.transaction_date IS NULL THEN 'no_date' END,
           CASE WHEN t.quantity IS NULL OR t.quantity <= 0 THEN 'bad_quantity' END,
           CASE WHEN t.revenue_ngn IS NULL THEN 'no_revenue' END,
           CASE WHEN t.product_id IS NULL
                  OR t.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END,
           CASE WHEN t.distributor_id IS NOT NULL
                  AND t.distributor_id NOT IN (SELECT distributor_id FROM distributors)
                THEN 'orphan_distributor' END], lambda x: x IS NOT NULL) AS reasons
  FROM t)
SELECT * FROM r WHERE len(reasons) > 0
"""

AMOUNT_ARITHMETIC_CHECK_SQL = """
WITH t AS (
  SELECT DISTINCT source_file, source_row, transaction_id,
         quantity * unit_price_ngn - discount_amount_ngn - revenue_ngn AS revenue_gap,
         CASE WHEN cogs_ngn IS NOT NULL AND gross_profit_ngn IS NOT NULL
              THEN revenue_ngn - cogs_ngn - gross_profit_ngn END AS profit_gap
  FROM transactions
  WHERE quantity IS NOT NULL AND unit_price_ngn IS NOT NULL
    AND discount_amount_ngn IS NOT NULL AND revenue_ngn IS NOT NULL)
SELECT * FROM t WHERE abs(revenue_gap) > 0.01 OR abs(profit_gap) > 0.01
"""

ORPHAN_KEYS_SQL = """
SELECT 'product' AS check_name, product_id AS key_value, COUNT(*) AS n_rows FROM transactions
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY 2
UNION ALL
SELECT 'distributor', distributor_id, COUNT(*) FROM transactions
WHERE distributor_id IS NOT NULL
  AND distributor_id NOT IN (SELECT distributor_id FROM distributors) GROUP BY 2
UNION ALL
SELECT 'salesperson', salesperson_id, COUNT(*) FROM transactions
WHERE salesperson_id IS NOT NULL
  AND salesperson_id NOT IN (SELECT salesperson_id FROM salespersons) GROUP BY 2
UNION ALL
SELECT 'target_salesperson', salesperson_id, COUNT(*) FROM monthly_targets
WHERE salesperson_id IS NOT NULL
  AND salesperson_id NOT IN (SELECT salesperson_id FROM salespersons) GROUP BY 2
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'products' AS table_name, product_id AS key_value, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products q WHERE q.product_id = p.product_id))
         AS n_versions
FROM products p GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'distributors', distributor_id, COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM distributors q
                              WHERE q.distributor_id = d.distributor_id))
FROM distributors d GROUP BY distributor_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'salespersons', salesperson_id, COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM salespersons q
                              WHERE q.salesperson_id = s.salesperson_id))
FROM salespersons s GROUP BY salesperson_id HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT source_file, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE CAST(extracted_at AS DATE) - CAST(transaction_date AS DATE) >= 3)
         AS n_late,
       CAST(MAX(CAST(extracted_at AS DATE) - CAST(transaction_date AS DATE)) AS INTEGER)
         AS max_delay_days
FROM transactions GROUP BY source_file
"""

VALUE_PROFILE_SQL = """
WITH v AS (
  SELECT 'payment_method' AS column_name, payment_method AS value FROM transactions
  UNION ALL SELECT 'delivery_status', delivery_status FROM transactions
  UNION ALL SELECT 'transaction_status', transaction_status FROM transactions)
SELECT column_name, value, lower(trim(value)) AS canonical_value, COUNT(*) AS n_rows
FROM v GROUP BY column_name, value
"""

RECONCILE_TARGETS_ACTUALS_SQL = """
WITH latest AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY extracted_at DESC, source_file DESC, source_row DESC) = 1),
sales AS (
  SELECT salesperson_id, CAST(year(transaction_date) AS INTEGER) AS year,
         CAST(month(transaction_date) AS INTEGER) AS month,
         CAST(SUM(CAST(revenue_ngn AS DECIMAL(20,4))) AS DOUBLE) AS sales_revenue
  FROM latest
  WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned'
    AND transaction_date IS NOT NULL
  GROUP BY 1, 2, 3),
reported AS (
  SELECT salesperson_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
         MAX(actual_revenue_ngn) AS reported_revenue
  FROM monthly_targets GROUP BY 1, 2, 3)
SELECT COALESCE(r.salesperson_id, s.salesperson_id) AS salesperson_id,
       COALESCE(r.year, s.year) AS year, COALESCE(r.month, s.month) AS month,
       r.reported_revenue, s.sales_revenue, r.reported_revenue - s.sales_revenue AS difference
FROM reported r FULL OUTER JOIN sales s
  ON r.salesperson_id = s.salesperson_id AND r.year = s.year AND r.month = s.month
"""


def _null_profile_sql() -> str:
    from kobo.sources.sheets import SCHEMAS
    parts = []
    for table in BUSINESS_SHEETS:
        for field in SCHEMAS[table].fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                f"COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE \"{field.name}\" IS NULL) AS n_null, "
                f"CAST(COUNT(*) FILTER (WHERE \"{field.name}\" IS NULL) AS DOUBLE) "
                f"/ NULLIF(COUNT(*), 0) AS null_share FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


DISCOUNT_AMOUNT_CHECK_SQL = """
WITH t AS (
  SELECT DISTINCT source_file, source_row, transaction_id,
         quantity * unit_price_ngn * discount_pct / 100.0 AS expected_discount,
         discount_amount_ngn - quantity * unit_price_ngn * discount_pct / 100.0 AS discount_gap
  FROM transactions
  WHERE quantity IS NOT NULL AND unit_price_ngn IS NOT NULL AND discount_pct IS NOT NULL
    AND discount_amount_ngn IS NOT NULL)
SELECT * FROM t WHERE abs(discount_gap) > 0.01
"""
