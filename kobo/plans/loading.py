"""Loader steps and typed staging models over the sheet tables.

The loader flags and fills missing distributors, drops returned sales and fills empty notes
before writing raw transactions, and computes the achievement percentage of every monthly
target row. Staging models then fix column lists and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kobo.operators import cleaning
from kobo.operators.staging import stage
from kobo.sources.sheets import Sheets


def staged_transactions(spark: SparkSession, sheets: Sheets) -> DataFrame:
    """stg_transactions rows built from the transactions sheet."""
    return stage(spark, "stg_transactions", cleaning.clean_transactions(sheets.transactions))


def staged_targets(spark: SparkSession, sheets: Sheets) -> DataFrame:
    """stg_monthly_targets rows built from the monthly targets sheet."""
    return stage(spark, "stg_monthly_targets", cleaning.with_achievement(sheets.monthly_targets))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions as the loader writes them: flagged, filled, returns dropped."""
    return cleaning.clean_transactions(Sheets(spark, tables_dir).transactions)


def achievement_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly target rows with their achievement percentage."""
    return cleaning.with_achievement(Sheets(spark, tables_dir).monthly_targets)


def stg_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_transactions(spark, Sheets(spark, tables_dir))


def stg_monthly_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_targets(spark, Sheets(spark, tables_dir))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(spark, "dim_products", Sheets(spark, tables_dir).products)


def dim_distributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(spark, "dim_distributors", Sheets(spark, tables_dir).distributors)


def dim_salespersons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(spark, "dim_salespersons", Sheets(spark, tables_dir).salespersons)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(spark, "dim_date", Sheets(spark, tables_dir).date_table)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
CLEAN_TRANSACTIONS_SQL = """
SELECT * REPLACE (
         COALESCE(CAST(distributor_id AS VARCHAR), 'Unknown') AS distributor_id,
         COALESCE(notes, 'No Notes') AS notes),
       distributor_id IS NULL AS is_missing_distributor
FROM transactions
WHERE transaction_status IS DISTINCT FROM 'Returned'
"""

ACHIEVEMENT_PCT_SQL = """
SELECT *,
       CASE WHEN target_revenue_ngn = 0 THEN NULL
            ELSE round_even(actual_revenue_ngn / target_revenue_ngn * 100 * 100, 0) / 100
       END AS achievement_pct
FROM monthly_targets
"""

STG_TRANSACTIONS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id,
       CAST(transaction_date AS DATE) AS transaction_date,
       CAST(product_id AS VARCHAR) AS product_id,
       distributor_id,
       CAST(salesperson_id AS VARCHAR) AS salesperson_id,
       CAST(quantity AS INTEGER) AS quantity,
       CAST(unit_price_ngn AS DECIMAL(20,4)) AS unit_price_ngn,
       discount_pct,
       CAST(discount_amount_ngn AS DECIMAL(20,4)) AS discount_amount_ngn,
       CAST(revenue_ngn AS DECIMAL(20,4)) AS revenue_ngn,
       CAST(cogs_ngn AS DECIMAL(20,4)) AS cogs_ngn,
       CAST(gross_profit_ngn AS DECIMAL(20,4)) AS gross_profit_ngn,
       payment_method, delivery_status, transaction_status, notes, is_missing_distributor
FROM clean
"""

STG_MONTHLY_TARGETS_SQL = f"""
WITH a AS ({ACHIEVEMENT_PCT_SQL})
SELECT CAST(record_id AS VARCHAR) AS record_id,
       CAST(salesperson_id AS VARCHAR) AS salesperson_id,
       year, month, region,
       CAST(target_revenue_ngn AS DECIMAL(20,4)) AS target_revenue_ngn,
       CAST(actual_revenue_ngn AS DECIMAL(20,4)) AS actual_revenue_ngn,
       CAST(achievement_pct AS DECIMAL(20,4)) AS achievement_pct
FROM a
"""

_FLAG_DUCKDB = """CASE WHEN is_active IS NULL THEN NULL
            WHEN lower(trim(is_active)) IN ('true', 't', 'yes', 'y', 'on', '1') THEN TRUE
            WHEN lower(trim(is_active)) IN ('false', 'f', 'no', 'n', 'off', '0') THEN FALSE
            ELSE error('unrecognised is_active value') END"""

DIM_PRODUCTS_SQL = f"""
SELECT CAST(product_id AS VARCHAR) AS product_id, product_name, category,
       CAST(unit_price_ngn AS DECIMAL(20,4)) AS unit_price_ngn,
       CAST(unit_cost_ngn AS DECIMAL(20,4)) AS unit_cost_ngn,
       pack_size,
       {_FLAG_DUCKDB} AS is_active
FROM products
"""

DIM_DISTRIBUTORS_SQL = f"""
SELECT CAST(distributor_id AS VARCHAR) AS distributor_id, distributor_name, region, city,
       outlet_type, CAST(onboarding_date AS DATE) AS onboarding_date,
       {_FLAG_DUCKDB} AS is_active
FROM distributors
"""

DIM_SALESPERSONS_SQL = """
SELECT CAST(salesperson_id AS VARCHAR) AS salesperson_id, salesperson_name, region, team,
       CAST(hire_date AS DATE) AS hire_date,
       CAST(monthly_target_ngn AS DECIMAL(20,4)) AS monthly_target_ngn
FROM salespersons
"""

DIM_DATE_SQL = """
SELECT CAST(date AS DATE) AS date, year, quarter, month, month_name, week, day_of_week,
       is_weekend, is_month_end
FROM date_table
"""
