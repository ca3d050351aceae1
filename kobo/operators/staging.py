"""Typed staging models.

Each model is one SELECT over a source relation. The same text defines the persistent view in
database ``staging`` (over the raw table) and the DataFrame form used by jobs that start from
the sheet tables, so the two can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kobo.functions.values import FALSE_WORDS, TRUE_WORDS


def flag_sql(column: str) -> str:
    """SQL CASE turning a word flag into a boolean; unknown words fail the query."""
    true_words = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    false_words = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    return (
        f"CASE WHEN {column} IS NULL THEN CAST(NULL AS BOOLEAN) "
        f"WHEN lower(trim({column})) IN ({true_words}) THEN TRUE "
        f"WHEN lower(trim({column})) IN ({false_words}) THEN FALSE "
        f"ELSE raise_error(concat('unrecognised {column} value: ', {column})) END"
    )


STG_TRANSACTIONS_SQL = """
SELECT
  CAST(transaction_id AS STRING) AS transaction_id,
  CAST(transaction_date AS DATE) AS transaction_date,
  CAST(product_id AS STRING) AS product_id,
  CAST(distributor_id AS STRING) AS distributor_id,
  CAST(salesperson_id AS STRING) AS salesperson_id,
  CAST(quantity AS INT) AS quantity,
  CAST(unit_price_ngn AS DECIMAL(20,4)) AS unit_price_ngn,
  discount_pct,
  CAST(discount_amount_ngn AS DECIMAL(20,4)) AS discount_amount_ngn,
  CAST(revenue_ngn AS DECIMAL(20,4)) AS revenue_ngn,
  CAST(cogs_ngn AS DECIMAL(20,4)) AS cogs_ngn,
  CAST(gross_profit_ngn AS DECIMAL(20,4)) AS gross_profit_ngn,
  payment_method,
  delivery_status,
  transaction_status,
  notes,
  is_missing_distributor
FROM {source}
"""

STG_MONTHLY_TARGETS_SQL = """
SELECT
  CAST(record_id AS STRING) AS record_id,
  CAST(salesperson_id AS STRING) AS salesperson_id,
  year,
  month,
  region,
  CAST(target_revenue_ngn AS DECIMAL(20,4)) AS target_revenue_ngn,
  CAST(actual_revenue_ngn AS DECIMAL(20,4)) AS actual_revenue_ngn,
  CAST(achievement_pct AS DECIMAL(20,4)) AS achievement_pct
FROM {source}
"""

DIM_PRODUCTS_SQL = f"""
SELECT
  CAST(product_id AS STRING) AS product_id,
  product_name,
  category,
  CAST(unit_price_ngn AS DECIMAL(20,4)) AS unit_price_ngn,
  CAST(unit_cost_ngn AS DECIMAL(20,4)) AS unit_cost_ngn,
  pack_size,
  {flag_sql("is_active")} AS is_active
FROM {{source}}
"""

DIM_DISTRIBUTORS_SQL = f"""
SELECT
  CAST(distributor_id AS STRING) AS distributor_id,
  distributor_name,
  region,
  city,
  outlet_type,
  CAST(onboarding_date AS DATE) AS onboarding_date,
  {flag_sql("is_active")} AS is_active
FROM {{source}}
"""

DIM_SALESPERSONS_SQL = """
SELECT
  CAST(salesperson_id AS STRING) AS salesperson_id,
  salesperson_name,
  region,
  team,
  CAST(hire_date AS DATE) AS hire_date,
  CAST(monthly_target_ngn AS DECIMAL(20,4)) AS monthly_target_ngn
FROM {source}
"""

DIM_DATE_SQL = """
SELECT
  CAST(date AS DATE) AS date,
  year,
  quarter,
  month,
  month_name,
  week,
  day_of_week,
  is_weekend,
  is_month_end
FROM {source}
"""

# Staging model name -> (SELECT text, raw table it reads).
STAGING_MODELS: dict[str, tuple[str, str]] = {
    "stg_transactions": (STG_TRANSACTIONS_SQL, "raw_transactions"),
    "stg_monthly_targets": (STG_MONTHLY_TARGETS_SQL, "raw_monthly_targets"),
    "dim_products": (DIM_PRODUCTS_SQL, "raw_products"),
    "dim_distributors": (DIM_DISTRIBUTORS_SQL, "raw_distributors"),
    "dim_salespersons": (DIM_SALESPERSONS_SQL, "raw_salespersons"),
    "dim_date": (DIM_DATE_SQL, "raw_date"),
}


def stage(spark: SparkSession, model: str, source: DataFrame) -> DataFrame:
    """Apply a staging model to a DataFrame holding its raw-layer rows."""
    select, _ = STAGING_MODELS[model]
    return spark.sql(select, source=source)


def view_sql(model: str, raw_database: str = "raw") -> str:
    """The model's SELECT over its raw table, as stored in a view."""
    select, raw_table = STAGING_MODELS[model]
    return select.format(source=f"{raw_database}.{raw_table}")
