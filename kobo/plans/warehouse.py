"""The daily warehouse refresh: raw load, staging views, marts and data checks.

The raw layer holds the six sheets as the loader writes them (transactions cleaned, targets
with achievement, the rest unchanged). Staging is six typed views over the raw tables.
Marts are stored aggregates. Checks run last, after the marts are written: they fail the
run in strict mode but never hold back the data. Every table is replaced whole, so a rerun
after a failure leaves the same tables, and tables a failed run had not yet reached keep
their previous contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kobo.operators import cleaning
from kobo.operators.staging import STAGING_MODELS, view_sql
from kobo.plans.checks import check_report
from kobo.plans.marts import distributor_summary_of, sales_performance_of
from kobo.plans.loading import staged_transactions
from kobo.sources.catalog import MART, RAW, STAGING, overwrite_table, publish_view, row_counts
from kobo.sources.sheets import Sheets

# Sheet table -> raw table it is loaded into.
RAW_TABLES = {
    "transactions": "raw_transactions",
    "monthly_targets": "raw_monthly_targets",
    "products": "raw_products",
    "distributors": "raw_distributors",
    "salespersons": "raw_salespersons",
    "date_table": "raw_date",
}

MARTS = ("sales_performance", "distributor_summary")


class DataQualityError(RuntimeError):
    """Raised in strict mode when a data check finds failing rows."""


def raw_rows(sheets: Sheets, sheet: str) -> DataFrame:
    """A sheet as the loader writes it: transactions cleaned, targets with achievement."""
    if sheet == "transactions":
        return cleaning.clean_transactions(sheets.transactions)
    if sheet == "monthly_targets":
        return cleaning.with_achievement(sheets.monthly_targets)
    return getattr(sheets, sheet)


def write_raw_layer(spark: SparkSession, sheets: Sheets) -> dict[str, str]:
    """Replace the six raw tables, one after another; returns raw name -> catalog name."""
    return {raw: overwrite_table(spark, raw_rows(sheets, sheet), RAW, raw)
            for sheet, raw in RAW_TABLES.items()}


def publish_staging(spark: SparkSession) -> dict[str, str]:
    """Create or replace the six staging views over the raw tables."""
    return {model: publish_view(spark, STAGING, model, view_sql(model, RAW))
            for model in STAGING_MODELS}


def write_marts(spark: SparkSession, stg_transactions: DataFrame, products: DataFrame,
                distributors: DataFrame) -> dict[str, str]:
    marts = {
        "sales_performance": sales_performance_of(stg_transactions, products),
        "distributor_summary": distributor_summary_of(stg_transactions, distributors),
    }
    return {name: overwrite_table(spark, rows, MART, name) for name, rows in marts.items()}


# Staging model -> the sheet its raw table is loaded from.
MODEL_SHEETS = {
    "stg_transactions": "transactions",
    "stg_monthly_targets": "monthly_targets",
    "dim_products": "products",
    "dim_distributors": "distributors",
    "dim_salespersons": "salespersons",
    "dim_date": "date_table",
}


def publish_model(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    """Load the raw table one staging model reads, publish the model's view in database
    staging, and return the view's rows."""
    sheet = MODEL_SHEETS[model]
    overwrite_table(spark, raw_rows(Sheets(spark, tables_dir), sheet), RAW, RAW_TABLES[sheet])
    return spark.table(publish_view(spark, STAGING, model, view_sql(model, RAW)))


def stg_transactions_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_model(spark, tables_dir, "stg_transactions")


def stg_monthly_targets_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_model(spark, tables_dir, "stg_monthly_targets")


def dim_products_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_model(spark, tables_dir, "dim_products")


def dim_distributors_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_model(spark, tables_dir, "dim_distributors")


def dim_salespersons_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_model(spark, tables_dir, "dim_salespersons")


def dim_date_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_model(spark, tables_dir, "dim_date")


def sales_performance_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store mart.sales_performance from the sheets and return the stored rows."""
    sheets = Sheets(spark, tables_dir)
    rows = sales_performance_of(staged_transactions(spark, sheets), sheets.products)
    return spark.table(overwrite_table(spark, rows, MART, "sales_performance"))


def distributor_summary_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store mart.distributor_summary from the sheets and return the stored rows."""
    sheets = Sheets(spark, tables_dir)
    rows = distributor_summary_of(staged_transactions(spark, sheets), sheets.distributors)
    return spark.table(overwrite_table(spark, rows, MART, "distributor_summary"))


def load_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the six raw tables from the sheets; report rows written per table."""
    written = write_raw_layer(spark, Sheets(spark, tables_dir))
    return row_counts(spark, written, "table_name")


def publish_staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw layer, publish the staging views over it; report rows per view."""
    write_raw_layer(spark, Sheets(spark, tables_dir))
    views = publish_staging(spark)
    return row_counts(spark, views, "view_name")


def materialize_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the two marts in database mart; report rows per mart."""
    sheets = Sheets(spark, tables_dir)
    written = write_marts(spark, staged_transactions(spark, sheets), sheets.products,
                          sheets.distributors)
    return row_counts(spark, written, "table_name")


def overwrite_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace raw.raw_products with the products sheet and read the table back."""
    name = overwrite_table(spark, Sheets(spark, tables_dir).products, RAW, "raw_products")
    return spark.table(name)


def refresh_warehouse(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Raw load, staging views, marts, then checks; returns the check report.

    In strict mode a failing check raises DataQualityError after everything is written.
    """
    write_raw_layer(spark, Sheets(spark, tables_dir))
    publish_staging(spark)
    write_marts(spark, spark.table(f"{STAGING}.stg_transactions"),
                spark.table(f"{RAW}.raw_products"), spark.table(f"{RAW}.raw_distributors"))
    report = check_report(spark.table(f"{STAGING}.stg_transactions"),
                          spark.table(f"{STAGING}.stg_monthly_targets"))
    # The report has three rows; bringing it to the driver is what lets strict mode fail.
    rows = report.collect()
    if strict:
        failing = [r for r in rows if r["failures"] > 0]
        if failing:
            detail = ", ".join(f"{r['check_name']} {r['model']}.{r['column_name']}: "
                               f"{r['failures']}" for r in failing)
            raise DataQualityError(f"data checks failed: {detail}")
    return spark.createDataFrame(rows, report.schema)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
LOAD_RAW_LAYER_SQL = """
SELECT 'raw_transactions' AS table_name, COUNT(*) AS row_count FROM transactions
WHERE transaction_status IS DISTINCT FROM 'Returned'
UNION ALL SELECT 'raw_monthly_targets', COUNT(*) FROM monthly_targets
UNION ALL SELECT 'raw_products', COUNT(*) FROM products
UNION ALL SELECT 'raw_distributors', COUNT(*) FROM distributors
UNION ALL SELECT 'raw_salespersons', COUNT(*) FROM salespersons
UNION ALL SELECT 'raw_date', COUNT(*) FROM date_table
"""

PUBLISH_STAGING_VIEWS_SQL = """
SELECT 'stg_transactions' AS view_name, COUNT(*) AS row_count FROM transactions
WHERE transaction_status IS DISTINCT FROM 'Returned'
UNION ALL SELECT 'stg_monthly_targets', COUNT(*) FROM monthly_targets
UNION ALL SELECT 'dim_products', COUNT(*) FROM products
UNION ALL SELECT 'dim_distributors', COUNT(*) FROM distributors
UNION ALL SELECT 'dim_salespersons', COUNT(*) FROM salespersons
UNION ALL SELECT 'dim_date', COUNT(*) FROM date_table
"""

MATERIALIZE_MARTS_SQL = """
WITH clean AS (
  SELECT COALESCE(CAST(t.distributor_id AS VARCHAR), 'Unknown') AS distributor_id, t.product_id
  FROM transactions t WHERE t.transaction_status IS DISTINCT FROM 'Returned')
SELECT 'sales_performance' AS table_name, COUNT(DISTINCT p.product_name) AS row_count
FROM clean c JOIN products p ON c.product_id = p.product_id
UNION ALL
SELECT 'distributor_summary', COUNT(DISTINCT COALESCE(d.region, 'Unknown_Area'))
FROM clean c LEFT JOIN distributors d ON c.distributor_id = CAST(d.distributor_id AS VARCHAR)
"""

REFRESH_WAREHOUSE_SQL = """
WITH stg AS (SELECT transaction_id FROM transactions
             WHERE transaction_status IS DISTINCT FROM 'Returned'),
ids AS (SELECT transaction_id, COUNT(*) AS n FROM stg GROUP BY 1)
SELECT 'not_null' AS check_name, 'stg_transactions' AS model, 'transaction_id' AS column_name,
       CAST(COALESCE(SUM(n) FILTER (WHERE transaction_id IS NULL), 0) AS BIGINT) AS failures
FROM ids
UNION ALL
SELECT 'unique', 'stg_transactions', 'transaction_id',
       COUNT(*) FILTER (WHERE transaction_id IS NOT NULL AND n > 1) FROM ids
UNION ALL
SELECT 'not_null', 'stg_monthly_targets', 'achievement_pct',
       COUNT(*) FILTER (WHERE target_revenue_ngn IS NULL OR target_revenue_ngn = 0
                        OR actual_revenue_ngn IS NULL)
FROM monthly_targets
"""

OVERWRITE_TABLE_SQL = "SELECT * FROM products"
