"""One table of current sale lines with everything dashboards filter and group by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.functions.calendar import sale_date
from kobo.plans.marts import UNKNOWN_AREA
from kobo.session import checkpoint_root
from kobo.sources.catalog import MART, overwrite_table
from kobo.sources.sheets import Sheets

SALE_COLUMNS = ["transaction_id", "transaction_date", "product_id", "distributor_id", "salesperson_id", "quantity",
                "revenue_ngn", "gross_profit_ngn"]


def with_dimensions(sales: DataFrame, products: DataFrame, distributors: DataFrame, salespersons: DataFrame,
                    dates: DataFrame) -> DataFrame:
    """``sales`` with the attributes of their dimension rows; none is lost or repeated.

    Each dimension gives one row for a key, fixed before the join. So a join that is too large to
    broadcast has a plain shuffle on both sides, and adaptive execution can split a key that a
    large share of all sales has.
    """
    checkpoint_root(sales.sparkSession)
    people = salespersons.select("salesperson_id", "salesperson_name", "team")
    areas = distributors.select("distributor_id", "distributor_name", "region", "outlet_type")
    calendar = dates.select(sale_date("date").alias("_day"), "year", "quarter", "month", "is_weekend")
    wide = sales.withColumn("_day", sale_date())
    for dimension in (products.select("product_id", "product_name", "category"), areas, people, calendar):
        key = dimension.columns[0]
        wide = wide.join(dimension.dropDuplicates([key]).checkpoint(), key, "left")
    return wide.select(
        *SALE_COLUMNS, "product_name", "category", "distributor_name",
        F.coalesce("region", F.lit(UNKNOWN_AREA)).alias("region"), "outlet_type", "salesperson_name", "team",
        "year", "quarter", "month", "is_weekend", F.col("distributor_id").isNull().alias("is_missing_distributor"))


def sales_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the joined current sales as ``mart.sales_wide``, replacing earlier rows, and return the table."""
    sheets = Sheets(spark, tables_dir)
    rows = with_dimensions(sheets.current_sales(SALE_COLUMNS).select(*SALE_COLUMNS), sheets.products, sheets.distributors,
                           sheets.salespersons, sheets.date_table)
    return spark.table(overwrite_table(spark, rows, MART, "sales_wide"))


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
SALES_WIDE_SQL = """
WITH latest AS (
    SELECT * FROM transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY extracted_at DESC, source_file DESC, source_row DESC) = 1)
SELECT t.transaction_id, t.transaction_date, t.product_id, t.distributor_id, t.salesperson_id, t.quantity,
       t.revenue_ngn, t.gross_profit_ngn, p.product_name, p.category, d.distributor_name,
       coalesce(d.region, 'Unknown_Area') AS region, d.outlet_type, s.salesperson_name, s.team,
       c.year, c.quarter, c.month, c.is_weekend, t.distributor_id IS NULL AS is_missing_distributor
FROM latest t
LEFT JOIN products p USING (product_id)
LEFT JOIN (SELECT DISTINCT * FROM distributors) d USING (distributor_id)
LEFT JOIN salespersons s USING (salesperson_id)
LEFT JOIN date_table c ON c.date = t.transaction_date
WHERE lower(trim(t.transaction_status)) IS DISTINCT FROM 'returned'
"""
