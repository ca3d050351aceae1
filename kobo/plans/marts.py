"""The two stored marts: revenue per product name and the distributor-region summary.

Both read staged transactions and the raw dimension rows. Transactions are first reduced to
one row per dimension key (a partial and final hash aggregate), so the join that follows
moves one row per product or distributor instead of one per sale line, whatever the
dimension's size and however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.plans.loading import staged_transactions
from kobo.sources.sheets import Sheets

UNKNOWN_AREA = "Unknown_Area"


def sales_performance_of(stg_transactions: DataFrame, products: DataFrame) -> DataFrame:
    """All-time revenue per product name; unattributed sales count, unknown products drop."""
    per_product = stg_transactions.groupBy("product_id").agg(
        F.sum("revenue_ngn").alias("revenue")
    )
    names = products.select(F.col("product_id").cast("string").alias("product_id"),
                            "product_name")
    return (
        per_product.join(names, "product_id")
        .groupBy("product_name")
        .agg(F.sum("revenue").cast("double").alias("total_revenue_ngn"))
    )


def distributor_summary_of(stg_transactions: DataFrame, distributors: DataFrame) -> DataFrame:
    """Per distributor region: missing-key count and whole-unit attributed, unattributed and
    total revenue. Unmatched keys and NULL regions fall into 'Unknown_Area'."""
    flagged = F.col("is_missing_distributor")
    revenue = F.col("revenue_ngn")
    per_key = stg_transactions.groupBy("distributor_id").agg(
        F.count_if(flagged).alias("missing"),
        F.sum(F.when(~flagged, revenue)).alias("attributed"),
        F.sum(F.when(flagged, revenue)).alias("unattributed"),
        F.sum(revenue).alias("total"),
    )
    regions = distributors.select(
        F.col("distributor_id").cast("string").alias("distributor_id"), "region"
    )
    joined = per_key.join(regions, "distributor_id", "left")
    return joined.groupBy(
        F.coalesce(F.col("region"), F.lit(UNKNOWN_AREA)).alias("region")
    ).agg(
        F.sum("missing").cast("long").alias("missing_distributor_count"),
        F.bround(F.sum("attributed"), 0).cast("double").alias("distributor_revenue_ngn"),
        F.bround(F.sum("unattributed"), 0).cast("double").alias("unattributed_revenue_ngn"),
        F.bround(F.sum("total"), 0).cast("double").alias("total_revenue_ngn"),
    )


def sales_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheets = Sheets(spark, tables_dir)
    return sales_performance_of(staged_transactions(spark, sheets), sheets.products)


def distributor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheets = Sheets(spark, tables_dir)
    return distributor_summary_of(staged_transactions(spark, sheets), sheets.distributors)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
_STAGED = """
WITH clean AS (
  SELECT COALESCE(CAST(distributor_id AS VARCHAR), 'Unknown') AS distributor_id,
         distributor_id IS NULL AS is_missing_distributor,
         CAST(product_id AS VARCHAR) AS product_id,
         CAST(revenue_ngn AS DECIMAL(20,4)) AS revenue_ngn
  FROM transactions
  WHERE transaction_status IS DISTINCT FROM 'Returned')
"""

SALES_PERFORMANCE_SQL = _STAGED + """
SELECT p.product_name, CAST(SUM(t.revenue_ngn) AS DOUBLE) AS total_revenue_ngn
FROM clean t JOIN products p ON t.product_id = CAST(p.product_id AS VARCHAR)
GROUP BY 1
"""

DISTRIBUTOR_SUMMARY_SQL = _STAGED + """
SELECT COALESCE(d.region, 'Unknown_Area') AS region,
       CAST(COUNT(*) FILTER (WHERE t.is_missing_distributor) AS BIGINT)
         AS missing_distributor_count,
       CAST(round_even(SUM(t.revenue_ngn) FILTER (WHERE NOT t.is_missing_distributor), 0)
         AS DOUBLE) AS distributor_revenue_ngn,
       CAST(round_even(SUM(t.revenue_ngn) FILTER (WHERE t.is_missing_distributor), 0)
         AS DOUBLE) AS unattributed_revenue_ngn,
       CAST(round_even(SUM(t.revenue_ngn), 0) AS DOUBLE) AS total_revenue_ngn
FROM clean t LEFT JOIN distributors d ON t.distributor_id = CAST(d.distributor_id AS VARCHAR)
GROUP BY 1
"""
