"""Why a category's revenue changed against the same quarter a year earlier: price, volume or assortment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.functions.calendar import quarter_start
from kobo.functions.values import money
from kobo.plans.current_state import LATEST_VERSIONS_SQL
from kobo.sources.sheets import Sheets

#: Effects of single products are summed exactly, so totals don't depend on their order.
EXACT = "decimal(30,8)"


def revenue_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each category and quarter beside that of a year before, and what made the difference.

    Products sold in both quarters give the volume effect (other quantity, old price) and the
    price effect (the rest of their change); products sold in only one give the assortment effect.
    """
    sheets = Sheets(spark, tables_dir)
    sales = sheets.current_sales(["transaction_date", "product_id", "quantity", "revenue_ngn"], dated_only=True)
    totals = sales.groupBy("product_id", quarter_start().alias("quarter")).agg(
        F.coalesce(F.sum(money("revenue_ngn")), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))

    # Every total counts in its own quarter and as the past of the same quarter a year later.
    roles = totals.select("product_id", "revenue", "quantity", F.explode(F.array(
        F.struct("quarter", F.lit(True).alias("now")),
        F.struct(F.add_months("quarter", 12).alias("quarter"), F.lit(False).alias("now")))).alias("role"))

    def total(name: str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("role.now") == now, F.col(name))), F.lit(0))

    pairs = roles.groupBy("product_id", "role.quarter").agg(
        total("revenue", True).alias("r1"), total("revenue", False).alias("r0"),
        total("quantity", True).alias("q1"), total("quantity", False).alias("q0"),
        F.bool_or("role.now").alias("sold_now"), F.bool_or(~F.col("role.now")).alias("sold_before"))

    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    at_old_price = F.when(both, F.col("q1") * F.col("r0").cast("double") / F.col("q0")).cast(EXACT)
    effects = pairs.join(sheets.products.select("product_id", "category"), "product_id").select(
        "category", "quarter", "r1", "r0", "sold_now", "sold_before",
        (F.col("r1") - at_old_price).alias("price"), (at_old_price - F.col("r0")).alias("volume"),
        F.when(~both, F.col("r1") - F.col("r0")).alias("assortment"))

    def amount(name: str, to: str) -> Column:
        return F.round(F.coalesce(F.sum(name), F.lit(0)), 2).cast("double").alias(to)

    return effects.groupBy("category", "quarter").agg(
        amount("r1", "revenue"), amount("r0", "prior_revenue"), amount("price", "price_effect"),
        amount("volume", "volume_effect"), amount("assortment", "assortment_effect"),
        (F.bool_or("sold_now") & F.bool_or("sold_before")).alias("comparable")).where("comparable").drop("comparable")


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests: joins each quarter with the earlier one.
REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
t AS (
    SELECT category, product_id, CAST(date_trunc('quarter', transaction_date) AS DATE) AS quarter,
           sum(coalesce(revenue_ngn, 0)::DECIMAL(20, 4))::DOUBLE AS r, sum(coalesce(quantity, 0)) AS q
    FROM latest JOIN products USING (product_id)
    WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned' AND transaction_date IS NOT NULL GROUP BY ALL),
p AS (
    SELECT coalesce(a.category, b.category) AS category, coalesce(a.quarter, b.quarter) AS quarter, a.r IS NOT NULL AS later,
           b.r IS NOT NULL AS earlier, coalesce(a.r, 0) AS r1, coalesce(b.r, 0) AS r0, coalesce(a.q, 0) AS q1, coalesce(b.q, 0) AS q0
    FROM t a FULL JOIN (SELECT * REPLACE (CAST(quarter + INTERVAL 1 YEAR AS DATE) AS quarter) FROM t) b
      ON a.product_id = b.product_id AND a.quarter = b.quarter)
SELECT category, quarter, round(sum(r1), 2) AS revenue, round(sum(r0), 2) AS prior_revenue,
       round(coalesce(sum(r1 - q1 * r0 / q0) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS price_effect,
       round(coalesce(sum((q1 - q0) * r0 / q0) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS volume_effect,
       round(coalesce(sum(r1 - r0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0), 2) AS assortment_effect
FROM p GROUP BY category, quarter HAVING bool_or(later) AND bool_or(earlier)
"""
