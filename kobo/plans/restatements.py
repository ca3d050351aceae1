"""How a month's revenue changed after it was first reported.

Every version of a sale holds from the month of its export to the month of the next version.
It adds its revenue to the sale's month when it becomes known and takes it back when it is
replaced, so what was known at any time is a running sum over these few totals. No known month
needs another look at the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.functions.calendar import month_start
from kobo.functions.values import money
from kobo.operators.versions import VERSION_ORDER, is_returned
from kobo.sources.sheets import Sheets


def restated_revenue(transactions: DataFrame) -> DataFrame:
    """(sale_month, known_month, n_lines, revenue, change), for every month from the sale's to the last export's."""
    rows = transactions.select(
        "transaction_id", month_start("extracted_at").alias("known_month"), month_start("transaction_date").alias("sale_month"),
        F.when(is_returned(), 0).otherwise(1).alias("n_lines"),
        F.when(is_returned(), F.lit(0)).otherwise(F.coalesce(money("revenue_ngn"), F.lit(0))).alias("revenue"), *VERSION_ORDER)
    # The last version of a month is the only one that a month's end sees.
    seen = rows.groupBy("transaction_id", "known_month").agg(
        F.max_by(F.struct("sale_month", "n_lines", "revenue"), F.struct(*VERSION_ORDER)).alias("sale"))
    following = F.lead("known_month").over(Window.partitionBy("transaction_id").orderBy("known_month"))
    spans = seen.select("known_month", following.alias("replaced"), "sale.*").where("sale_month is not null")
    withdrawn = [F.col("replaced").alias("known_month"), *[(-F.col(c)).alias(c) for c in ("n_lines", "revenue")]]
    changes = spans.select("sale_month", F.explode(F.array(
        F.struct("known_month", "n_lines", "revenue"), F.struct(*withdrawn))).alias("at")) \
        .select("sale_month", "at.*").where("known_month is not null")
    # What was exported before the sale's own month is known when that month ends.
    changes = changes.groupBy("sale_month", F.greatest("known_month", "sale_month").alias("known_month")).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue"))

    last = transactions.agg(month_start(F.max("extracted_at")).alias("last"))
    months = rows.select("sale_month").distinct().join(F.broadcast(last), F.col("sale_month") <= F.col("last")).select(
        "sale_month", F.explode(F.sequence("sale_month", "last", F.expr("interval 1 month"))).alias("known_month"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month")
    known = months.join(changes, ["sale_month", "known_month"], "left").select(
        "sale_month", "known_month", F.coalesce(F.sum("n_lines").over(so_far), F.lit(0)).alias("n_lines"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).alias("revenue"))
    change = F.col("revenue") - F.lag("revenue").over(so_far)
    return known.select("sale_month", "known_month", "n_lines", F.round("revenue", 2).cast("double").alias("revenue"),
                        F.round(change, 2).cast("double").alias("change"))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every sale month as it was known at each later month's end."""
    return restated_revenue(Sheets(spark, tables_dir).transactions)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests: looks at all sales again for each known month.
REVENUE_RESTATEMENTS_SQL = """
WITH months AS (
    SELECT sale_month, unnest(generate_series(sale_month, last_month, INTERVAL 1 MONTH)) AS known_month
    FROM (SELECT DISTINCT date_trunc('month', transaction_date) AS sale_month FROM transactions
          WHERE transaction_date IS NOT NULL),
         (SELECT date_trunc('month', max(extracted_at)) AS last_month FROM transactions)),
known AS (
    SELECT k.known_month, t.* FROM (SELECT DISTINCT known_month FROM months) k
    JOIN transactions t ON t.extracted_at < k.known_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY k.known_month, t.transaction_id
                               ORDER BY extracted_at DESC, source_file DESC, source_row DESC) = 1),
totals AS (
    SELECT known_month, date_trunc('month', transaction_date) AS sale_month, count(*) AS n_lines,
           sum(coalesce(revenue_ngn, 0)::DECIMAL(20, 4)) AS revenue
    FROM known WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned' GROUP BY ALL)
SELECT CAST(sale_month AS DATE) AS sale_month, CAST(known_month AS DATE) AS known_month,
       coalesce(n_lines, 0) AS n_lines, round(coalesce(revenue, 0), 2)::DOUBLE AS revenue,
       round(coalesce(revenue, 0) - lag(coalesce(revenue, 0)) OVER (PARTITION BY sale_month ORDER BY known_month), 2)::DOUBLE AS change
FROM months LEFT JOIN totals USING (sale_month, known_month)
"""
