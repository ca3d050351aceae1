"""Distinct counts and quantiles with bounded error.

Products per distributor are counted exactly: a distributor buys from one catalogue, so its
distinct products are few and smaller than a sketch. The other jobs use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna
summary behind ``percentile_approx`` for quantiles): each map task builds a small sketch per
group and only the sketches are shuffled, so a group holding a third of all rows costs no
more shuffle than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.functions.calendar import sale_date
from kobo.plans.analytics import UNKNOWN, distributor_regions
from kobo.sources.sheets import Sheets

# Relative standard deviation of the distinct-count sketches: 1% keeps 95% of estimates well
# inside 5% and makes a 10% miss practically impossible.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_per_distributor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct products each distributor bought, all history; the count is exact."""
    t = Sheets(spark, tables_dir).transactions.where(
        F.col("distributor_id").isNotNull() & F.col("product_id").isNotNull())
    return t.groupBy("distributor_id").agg(
        F.count_distinct("product_id").cast("double").alias("approx_products"))


def approx_daily_active_distributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct buying distributors per sale date."""
    t = Sheets(spark, tables_dir).transactions.where(
        F.col("distributor_id").isNotNull() & F.col("transaction_date").isNotNull())
    return t.groupBy(sale_date().alias("sale_date")).agg(
        F.approx_count_distinct("distributor_id", DISTINCT_RSD).cast("double")
        .alias("approx_distributors"))


def approx_revenue_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact line count and approximate median and 90th percentile of line revenue per
    distributor region."""
    s = Sheets(spark, tables_dir)
    lines = s.transactions.where(F.col("revenue_ngn").isNotNull()).select(
        "distributor_id", "revenue_ngn")
    labelled = lines.join(distributor_regions(s.distributors), "distributor_id", "left") \
        .withColumn("region", F.coalesce(F.col("region"), F.lit(UNKNOWN)))
    quantiles = F.percentile_approx("revenue_ngn", [0.5, 0.9], QUANTILE_ACCURACY)
    out = labelled.groupBy("region").agg(F.count("*").alias("n_lines"), quantiles.alias("_q"))
    return out.select("region", "n_lines", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))
