"""Forecast monthly revenue per region and category, and say how well that worked before.

A category's seasonal index says how each month of the year compares with its year's mean; it is
drawn towards 1 while few years are known. A series' level is the mean of its revenue without the
season, in which older months count less and less. A forecast is level times season. The same plan
forecasts earlier quarters from what was known before them, which gives the errors reported beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.functions.calendar import month_start
from kobo.functions.values import money
from kobo.plans.analytics import UNKNOWN, distributor_regions
from kobo.sources.sheets import Sheets

SERIES = ["region", "category"]
#: After so many months a month counts half.
HALF_LIFE = 9
#: A seasonal index weighs as much as so many years without a season.
PRIOR_YEARS = 1


def monthly_revenue(sheets: Sheets) -> DataFrame:
    """(region, category, month, revenue) of current sales, with a zero for each month without any."""
    sales = sheets.current_sales(["transaction_date", "product_id", "distributor_id", "revenue_ngn"], dated_only=True)
    per_key = sales.groupBy("product_id", "distributor_id", month_start().alias("month")).agg(F.sum(money("revenue_ngn")).alias("revenue"))
    placed = per_key.join(sheets.products.select("product_id", "category"), "product_id", "left") \
        .join(distributor_regions(sheets.distributors), "distributor_id", "left")
    totals = placed.groupBy(*[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in SERIES], "month").agg(
        F.sum("revenue").cast("double").alias("revenue"))
    span = totals.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = totals.select(*SERIES).distinct().join(F.broadcast(span)).select(
        *SERIES, F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return every.join(totals, [*SERIES, "month"], "left").fillna(0.0, ["revenue"])


def forecasts(monthly: DataFrame, quarters_back: int = 0, horizon: int = 3) -> DataFrame:
    """(region, category, known_until, month, forecast) for the ``horizon`` months after the last one.

    With ``quarters_back``, the same for as many earlier quarters, each from the months before it alone.
    """
    last = monthly.agg(F.max("month").alias("last"))
    origins = F.transform(F.sequence(F.lit(0), F.lit(quarters_back)), lambda q: F.add_months("last", -horizon * q))
    known = monthly.join(F.broadcast(last)).select(*monthly.columns, F.explode(origins).alias("known_until")) \
        .where("month <= known_until").withColumn("age", F.months_between("known_until", "month").cast("int"))

    per_month = known.groupBy("known_until", "category", "age", F.month("month").alias("of_year")).agg(F.sum("revenue").alias("revenue"))
    years = per_month.groupBy("known_until", "category", F.floor(F.col("age") / 12).alias("year")).agg(
        F.avg("revenue").alias("mean"), F.collect_list(F.struct("of_year", "revenue")).alias("months")) \
        .where((F.size("months") == 12) & (F.col("mean") > 0))
    found = years.select("known_until", "category", "mean", F.inline("months")).groupBy("known_until", "category", "of_year").agg(
        ((F.sum(F.col("revenue") / F.col("mean")) + PRIOR_YEARS) / (F.count("*") + PRIOR_YEARS)).alias("season"))

    def seasonal(rows: DataFrame) -> DataFrame:
        return rows.withColumn("of_year", F.month("month")).join(found, ["known_until", "category", "of_year"], "left") \
            .withColumn("season", F.coalesce("season", F.lit(1.0)))

    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)
    levels = seasonal(known).groupBy(*SERIES, "known_until").agg(
        (F.sum(weight * F.col("revenue")) / F.sum(weight * F.col("season"))).alias("level"))
    ahead = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: F.add_months("known_until", h))
    return seasonal(levels.withColumn("month", F.explode(ahead))).select(
        *SERIES, "known_until", "month", (F.col("level") * F.col("season")).alias("forecast"))


def backtest(monthly: DataFrame, quarters: int = 4) -> DataFrame:
    """(region, category, month, revenue, forecast, year_before) of the last ``quarters``, each forecast from what came before it."""
    before = monthly.select(*SERIES, F.add_months("month", 12).alias("month"), F.col("revenue").alias("year_before"))
    return forecasts(monthly, quarters).join(monthly, [*SERIES, "month"]).join(before, [*SERIES, "month"]) \
        .select(*SERIES, "month", "revenue", "forecast", "year_before")


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next quarter's revenue by region, category and month.

    ``error`` is the series' mean absolute error over the last four quarters as a share of its revenue,
    ``year_before_error`` that of repeating the same month of the year before.
    """
    monthly = monthly_revenue(Sheets(spark, tables_dir))

    def error(guess: str):
        return F.try_divide(F.sum(F.abs(F.col(guess) - F.col("revenue"))), F.sum("revenue"))

    errors = backtest(monthly).groupBy(*SERIES).agg(error("forecast").alias("error"), error("year_before").alias("year_before_error"))
    return forecasts(monthly).drop("known_until").join(errors, SERIES, "left")
