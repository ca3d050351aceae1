"""Sales analytics over current sale lines.

Unless a job says otherwise, sales are the current version of every sale (greatest
extracted_at, then source_file, then source_row), returns dropped (status trimmed and
lower-cased equal to 'returned') and undated lines dropped. Money is summed exactly as
decimals; "NULLs as 0" totals are 0 when nothing is summed. Sales are reduced per dimension
key before they meet a dimension, so joins move one row per key and period rather than one
per sale line, and adaptive execution decides at run time whether a dimension is small
enough to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.functions.calendar import month_start, quarter_start, sale_date
from kobo.functions.values import FALSE_WORDS, canonical, money, ratio
from kobo.operators.ranking import running_total
from kobo.operators.versions import is_returned, latest_versions
from kobo.sources.sheets import Sheets

UNKNOWN = "unknown"

# Words marking a distributor as active, compared after trimming and lower-casing.
ACTIVE_WORDS = ("true", "yes", "on", "1")


def _total(c: str) -> Column:
    """Exact money total as a double, 0 when nothing is summed."""
    return F.coalesce(F.sum(c).cast("double"), F.lit(0.0))


def _dated_sales(sheets: Sheets, columns: list[str]) -> DataFrame:
    return sheets.current_sales(columns, dated_only=True)


def distributor_regions(distributors: DataFrame) -> DataFrame:
    """distributor_id -> region trimmed and lower-cased, one row per id (repeats are copies)."""
    return distributors.select("distributor_id", canonical("region").alias("region")).distinct()


def _with_region(rows: DataFrame, distributors: DataFrame) -> DataFrame:
    """Adds ``region`` ('unknown' for a NULL, missing or unmatched distributor) and ``known``."""
    regions = distributor_regions(distributors).withColumn("known", F.lit(True))
    joined = rows.join(regions, "distributor_id", "left")
    return joined.withColumn("region", F.coalesce(F.col("region"), F.lit(UNKNOWN))) \
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def monthly_revenue_by_region(spark: SparkSession, tables_dir: str,
                              sheets: Sheets | None = None) -> DataFrame:
    """Revenue, sale lines and active distributors per distributor region and month."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "distributor_id", "revenue_ngn"])
    per_key = sales.groupBy("distributor_id", month_start().alias("month")).agg(
        F.sum(money("revenue_ngn")).alias("revenue"), F.count("*").alias("n_lines")
    )
    return _with_region(per_key, s.distributors).groupBy("region", "month").agg(
        _total("revenue").alias("revenue"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count_if(F.col("known") & F.col("distributor_id").isNotNull()).alias("n_distributors"),
    )


def salesperson_monthly_rank(spark: SparkSession, tables_dir: str,
                             sheets: Sheets | None = None) -> DataFrame:
    """Monthly revenue rank of each salesperson among the salespersons of their region."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "salesperson_id", "revenue_ngn"])
    per_person = sales.groupBy("salesperson_id", month_start().alias("month")).agg(
        _total(money("revenue_ngn")).alias("revenue")
    )
    people = s.salespersons.select("salesperson_id", "region")
    ranked = per_person.join(people, "salesperson_id")
    order = Window.partitionBy("region", "month").orderBy(F.col("revenue").desc())
    return ranked.select("salesperson_id", "region", "month", "revenue",
                         F.rank().over(order).cast("int").alias("sales_rank"))


def _per_product_year(sheets: Sheets) -> DataFrame:
    sales = _dated_sales(sheets, ["transaction_date", "product_id", "revenue_ngn", "cogs_ngn",
                                  "gross_profit_ngn"])
    return sales.groupBy("product_id", F.year("transaction_date").alias("year")).agg(
        F.sum(money("revenue_ngn")).alias("revenue"),
        F.sum(money("cogs_ngn")).alias("cogs"),
        F.sum(money("gross_profit_ngn")).alias("gross_profit"),
    )


def top_products_per_category(spark: SparkSession, tables_dir: str, k: int = 3,
                              sheets: Sheets | None = None) -> DataFrame:
    """The k products with most revenue per category and year; ties to the smaller id."""
    s = sheets or Sheets(spark, tables_dir)
    per_product = _per_product_year(s).join(
        s.products.select("product_id", "product_name", "category"), "product_id"
    ).withColumn("revenue", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)))
    order = Window.partitionBy("category", "year").orderBy(F.col("revenue").desc(),
                                                            F.col("product_id").asc())
    ranked = per_product.withColumn("rank_in_category", F.row_number().over(order))
    return ranked.where(F.col("rank_in_category") <= k).select(
        "category", "year", F.col("rank_in_category").cast("int"), "product_id",
        "product_name", "revenue",
    )


def category_margin_by_year(spark: SparkSession, tables_dir: str,
                            sheets: Sheets | None = None) -> DataFrame:
    """Revenue, cost, gross profit and margin per product category and year."""
    s = sheets or Sheets(spark, tables_dir)
    joined = _per_product_year(s).join(s.products.select("product_id", "category"), "product_id")
    totals = joined.groupBy("category", "year").agg(
        _total("revenue").alias("revenue"), _total("cogs").alias("cogs"),
        _total("gross_profit").alias("gross_profit"),
    )
    return totals.withColumn("margin_pct", ratio("gross_profit", "revenue") * F.lit(100.0))


def discount_cost_by_month(spark: SparkSession, tables_dir: str,
                           sheets: Sheets | None = None) -> DataFrame:
    """Discounts given per month and discount level, and their share of list value."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "discount_pct", "discount_amount_ngn",
                             "revenue_ngn"])
    totals = sales.groupBy(month_start().alias("month"), "discount_pct").agg(
        F.count("*").alias("n_lines"),
        F.sum(money("discount_amount_ngn")).alias("_discount"),
        F.coalesce(F.sum(money("revenue_ngn")), F.lit(0)).alias("_revenue"),
    )
    return totals.select(
        "month", "discount_pct", "n_lines",
        F.col("_discount").cast("double").alias("discount_total"),
        F.col("_revenue").cast("double").alias("revenue"),
        ratio("_discount", F.col("_revenue") + F.col("_discount")).alias("discount_share"),
    )


def payment_mix_by_region(spark: SparkSession, tables_dir: str,
                          sheets: Sheets | None = None) -> DataFrame:
    """Share of revenue by payment method per distributor region and quarter."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "distributor_id", "revenue_ngn",
                             "payment_method"])
    payment = F.when(F.col("payment").isNull(), F.lit(UNKNOWN)) \
        .when(F.col("payment") == "bank transfer", F.lit("transfer")) \
        .otherwise(F.col("payment"))
    per_key = sales.groupBy("distributor_id", quarter_start().alias("quarter_start"),
                            payment.alias("payment")).agg(
        F.sum(money("revenue_ngn")).alias("revenue"))
    per_region = _with_region(per_key, s.distributors).groupBy(
        "region", "quarter_start", "payment"
    ).agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    quarter_total = F.sum("revenue").over(Window.partitionBy("region", "quarter_start"))
    return per_region.select(
        "region", "quarter_start", "payment", F.col("revenue").cast("double").alias("revenue"),
        ratio("revenue", quarter_total).alias("share"),
    )


def delivery_backlog(spark: SparkSession, tables_dir: str,
                     sheets: Sheets | None = None) -> DataFrame:
    """Open (pending or in transit, not cancelled) sale lines per distributor."""
    s = sheets or Sheets(spark, tables_dir)
    sales = s.current_sales(["transaction_date", "distributor_id", "revenue_ngn",
                                           "delivery_status"])
    open_lines = sales.where(
        canonical("delivery_status").isin("pending", "in transit")
        & ~F.col("status").eqNullSafe("cancelled")
    )
    return open_lines.groupBy("distributor_id").agg(
        F.count("*").alias("n_open"),
        _total(money("revenue_ngn")).alias("open_revenue"),
        F.min(sale_date()).alias("oldest_open_date"),
    )


def distributor_rfm(spark: SparkSession, tables_dir: str,
                    reference_date: dt.date = dt.date(2025, 6, 30),
                    window_days: int = 365,
                    sheets: Sheets | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every distributor over the last year."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "distributor_id", "revenue_ngn"]) \
        .where(F.col("distributor_id").isNotNull())
    per_day = sales.groupBy("distributor_id", sale_date().alias("day")).agg(
        F.sum(money("revenue_ngn")).alias("revenue"))
    first_day = F.lit(reference_date - dt.timedelta(days=window_days - 1))
    in_window = (F.col("day") >= first_day) & (F.col("day") <= F.lit(reference_date))
    per_key = per_day.groupBy("distributor_id").agg(
        F.max("day").alias("last_order_date"),
        F.count_if(in_window).alias("frequency"),
        F.sum(F.when(in_window, F.col("revenue"))).alias("monetary"),
    )
    ids = s.distributors.select("distributor_id").distinct()
    return ids.join(per_key, "distributor_id", "left").select(
        "distributor_id", "last_order_date",
        F.datediff(F.lit(reference_date), F.col("last_order_date")).alias("recency_days"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
        F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)).alias("monetary"),
    )


def dormant_distributors(spark: SparkSession, tables_dir: str,
                         end_date: dt.date = dt.date(2025, 6, 30), days: int = 90,
                         sheets: Sheets | None = None) -> DataFrame:
    """Active distributors without a sale in the ``days`` days ending at ``end_date``."""
    s = sheets or Sheets(spark, tables_dir)
    sales = s.current_sales(["transaction_date", "distributor_id"]) \
        .where(F.col("distributor_id").isNotNull())
    day = sale_date()
    start = F.lit(end_date - dt.timedelta(days=days - 1))
    per_key = sales.groupBy("distributor_id").agg(
        F.max(day).alias("last_order_date"),
        F.count_if((day >= start) & (day <= F.lit(end_date))).alias("recent"),
    )
    active = s.distributors.where(canonical("is_active").isin(*ACTIVE_WORDS)) \
        .select("distributor_id", "distributor_name").distinct()
    joined = active.join(per_key, "distributor_id", "left")
    return joined.where(F.coalesce(F.col("recent"), F.lit(0)) == 0).select(
        "distributor_id", "distributor_name", "last_order_date")


def onboarding_to_first_order(spark: SparkSession, tables_dir: str,
                              sheets: Sheets | None = None) -> DataFrame:
    """Days from each distributor's onboarding to its first recorded sale (any status)."""
    s = sheets or Sheets(spark, tables_dir)
    first = s.transactions.where(
        F.col("transaction_date").isNotNull() & F.col("distributor_id").isNotNull()
    ).groupBy("distributor_id").agg(F.min(sale_date()).alias("first_order_date"))
    onboarded = s.distributors.where(F.col("onboarding_date").isNotNull()).select(
        "distributor_id", F.col("onboarding_date").cast("date").alias("onboarding_date")
    ).distinct()
    return onboarded.join(first, "distributor_id").select(
        "distributor_id", "onboarding_date", "first_order_date",
        F.datediff("first_order_date", "onboarding_date").alias("days_to_first_order"),
    )


def yoy_category_growth(spark: SparkSession, tables_dir: str,
                        sheets: Sheets | None = None) -> DataFrame:
    """Revenue per category and month against the same month a year earlier."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "product_id", "revenue_ngn"])
    per_key = sales.groupBy("product_id", month_start().alias("month")).agg(
        F.sum(money("revenue_ngn")).alias("revenue"))
    monthly = per_key.join(s.products.select("product_id", "category"), "product_id") \
        .groupBy("category", "month").agg(_total("revenue").alias("revenue"))
    prior = monthly.select(
        F.col("category").alias("p_category"),
        F.add_months("month", 12).alias("p_month"),
        F.col("revenue").alias("prior_year_revenue"),
    )
    joined = monthly.join(
        prior,
        F.col("category").eqNullSafe(F.col("p_category")) & (F.col("month") == F.col("p_month")),
        "left",
    )
    growth = ratio(F.col("revenue") - F.col("prior_year_revenue"), "prior_year_revenue") * 100.0
    return joined.select("category", "month", "revenue", "prior_year_revenue",
                         growth.alias("growth_pct"))


def quarterly_revenue_cube(spark: SparkSession, tables_dir: str,
                           sheets: Sheets | None = None) -> DataFrame:
    """Revenue by region, category and quarter with every subtotal and the grand total."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "distributor_id", "product_id", "revenue_ngn"])
    per_key = sales.groupBy("distributor_id", "product_id",
                            quarter_start().alias("quarter")).agg(
        F.sum(money("revenue_ngn")).alias("revenue"))
    categories = s.products.select("product_id", "category")
    labelled = _with_region(per_key, s.distributors).join(categories, "product_id", "left") \
        .withColumn("category", F.coalesce(F.col("category"), F.lit(UNKNOWN)))
    # The cube copies its input for every subtotal, so it gets one row per finest group.
    finest = labelled.groupBy("region", "category", "quarter").agg(F.sum("revenue").alias("revenue"))
    cube = finest.cube("region", "category", "quarter").agg(
        _total("revenue").alias("revenue"), F.grouping_id().alias("_gid"))
    return cube.select("region", "category", "quarter",
                       F.bit_count("_gid").cast("int").alias("grouping_level"), "revenue")


def weekday_revenue(spark: SparkSession, tables_dir: str,
                    sheets: Sheets | None = None) -> DataFrame:
    """Revenue by year and day of week through the calendar dimension."""
    s = sheets or Sheets(spark, tables_dir)
    sales = s.current_sales(["transaction_date", "revenue_ngn"])
    per_day = sales.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date") \
        .agg(F.sum(money("revenue_ngn")).alias("revenue"))
    calendar = s.date_table.select(F.col("date").alias("transaction_date"), "year",
                                   "day_of_week", "is_weekend")
    days = per_day.join(calendar, "transaction_date")
    out = days.groupBy("year", "day_of_week").agg(
        F.first("is_weekend").alias("is_weekend"),
        F.count("*").alias("n_days"),
        _total("revenue").alias("revenue"),
    )
    return out.withColumn("revenue_per_day", F.col("revenue") / F.col("n_days"))


def month_end_share(spark: SparkSession, tables_dir: str, last_days: int = 3,
                    sheets: Sheets | None = None) -> DataFrame:
    """Share of each month's revenue booked in its last ``last_days`` calendar days."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "revenue_ngn"])
    per_day = sales.groupBy(sale_date().alias("day")).agg(
        F.sum(money("revenue_ngn")).alias("revenue"))
    near_end = F.col("day") > F.date_sub(F.last_day("day"), last_days)
    totals = per_day.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("_revenue"),
        F.coalesce(F.sum(F.when(near_end, F.col("revenue"))), F.lit(0)).alias("_last"),
    )
    return totals.select("month", F.col("_revenue").cast("double").alias("revenue"),
                         F.col("_last").cast("double").alias("last3_revenue"),
                         ratio("_last", "_revenue").alias("last3_share"))


def return_rate_by_product(spark: SparkSession, tables_dir: str,
                           sheets: Sheets | None = None) -> DataFrame:
    """Share of each product's current sale lines that ended returned."""
    s = sheets or Sheets(spark, tables_dir)
    lines = latest_versions(s.transactions.select(
        "transaction_id", "product_id", "revenue_ngn", "transaction_status",
        "extracted_at", "source_file", "source_row"))
    returned = is_returned()
    per_product = lines.groupBy("product_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(returned).alias("n_returned"),
        _total(F.when(returned, money("revenue_ngn"))).alias("returned_revenue"),
    )
    names = s.products.select("product_id", "product_name")
    return per_product.join(names, "product_id", "left").select(
        "product_id", "product_name", "n_lines", "n_returned",
        ratio("n_returned", "n_lines").alias("return_rate"), "returned_revenue",
    )


def _achievement() -> Column:
    return F.try_divide(F.col("actual_revenue_ngn"), F.col("target_revenue_ngn")) * 100.0


def target_achievement_by_team(spark: SparkSession, tables_dir: str,
                               sheets: Sheets | None = None) -> DataFrame:
    """Achievement against monthly targets per sales team and year."""
    s = sheets or Sheets(spark, tables_dir)
    targets = s.monthly_targets.distinct().withColumn("achievement", _achievement())
    per_person = targets.groupBy("salesperson_id", "year").agg(
        F.count("*").alias("n_rows"),
        F.count("achievement").alias("n_scored"),
        F.sum("achievement").alias("achievement_sum"),
        F.count_if(F.col("achievement") >= 100).alias("n_met"),
        F.sum("target_revenue_ngn").alias("total_target"),
        F.sum("actual_revenue_ngn").alias("total_actual"),
    )
    teams = per_person.join(s.salespersons.select("salesperson_id", "team"), "salesperson_id")
    return teams.groupBy("team", "year").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_scored").cast("long").alias("n_scored"),
        ratio(F.sum("achievement_sum"), F.sum("n_scored")).alias("mean_achievement_pct"),
        F.sum("n_met").cast("long").alias("n_met"),
        F.sum("total_target").alias("total_target"),
        F.sum("total_actual").alias("total_actual"),
    )


def underperformance_streaks(spark: SparkSession, tables_dir: str, threshold_pct: float = 80.0,
                             min_months: int = 3,
                             sheets: Sheets | None = None) -> DataFrame:
    """Runs of ``min_months`` or more consecutive calendar months below ``threshold_pct``."""
    s = sheets or Sheets(spark, tables_dir)
    targets = s.monthly_targets.distinct().withColumn("achievement", _achievement())
    months = targets.groupBy("salesperson_id", "year", "month").agg(
        F.min(F.coalesce(F.col("achievement") < threshold_pct, F.lit(False))).alias("low"))
    low = months.where("low").withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    run = Window.partitionBy("salesperson_id").orderBy("idx")
    islands = low.withColumn("run", F.col("idx") - F.row_number().over(run))
    streaks = islands.groupBy("salesperson_id", "run").agg(
        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"),
        F.count("*").alias("n_months"))

    def to_month(c: str) -> Column:
        return F.make_date((F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"),
                           F.lit(1))

    return streaks.where(F.col("n_months") >= min_months).select(
        "salesperson_id", to_month("first_idx").alias("first_month"),
        to_month("last_idx").alias("last_month"), F.col("n_months").cast("int"))


def distributor_pareto(spark: SparkSession, tables_dir: str, share: float = 0.8,
                       sheets: Sheets | None = None) -> DataFrame:
    """Distributors by revenue with cumulative share; marks those making up the first 80%."""
    s = sheets or Sheets(spark, tables_dir)
    sales = s.current_sales(["distributor_id", "revenue_ngn"]) \
        .where(F.col("distributor_id").isNotNull())
    per_key = sales.groupBy("distributor_id").agg(
        F.coalesce(F.sum(money("revenue_ngn")), F.lit(0)).alias("revenue"))
    ranked = running_total(per_key, [F.col("revenue").desc(), F.col("distributor_id").asc()],
                           "revenue", rank_name="revenue_rank", total_name="_running",
                           grand_name="_grand")
    return ranked.select(
        "distributor_id", F.col("revenue").cast("double").alias("revenue"),
        F.col("revenue_rank").cast("long"),
        ratio("_running", "_grand").alias("cumulative_share"),
        F.coalesce(ratio(F.col("_running") - F.col("revenue"), "_grand") < share,
                   F.lit(False)).alias("in_top_80"),
    )


def distributor_cohort_retention(spark: SparkSession, tables_dir: str,
                                 sheets: Sheets | None = None) -> DataFrame:
    """Share of each monthly cohort of new distributors buying again in later months."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "distributor_id"]) \
        .where(F.col("distributor_id").isNotNull())
    active = sales.select("distributor_id", month_start().alias("month")).distinct()
    cohorts = active.groupBy("distributor_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.join(cohorts, "distributor_id").groupBy(
        "cohort_month", since.alias("months_since")).agg(F.count("*").alias("active"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active",
        ratio("active", "cohort_size").alias("retention"))


def price_deviation(spark: SparkSession, tables_dir: str, band: float = 0.25,
                    sheets: Sheets | None = None) -> DataFrame:
    """Products sold, in some month, at prices outside ``band`` around the catalog price."""
    s = sheets or Sheets(spark, tables_dir)
    lines = s.transactions.where(
        F.col("transaction_date").isNotNull() & F.col("unit_price_ngn").isNotNull()
    ).select("product_id", "transaction_date", "unit_price_ngn")
    catalog = s.products.where(F.col("unit_price_ngn") > 0).select(
        "product_id", F.col("unit_price_ngn").alias("catalog_price"))
    priced = lines.join(catalog, "product_id").withColumn(
        "ratio", F.col("unit_price_ngn") / F.col("catalog_price"))
    off = (F.col("ratio") < 1 - band) | (F.col("ratio") > 1 + band)
    out = priced.groupBy("product_id", month_start().alias("month")).agg(
        F.count("*").alias("n_lines"), F.count_if(off).alias("n_off"),
        F.avg("ratio").alias("mean_ratio"), F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"))
    return out.where(F.col("n_off") > 0)


def salesperson_coverage(spark: SparkSession, tables_dir: str,
                         sheets: Sheets | None = None) -> DataFrame:
    """How widely each salesperson sells: distributors, regions, products and out-of-region
    revenue share."""
    s = sheets or Sheets(spark, tables_dir)
    sales = s.current_sales(["salesperson_id", "distributor_id", "product_id",
                                           "revenue_ngn"])
    per_pair = sales.groupBy("salesperson_id", "distributor_id").agg(
        F.sum(money("revenue_ngn")).alias("revenue"))
    regions = distributor_regions(s.distributors).withColumn("known", F.lit(True))
    people = s.salespersons.select("salesperson_id",
                                   canonical("region").alias("home_region"))
    pairs = per_pair.join(regions, "distributor_id", "left").join(people, "salesperson_id")
    known_regional = F.col("known") & F.col("region").isNotNull()
    away = known_regional & ~F.col("region").eqNullSafe(F.col("home_region"))
    per_person = pairs.groupBy("salesperson_id").agg(
        F.count("distributor_id").alias("n_distributors"),
        F.count_distinct(F.when(known_regional, F.col("region"))).alias("n_regions"),
        F.sum(F.when(away, F.col("revenue"))).alias("_away"),
        F.sum(F.when(known_regional, F.col("revenue"))).alias("_regional"),
    )
    products = sales.where(F.col("product_id").isNotNull()) \
        .select("salesperson_id", "product_id").distinct() \
        .groupBy("salesperson_id").agg(F.count("*").alias("n_products"))
    out = people.select("salesperson_id").join(per_person, "salesperson_id", "left") \
        .join(products, "salesperson_id", "left")
    return out.select(
        "salesperson_id",
        F.coalesce("n_distributors", F.lit(0)).cast("long").alias("n_distributors"),
        F.coalesce("n_regions", F.lit(0)).cast("long").alias("n_regions"),
        F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
        ratio(F.coalesce(F.col("_away"), F.lit(0)), "_regional").alias("out_of_region_share"),
    )


def daily_revenue_anomalies(spark: SparkSession, tables_dir: str, min_days: int = 10,
                            z_limit: float = 3.0,
                            sheets: Sheets | None = None) -> DataFrame:
    """Distributor days whose revenue lies more than ``z_limit`` deviations above the mean."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "distributor_id", "revenue_ngn"]) \
        .where(F.col("distributor_id").isNotNull())
    per_day = sales.groupBy("distributor_id", sale_date().alias("sale_date")).agg(
        _total(money("revenue_ngn")).alias("revenue"))
    stats = per_day.groupBy("distributor_id").agg(
        F.count("*").alias("_days"), F.avg("revenue").alias("mean_revenue"),
        F.stddev_pop("revenue").alias("_sd"))
    scored = per_day.join(stats.where((F.col("_days") >= min_days) & (F.col("_sd") > 0)),
                          "distributor_id")
    z = (F.col("revenue") - F.col("mean_revenue")) / F.col("_sd")
    return scored.select("distributor_id", "sale_date", "revenue", "mean_revenue",
                         z.alias("z_score")).where(F.col("z_score") > z_limit)



def inactive_product_sales(spark: SparkSession, tables_dir: str,
                           sheets: Sheets | None = None) -> DataFrame:
    """Current sales per month of products the catalogue marks inactive, to catch stale
    catalogue flags (or sales that should not have happened)."""
    s = sheets or Sheets(spark, tables_dir)
    inactive = s.products.where(canonical("is_active").isin(*FALSE_WORDS)) \
        .select("product_id", "product_name")
    sales = _dated_sales(s, ["transaction_date", "product_id", "revenue_ngn"])
    per_key = sales.groupBy("product_id", month_start().alias("month")).agg(
        F.count("*").alias("n_lines"), _total(money("revenue_ngn")).alias("revenue"))
    return per_key.join(inactive, "product_id").select(
        "product_id", "product_name", "month", "n_lines", "revenue")


def revenue_by_outlet_type(spark: SparkSession, tables_dir: str,
                           sheets: Sheets | None = None) -> DataFrame:
    """Revenue, sale lines and buying distributors per outlet type and quarter."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "distributor_id", "revenue_ngn"])
    per_key = sales.groupBy("distributor_id", quarter_start().alias("quarter_start")).agg(
        F.sum(money("revenue_ngn")).alias("revenue"), F.count("*").alias("n_lines"))
    outlets = s.distributors.select("distributor_id",
                                    canonical("outlet_type").alias("outlet_type"),
                                    F.lit(True).alias("known")).distinct()
    joined = per_key.join(outlets, "distributor_id", "left")
    return joined.groupBy(
        F.coalesce(F.col("outlet_type"), F.lit(UNKNOWN)).alias("outlet_type"), "quarter_start"
    ).agg(
        _total("revenue").alias("revenue"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).alias("n_distributors"),
    )


def salesperson_target_gap(spark: SparkSession, tables_dir: str,
                           sheets: Sheets | None = None) -> DataFrame:
    """Each salesperson's monthly target against the revenue of their recorded current sales,
    with the gap and the attainment percentage, per salesperson region and team."""
    s = sheets or Sheets(spark, tables_dir)
    sales = _dated_sales(s, ["transaction_date", "salesperson_id", "revenue_ngn"])
    booked = sales.groupBy(
        "salesperson_id", F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
    ).agg(F.sum(money("revenue_ngn")).alias("_sales"))
    targets = s.monthly_targets.groupBy(
        "salesperson_id", F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    ).agg(F.max("target_revenue_ngn").alias("target"))
    people = s.salespersons.select("salesperson_id", "region", "team")
    joined = targets.join(people, "salesperson_id") \
        .join(booked, ["salesperson_id", "year", "month"], "left")
    sales_revenue = F.coalesce(F.col("_sales").cast("double"), F.lit(0.0))
    return joined.select(
        "salesperson_id", "region", "team", "year", "month", "target",
        sales_revenue.alias("sales_revenue"),
        (F.col("target") - sales_revenue).alias("gap"),
        (ratio(sales_revenue, "target") * 100.0).alias("attainment_pct"),
    )

# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
_CURRENT = """
WITH latest AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY extracted_at DESC, source_file DESC, source_row DESC) = 1),
cur AS (
  SELECT *, lower(trim(transaction_status)) AS status, lower(trim(payment_method)) AS payment,
         CAST(revenue_ngn AS DECIMAL(20,4)) AS rev
  FROM latest WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned'),
sales AS (SELECT * FROM cur WHERE transaction_date IS NOT NULL),
regions AS (SELECT DISTINCT distributor_id, lower(trim(region)) AS region FROM distributors)
"""

MONTHLY_REVENUE_BY_REGION_SQL = _CURRENT + """
SELECT COALESCE(r.region, 'unknown') AS region,
       CAST(date_trunc('month', s.transaction_date) AS DATE) AS month,
       COALESCE(CAST(SUM(s.rev) AS DOUBLE), 0) AS revenue, COUNT(*) AS n_lines,
       COUNT(DISTINCT CASE WHEN r.distributor_id IS NOT NULL THEN s.distributor_id END)
         AS n_distributors
FROM sales s LEFT JOIN regions r ON s.distributor_id = r.distributor_id
GROUP BY 1, 2
"""

SALESPERSON_MONTHLY_RANK_SQL = _CURRENT + """
, per AS (
  SELECT salesperson_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         COALESCE(CAST(SUM(rev) AS DOUBLE), 0) AS revenue
  FROM sales GROUP BY 1, 2)
SELECT p.salesperson_id, sp.region, p.month, p.revenue,
       CAST(rank() OVER (PARTITION BY sp.region, p.month ORDER BY p.revenue DESC) AS INTEGER)
         AS sales_rank
FROM per p JOIN salespersons sp ON p.salesperson_id = sp.salesperson_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _CURRENT + """
, per AS (
  SELECT p.category, CAST(year(s.transaction_date) AS INTEGER) AS year, s.product_id,
         p.product_name, COALESCE(CAST(SUM(s.rev) AS DOUBLE), 0) AS revenue
  FROM sales s JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, year
                               ORDER BY revenue DESC, product_id ASC) AS rn
  FROM per)
SELECT category, year, CAST(rn AS INTEGER) AS rank_in_category, product_id, product_name, revenue
FROM ranked WHERE rn <= 3
"""

CATEGORY_MARGIN_BY_YEAR_SQL = _CURRENT + """
, per AS (
  SELECT p.category, CAST(year(s.transaction_date) AS INTEGER) AS year,
         COALESCE(CAST(SUM(s.rev) AS DOUBLE), 0) AS revenue,
         COALESCE(CAST(SUM(CAST(s.cogs_ngn AS DECIMAL(20,4))) AS DOUBLE), 0) AS cogs,
         COALESCE(CAST(SUM(CAST(s.gross_profit_ngn AS DECIMAL(20,4))) AS DOUBLE), 0) AS gross_profit
  FROM sales s JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2)
SELECT *, gross_profit / NULLIF(revenue, 0) * 100 AS margin_pct FROM per
"""

DISCOUNT_COST_BY_MONTH_SQL = _CURRENT + """
, per AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, discount_pct,
         COUNT(*) AS n_lines, SUM(CAST(discount_amount_ngn AS DECIMAL(20,4))) AS d,
         COALESCE(SUM(rev), 0) AS r
  FROM sales GROUP BY 1, 2)
SELECT month, discount_pct, n_lines, CAST(d AS DOUBLE) AS discount_total,
       CAST(r AS DOUBLE) AS revenue, CAST(d AS DOUBLE) / NULLIF(CAST(r + d AS DOUBLE), 0)
         AS discount_share
FROM per
"""

PAYMENT_MIX_BY_REGION_SQL = _CURRENT + """
, per AS (
  SELECT COALESCE(r.region, 'unknown') AS region,
         CAST(date_trunc('quarter', s.transaction_date) AS DATE) AS quarter_start,
         CASE WHEN s.payment IS NULL THEN 'unknown'
              WHEN s.payment = 'bank transfer' THEN 'transfer' ELSE s.payment END AS payment,
         COALESCE(SUM(s.rev), 0) AS revenue
  FROM sales s LEFT JOIN regions r ON s.distributor_id = r.distributor_id GROUP BY 1, 2, 3)
SELECT region, quarter_start, payment, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE)
         / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY region, quarter_start) AS DOUBLE), 0)
         AS share
FROM per
"""

DELIVERY_BACKLOG_SQL = _CURRENT + """
SELECT distributor_id, COUNT(*) AS n_open,
       COALESCE(CAST(SUM(rev) AS DOUBLE), 0) AS open_revenue,
       MIN(CAST(transaction_date AS DATE)) AS oldest_open_date
FROM cur
WHERE lower(trim(delivery_status)) IN ('pending', 'in transit')
  AND status IS DISTINCT FROM 'cancelled'
GROUP BY 1
"""

DISTRIBUTOR_RFM_SQL = _CURRENT + """
, per_day AS (
  SELECT distributor_id, CAST(transaction_date AS DATE) AS day, SUM(rev) AS revenue
  FROM sales WHERE distributor_id IS NOT NULL GROUP BY 1, 2),
per AS (
  SELECT distributor_id, MAX(day) AS last_order_date,
         COUNT(*) FILTER (WHERE day BETWEEN DATE '2024-07-01' AND DATE '2025-06-30') AS frequency,
         SUM(revenue) FILTER (WHERE day BETWEEN DATE '2024-07-01' AND DATE '2025-06-30')
           AS monetary
  FROM per_day GROUP BY 1)
SELECT d.distributor_id, p.last_order_date,
       CAST(DATE '2025-06-30' - p.last_order_date AS INTEGER) AS recency_days,
       COALESCE(p.frequency, 0) AS frequency, COALESCE(CAST(p.monetary AS DOUBLE), 0) AS monetary
FROM (SELECT DISTINCT distributor_id FROM distributors) d
LEFT JOIN per p ON d.distributor_id = p.distributor_id
"""

DORMANT_DISTRIBUTORS_SQL = _CURRENT + """
, per AS (
  SELECT distributor_id, MAX(CAST(transaction_date AS DATE)) AS last_order_date,
         COUNT(*) FILTER (WHERE CAST(transaction_date AS DATE)
                          BETWEEN DATE '2025-04-02' AND DATE '2025-06-30') AS recent
  FROM cur WHERE distributor_id IS NOT NULL GROUP BY 1),
active AS (
  SELECT DISTINCT distributor_id, distributor_name FROM distributors
  WHERE lower(trim(is_active)) IN ('true', 'yes', 'on', '1'))
SELECT a.distributor_id, a.distributor_name, p.last_order_date
FROM active a LEFT JOIN per p ON a.distributor_id = p.distributor_id
WHERE COALESCE(p.recent, 0) = 0
"""

ONBOARDING_TO_FIRST_ORDER_SQL = """
SELECT d.distributor_id, d.onboarding_date, f.first_order_date,
       CAST(f.first_order_date - d.onboarding_date AS INTEGER) AS days_to_first_order
FROM (SELECT DISTINCT distributor_id, CAST(onboarding_date AS DATE) AS onboarding_date
      FROM distributors WHERE onboarding_date IS NOT NULL) d
JOIN (SELECT distributor_id, MIN(CAST(transaction_date AS DATE)) AS first_order_date
      FROM transactions WHERE transaction_date IS NOT NULL AND distributor_id IS NOT NULL
      GROUP BY 1) f ON d.distributor_id = f.distributor_id
"""

YOY_CATEGORY_GROWTH_SQL = _CURRENT + """
, m AS (
  SELECT p.category, CAST(date_trunc('month', s.transaction_date) AS DATE) AS month,
         COALESCE(CAST(SUM(s.rev) AS DOUBLE), 0) AS revenue
  FROM sales s JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2)
SELECT a.category, a.month, a.revenue, b.revenue AS prior_year_revenue,
       (a.revenue - b.revenue) / NULLIF(b.revenue, 0) * 100 AS growth_pct
FROM m a LEFT JOIN m b
  ON a.category IS NOT DISTINCT FROM b.category
 AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""

QUARTERLY_REVENUE_CUBE_SQL = _CURRENT + """
, l AS (
  SELECT COALESCE(r.region, 'unknown') AS region, COALESCE(p.category, 'unknown') AS category,
         CAST(date_trunc('quarter', s.transaction_date) AS DATE) AS quarter, s.rev
  FROM sales s
  LEFT JOIN regions r ON s.distributor_id = r.distributor_id
  LEFT JOIN products p ON s.product_id = p.product_id)
SELECT region, category, quarter,
       CAST(grouping(region) + grouping(category) + grouping(quarter) AS INTEGER)
         AS grouping_level,
       COALESCE(CAST(SUM(rev) AS DOUBLE), 0) AS revenue
FROM l GROUP BY CUBE (region, category, quarter)
"""

WEEKDAY_REVENUE_SQL = _CURRENT + """
, per_day AS (
  SELECT transaction_date, SUM(rev) AS revenue FROM cur
  WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT d.year, d.day_of_week, ANY_VALUE(d.is_weekend) AS is_weekend, COUNT(*) AS n_days,
       COALESCE(CAST(SUM(p.revenue) AS DOUBLE), 0) AS revenue,
       COALESCE(CAST(SUM(p.revenue) AS DOUBLE), 0) / COUNT(*) AS revenue_per_day
FROM per_day p JOIN date_table d ON p.transaction_date = d.date
GROUP BY 1, 2
"""

MONTH_END_SHARE_SQL = _CURRENT + """
, per_day AS (
  SELECT CAST(transaction_date AS DATE) AS day, SUM(rev) AS revenue FROM sales GROUP BY 1),
per AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, COALESCE(SUM(revenue), 0) AS r,
         COALESCE(SUM(revenue) FILTER (WHERE day > last_day(day) - INTERVAL 3 DAY), 0) AS l
  FROM per_day GROUP BY 1)
SELECT month, CAST(r AS DOUBLE) AS revenue, CAST(l AS DOUBLE) AS last3_revenue,
       CAST(l AS DOUBLE) / NULLIF(CAST(r AS DOUBLE), 0) AS last3_share
FROM per
"""

RETURN_RATE_BY_PRODUCT_SQL = _CURRENT + """
, per AS (
  SELECT product_id, COUNT(*) AS n_lines,
         COUNT(*) FILTER (WHERE lower(trim(transaction_status)) = 'returned') AS n_returned,
         COALESCE(CAST(SUM(CAST(revenue_ngn AS DECIMAL(20,4)))
                  FILTER (WHERE lower(trim(transaction_status)) = 'returned') AS DOUBLE), 0)
           AS returned_revenue
  FROM latest GROUP BY 1)
SELECT per.product_id, p.product_name, per.n_lines, per.n_returned,
       CAST(per.n_returned AS DOUBLE) / per.n_lines AS return_rate, per.returned_revenue
FROM per LEFT JOIN products p ON per.product_id = p.product_id
"""

_ACHIEVEMENT_SQL = """
t AS (SELECT DISTINCT * FROM monthly_targets),
a AS (SELECT t.*, CASE WHEN target_revenue_ngn = 0 THEN NULL
                       ELSE actual_revenue_ngn / target_revenue_ngn * 100 END AS achievement
      FROM t)
"""

TARGET_ACHIEVEMENT_BY_TEAM_SQL = "WITH " + _ACHIEVEMENT_SQL + """
SELECT s.team, a.year, COUNT(*) AS n_rows, COUNT(a.achievement) AS n_scored,
       AVG(a.achievement) AS mean_achievement_pct,
       COUNT(*) FILTER (WHERE a.achievement >= 100) AS n_met,
       SUM(a.target_revenue_ngn) AS total_target, SUM(a.actual_revenue_ngn) AS total_actual
FROM a JOIN salespersons s ON a.salesperson_id = s.salesperson_id
GROUP BY 1, 2
"""

UNDERPERFORMANCE_STREAKS_SQL = "WITH " + _ACHIEVEMENT_SQL + """,
m AS (SELECT salesperson_id, year, month, bool_and(COALESCE(achievement < 80, false)) AS low
      FROM a GROUP BY 1, 2, 3),
l AS (SELECT salesperson_id, year * 12 + month - 1 AS idx FROM m WHERE low),
g AS (SELECT salesperson_id, idx,
             idx - row_number() OVER (PARTITION BY salesperson_id ORDER BY idx) AS run FROM l)
SELECT salesperson_id,
       make_date(CAST(MIN(idx) // 12 AS INTEGER), CAST(MIN(idx) % 12 + 1 AS INTEGER), 1)
         AS first_month,
       make_date(CAST(MAX(idx) // 12 AS INTEGER), CAST(MAX(idx) % 12 + 1 AS INTEGER), 1)
         AS last_month,
       CAST(COUNT(*) AS INTEGER) AS n_months
FROM g GROUP BY salesperson_id, run HAVING COUNT(*) >= 3
"""

DISTRIBUTOR_PARETO_SQL = _CURRENT + """
, per AS (
  SELECT distributor_id, COALESCE(SUM(rev), 0) AS revenue FROM cur
  WHERE distributor_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, distributor_id) AS revenue_rank,
         SUM(revenue) OVER (ORDER BY revenue DESC, distributor_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         SUM(revenue) OVER () AS grand
  FROM per)
SELECT distributor_id, CAST(revenue AS DOUBLE) AS revenue, revenue_rank,
       CAST(running AS DOUBLE) / NULLIF(CAST(grand AS DOUBLE), 0) AS cumulative_share,
       COALESCE(CAST(running - revenue AS DOUBLE) / NULLIF(CAST(grand AS DOUBLE), 0) < 0.8, false)
         AS in_top_80
FROM r
"""

DISTRIBUTOR_COHORT_RETENTION_SQL = _CURRENT + """
, a AS (SELECT DISTINCT distributor_id,
               CAST(date_trunc('month', transaction_date) AS DATE) AS month
        FROM sales WHERE distributor_id IS NOT NULL),
c AS (SELECT distributor_id, MIN(month) AS cohort_month FROM a GROUP BY 1),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       z.cohort_size, COUNT(*) AS active, CAST(COUNT(*) AS DOUBLE) / z.cohort_size AS retention
FROM a JOIN c ON a.distributor_id = c.distributor_id
JOIN z ON c.cohort_month = z.cohort_month
GROUP BY 1, 2, 3
"""

PRICE_DEVIATION_SQL = """
WITH l AS (
  SELECT t.product_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
         t.unit_price_ngn / p.unit_price_ngn AS ratio
  FROM transactions t JOIN products p ON t.product_id = p.product_id
  WHERE t.transaction_date IS NOT NULL AND t.unit_price_ngn IS NOT NULL AND p.unit_price_ngn > 0)
SELECT product_id, month, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE ratio < 0.75 OR ratio > 1.25) AS n_off,
       AVG(ratio) AS mean_ratio, MIN(ratio) AS min_ratio, MAX(ratio) AS max_ratio
FROM l GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE ratio < 0.75 OR ratio > 1.25) > 0
"""

SALESPERSON_COVERAGE_SQL = _CURRENT + """
, pairs AS (SELECT salesperson_id, distributor_id, SUM(rev) AS revenue FROM cur GROUP BY 1, 2),
lab AS (SELECT p.*, r.region, r.distributor_id IS NOT NULL AS known
        FROM pairs p LEFT JOIN regions r ON p.distributor_id = r.distributor_id),
sp AS (SELECT salesperson_id, lower(trim(region)) AS home FROM salespersons),
per AS (
  SELECT l.salesperson_id, COUNT(l.distributor_id) AS n_distributors,
         COUNT(DISTINCT CASE WHEN l.known AND l.region IS NOT NULL THEN l.region END) AS n_regions,
         SUM(CASE WHEN l.known AND l.region IS NOT NULL AND l.region IS DISTINCT FROM sp.home
                  THEN l.revenue END) AS away,
         SUM(CASE WHEN l.known AND l.region IS NOT NULL THEN l.revenue END) AS regional
  FROM lab l JOIN sp ON l.salesperson_id = sp.salesperson_id GROUP BY 1),
prod AS (SELECT salesperson_id, COUNT(DISTINCT product_id) AS n_products FROM cur GROUP BY 1)
SELECT sp.salesperson_id, COALESCE(per.n_distributors, 0) AS n_distributors,
       COALESCE(per.n_regions, 0) AS n_regions, COALESCE(prod.n_products, 0) AS n_products,
       CAST(COALESCE(per.away, 0) AS DOUBLE) / NULLIF(CAST(per.regional AS DOUBLE), 0)
         AS out_of_region_share
FROM sp LEFT JOIN per ON sp.salesperson_id = per.salesperson_id
LEFT JOIN prod ON sp.salesperson_id = prod.salesperson_id
"""

DAILY_REVENUE_ANOMALIES_SQL = _CURRENT + """
, d AS (
  SELECT distributor_id, CAST(transaction_date AS DATE) AS sale_date,
         COALESCE(CAST(SUM(rev) AS DOUBLE), 0) AS revenue
  FROM sales WHERE distributor_id IS NOT NULL GROUP BY 1, 2),
st AS (SELECT distributor_id, COUNT(*) AS n, AVG(revenue) AS mean_revenue,
              stddev_pop(revenue) AS sd FROM d GROUP BY 1)
SELECT d.distributor_id, d.sale_date, d.revenue, st.mean_revenue,
       (d.revenue - st.mean_revenue) / st.sd AS z_score
FROM d JOIN st ON d.distributor_id = st.distributor_id
WHERE st.n >= 10 AND st.sd > 0 AND (d.revenue - st.mean_revenue) / st.sd > 3
"""


INACTIVE_PRODUCT_SALES_SQL = _CURRENT + """
SELECT s.product_id, p.product_name, CAST(date_trunc('month', s.transaction_date) AS DATE) AS month,
       COUNT(*) AS n_lines, COALESCE(CAST(SUM(s.rev) AS DOUBLE), 0) AS revenue
FROM sales s JOIN products p ON s.product_id = p.product_id
WHERE lower(trim(p.is_active)) IN ('false', 'f', 'no', 'n', 'off', '0')
GROUP BY 1, 2, 3
"""

REVENUE_BY_OUTLET_TYPE_SQL = _CURRENT + """
, outlets AS (SELECT DISTINCT distributor_id, lower(trim(outlet_type)) AS outlet_type
              FROM distributors)
SELECT COALESCE(o.outlet_type, 'unknown') AS outlet_type,
       CAST(date_trunc('quarter', s.transaction_date) AS DATE) AS quarter_start,
       COALESCE(CAST(SUM(s.rev) AS DOUBLE), 0) AS revenue, COUNT(*) AS n_lines,
       COUNT(DISTINCT o.distributor_id) AS n_distributors
FROM sales s LEFT JOIN outlets o ON s.distributor_id = o.distributor_id
GROUP BY 1, 2
"""


SALESPERSON_TARGET_GAP_SQL = _CURRENT + """
, booked AS (
  SELECT salesperson_id, CAST(year(transaction_date) AS INTEGER) AS year,
         CAST(month(transaction_date) AS INTEGER) AS month, SUM(rev) AS s
  FROM sales GROUP BY 1, 2, 3),
targets AS (
  SELECT salesperson_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
         MAX(target_revenue_ngn) AS target
  FROM monthly_targets GROUP BY 1, 2, 3)
SELECT t.salesperson_id, p.region, p.team, t.year, t.month, t.target,
       COALESCE(CAST(b.s AS DOUBLE), 0) AS sales_revenue,
       t.target - COALESCE(CAST(b.s AS DOUBLE), 0) AS gap,
       COALESCE(CAST(b.s AS DOUBLE), 0) / NULLIF(t.target, 0) * 100 AS attainment_pct
FROM targets t JOIN salespersons p ON t.salesperson_id = p.salesperson_id
LEFT JOIN booked b ON t.salesperson_id = b.salesperson_id AND t.year = b.year
 AND t.month = b.month
"""
