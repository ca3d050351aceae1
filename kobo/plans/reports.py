"""The daily analytics run: every sales report from one shared pass over current sales.

Most reports start from the current version of every sale. Run one by one, each would
repeat the latest-version aggregate over all export rows. This job computes the current
sale lines once, stores them in the run's folder (which also cuts the lineage), and runs
every report over that stored table, writing each report as Parquet beside it.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.operators.versions import current_sales
from kobo.plans import analytics as a
from kobo.session import run_id, work_folder
from kobo.sources.sheets import PreparedSheets, Sheets

REPORTS = {
    "monthly_revenue_by_region": a.monthly_revenue_by_region,
    "salesperson_monthly_rank": a.salesperson_monthly_rank,
    "top_products_per_category": a.top_products_per_category,
    "category_margin_by_year": a.category_margin_by_year,
    "discount_cost_by_month": a.discount_cost_by_month,
    "payment_mix_by_region": a.payment_mix_by_region,
    "delivery_backlog": a.delivery_backlog,
    "distributor_rfm": a.distributor_rfm,
    "dormant_distributors": a.dormant_distributors,
    "yoy_category_growth": a.yoy_category_growth,
    "quarterly_revenue_cube": a.quarterly_revenue_cube,
    "weekday_revenue": a.weekday_revenue,
    "month_end_share": a.month_end_share,
    "distributor_pareto": a.distributor_pareto,
    "distributor_cohort_retention": a.distributor_cohort_retention,
    "salesperson_coverage": a.salesperson_coverage,
    "daily_revenue_anomalies": a.daily_revenue_anomalies,
    "inactive_product_sales": a.inactive_product_sales,
    "revenue_by_outlet_type": a.revenue_by_outlet_type,
    "salesperson_target_gap": a.salesperson_target_gap,
}

#: Reports that are computed at the same time.
AT_ONCE = 4


def daily_reports(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write every report under a new folder ``out_root``; returns report_name and row_count
    per report, counted from the stored files."""
    out_root = out_root or work_folder(spark, "daily_reports", run_id())
    current_path = os.path.join(out_root, "current_sales")
    current_sales(Sheets(spark, tables_dir).transactions).write.mode("errorifexists") \
        .parquet(current_path)
    stored = spark.read.parquet(current_path)
    prepared = PreparedSheets(spark, tables_dir, stored)

    def written(name: str) -> DataFrame:
        rows = REPORTS[name](spark, tables_dir, sheets=prepared)
        path = os.path.join(out_root, name)
        rows.write.mode("errorifexists").parquet(path)
        return spark.read.schema(rows.schema).parquet(path).agg(F.count("*").alias("row_count")) \
            .select(F.lit(name).alias("report_name"), "row_count")

    # A report's last small tasks leave most cores idle, which the next reports then use.
    with ThreadPoolExecutor(AT_ONCE) as pool:
        counts = list(pool.map(written, REPORTS))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _daily_reports_sql() -> str:
    parts = [f"SELECT '{name}' AS report_name, COUNT(*) AS row_count FROM ({sql}) AS r"
             for name, sql in ((n, getattr(a, n.upper() + "_SQL")) for n in REPORTS)]
    return "\nUNION ALL\n".join(parts)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
DAILY_REPORTS_SQL = _daily_reports_sql()
