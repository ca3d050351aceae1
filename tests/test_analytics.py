"""Analytics over current sales against reference SQL."""

import pytest

from kobo.plans import analytics as a
from tests.oracle import assert_matches_sql

CASES = [
    (a.monthly_revenue_by_region, a.MONTHLY_REVENUE_BY_REGION_SQL),
    (a.salesperson_monthly_rank, a.SALESPERSON_MONTHLY_RANK_SQL),
    (a.top_products_per_category, a.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (a.category_margin_by_year, a.CATEGORY_MARGIN_BY_YEAR_SQL),
    (a.discount_cost_by_month, a.DISCOUNT_COST_BY_MONTH_SQL),
    (a.payment_mix_by_region, a.PAYMENT_MIX_BY_REGION_SQL),
    (a.delivery_backlog, a.DELIVERY_BACKLOG_SQL),
    (a.distributor_rfm, a.DISTRIBUTOR_RFM_SQL),
    (a.dormant_distributors, a.DORMANT_DISTRIBUTORS_SQL),
    (a.onboarding_to_first_order, a.ONBOARDING_TO_FIRST_ORDER_SQL),
    (a.yoy_category_growth, a.YOY_CATEGORY_GROWTH_SQL),
    (a.quarterly_revenue_cube, a.QUARTERLY_REVENUE_CUBE_SQL),
    (a.weekday_revenue, a.WEEKDAY_REVENUE_SQL),
    (a.month_end_share, a.MONTH_END_SHARE_SQL),
    (a.return_rate_by_product, a.RETURN_RATE_BY_PRODUCT_SQL),
    (a.target_achievement_by_team, a.TARGET_ACHIEVEMENT_BY_TEAM_SQL),
    (a.underperformance_streaks, a.UNDERPERFORMANCE_STREAKS_SQL),
    (a.distributor_pareto, a.DISTRIBUTOR_PARETO_SQL),
    (a.distributor_cohort_retention, a.DISTRIBUTOR_COHORT_RETENTION_SQL),
    (a.price_deviation, a.PRICE_DEVIATION_SQL),
    (a.salesperson_coverage, a.SALESPERSON_COVERAGE_SQL),
    (a.daily_revenue_anomalies, a.DAILY_REVENUE_ANOMALIES_SQL),
    (a.inactive_product_sales, a.INACTIVE_PRODUCT_SALES_SQL),
    (a.revenue_by_outlet_type, a.REVENUE_BY_OUTLET_TYPE_SQL),
    (a.salesperson_target_gap, a.SALESPERSON_TARGET_GAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)
