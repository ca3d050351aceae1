"""Raw load, staging views, marts and the refresh job."""

import pytest

from kobo.plans import loading, marts, warehouse
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_rows

CASES = [
    (warehouse.load_raw_layer, warehouse.LOAD_RAW_LAYER_SQL),
    (warehouse.publish_staging_views, warehouse.PUBLISH_STAGING_VIEWS_SQL),
    (warehouse.materialize_marts, warehouse.MATERIALIZE_MARTS_SQL),
    (warehouse.refresh_warehouse, warehouse.REFRESH_WAREHOUSE_SQL),
    (warehouse.overwrite_products, warehouse.OVERWRITE_TABLE_SQL),
    (warehouse.stg_transactions_view, loading.STG_TRANSACTIONS_SQL),
    (warehouse.stg_monthly_targets_view, loading.STG_MONTHLY_TARGETS_SQL),
    (warehouse.dim_products_view, loading.DIM_PRODUCTS_SQL),
    (warehouse.dim_distributors_view, loading.DIM_DISTRIBUTORS_SQL),
    (warehouse.dim_salespersons_view, loading.DIM_SALESPERSONS_SQL),
    (warehouse.dim_date_view, loading.DIM_DATE_SQL),
    (warehouse.sales_performance_mart, marts.SALES_PERFORMANCE_SQL),
    (warehouse.distributor_summary_mart, marts.DISTRIBUTOR_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_refresh_is_repeatable_and_strict_mode_fails(spark, small_dir):
    from kobo.plans.marts import DISTRIBUTOR_SUMMARY_SQL, SALES_PERFORMANCE_SQL

    warehouse.refresh_warehouse(spark, small_dir)
    first = {t: spark.table(f"mart.{t}").collect() for t in warehouse.MARTS}
    with pytest.raises(warehouse.DataQualityError):
        warehouse.refresh_warehouse(spark, small_dir, strict=True)
    for t, sql in (("sales_performance", SALES_PERFORMANCE_SQL),
                   ("distributor_summary", DISTRIBUTOR_SUMMARY_SQL)):
        again = spark.table(f"mart.{t}").collect()
        assert_same_rows(again, first[t])
        assert_same_rows(again, duckdb_rows(small_dir, sql)[1])


def test_views_survive_overwrite_and_table_schema_is_replaced(spark, small_dir):
    warehouse.publish_staging_views(spark, small_dir)
    from kobo.sources.catalog import overwrite_table

    overwrite_table(spark, spark.createDataFrame([(1, "x")], "other long, extra string"),
                    "raw", "raw_products")
    assert spark.table("raw.raw_products").columns == ["other", "extra"]
    back = warehouse.overwrite_products(spark, small_dir)
    assert back.columns == ["product_id", "product_name", "category", "unit_price_ngn",
                            "unit_cost_ngn", "pack_size", "is_active"]
    assert spark.table("staging.dim_products").count() == back.count()
