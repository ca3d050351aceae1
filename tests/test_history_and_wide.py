"""Distributor versions, revenue restatements, the wide sales table and unfit workbook cells."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kobo.plans import distributor_history as history
from kobo.plans import current_state, restatements, sales_wide, table_versions, warehouse, workbook_load
from kobo.sources.sheets import SHEET_NAMES
from kobo.sources.workbooks import DECODED_SCHEMA, project_sheet, unfit_values
from tests.oracle import assert_matches_sql


def _at(day, hour=0):
    return dt.datetime(2025, 7, day, hour)


def test_versions_start_where_values_change(spark):
    rows = [  # distributor, listed at, in, name, region, city, type, onboarded, active
        (1, _at(1), "a", "Ada", None, "Jos", "Retail", None, "TRUE"),
        (1, _at(2), "b", "Ada", None, "Jos", "Retail", None, "TRUE"),
        (1, _at(3), "d", "Ada", "South", "Jos", "Retail", None, "TRUE"),
        (1, _at(3), "c", "Ada ", None, "Jos", "Retail", None, "TRUE"),
        (1, _at(5), "e", "Ada", None, "Jos", "Retail", None, "TRUE"),
        (2, _at(4), "x", "Bo", "East", None, None, _at(1), "no")]
    listed = spark.createDataFrame(rows, "distributor_id long, modified_at timestamp_ntz, file_name string, distributor_name string, "
                                         "region string, city string, outlet_type string, onboarding_date timestamp_ntz, is_active string")
    found = history.versions(listed).orderBy("distributor_id", "version_no").collect()
    assert [(r.distributor_id, r.version_no, r.distributor_name, r.region, r.valid_from, r.valid_to) for r in found] == [
        (1, 1, "Ada", None, _at(1), _at(3)), (1, 2, "Ada ", None, _at(3), _at(3)), (1, 3, "Ada", "South", _at(3), _at(5)),
        (1, 4, "Ada", None, _at(5), None), (2, 1, "Bo", "East", _at(4), None)]


def test_several_runs_give_the_history_of_one(spark, small_dir, scratch):
    books = spark.read.parquet(f"{small_dir}/workbooks.parquet").cache()
    times = sorted(r.modified_at for r in books.select("modified_at").collect())
    half = times[len(times) // 2]
    whole = sorted(map(str, history.distributor_history(spark, small_dir).collect()))
    parts = history.DistributorHistory(spark, f"{scratch}/history")
    parts.add(books.where(F.col("modified_at") < F.lit(half)))
    assert 0 < parts.read().count() < len(whole)
    parts.add(books)
    assert sorted(map(str, parts.read().collect())) == whole
    version = parts.table.head()
    history.distributor_history(spark, small_dir, f"{scratch}/history")
    assert history.DistributorHistory(spark, f"{scratch}/history").table.head() == version


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_match_a_fresh_look_at_each_month(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(restatements.revenue_restatements(spark, tables), tables, restatements.REVENUE_RESTATEMENTS_SQL)


def test_restatements_by_hand(spark):
    def sale(name, sold, exported, revenue, status="Completed", row=1):
        return name, sold, exported, revenue, status, f"{exported}.xlsx", row

    rows = [sale("A", dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 9), 10.0),
            sale("A", dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 9), 10.0),
            sale("A", dt.datetime(2025, 1, 5), dt.datetime(2025, 3, 2), 10.0, " RETURNED"),
            sale("B", dt.datetime(2025, 1, 31), dt.datetime(2025, 2, 1), 5.5),
            sale("B", dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1), 7.0),
            sale("C", None, dt.datetime(2025, 1, 1), 99.0)]
    table = spark.createDataFrame(rows, "transaction_id string, transaction_date timestamp_ntz, extracted_at timestamp_ntz, "
                                        "revenue_ngn double, transaction_status string, source_file string, source_row long")
    found = restatements.restated_revenue(table).orderBy("sale_month", "known_month").collect()
    assert [(r.sale_month.month, r.known_month.month, r.n_lines, r.revenue, r.change) for r in found] == [
        (1, 1, 1, 10.0, None), (1, 2, 2, 15.5, 5.5), (1, 3, 0, 0.0, -15.5), (2, 2, 0, 0.0, None), (2, 3, 1, 7.0, 7.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_sales_keep_every_sale_once(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    wide = sales_wide.sales_wide(spark, tables)
    assert_matches_sql(wide, tables, sales_wide.SALES_WIDE_SQL)
    total = F.sum(F.col("revenue_ngn").cast("decimal(20,4)"))
    assert wide.agg(F.count("*"), total).first() == current_state.current_sales(spark, tables).agg(F.count("*"), total).first()


def test_cells_that_do_not_fit_become_null_and_are_listed(spark):
    # Made-up cells: numbers out of range, a date without separators, a fraction of a unit.
    cells = {"quantity": ["1e30", "Infinity", "2.5", "7.0", "-3"], "transaction_date": ["1e15", "20240815", "45000", "-1", "2024-08-15"]}
    rows = [("b.xlsx", "Transactions", i, {"quantity": q, "transaction_date": d, "source_row": "x"}, False, None)
            for i, (q, d) in enumerate(zip(*cells.values()))]
    decoded = spark.createDataFrame(rows, DECODED_SCHEMA)
    typed = project_sheet(decoded, "transactions", keep=["row_num"]).orderBy("row_num").collect()
    assert [r.quantity for r in typed] == [None, None, None, 7, -3]
    assert [r.transaction_date and r.transaction_date.year for r in typed] == [None, None, 2023, None, 2024]
    assert {(r.column_name, r.value) for r in unfit_values(decoded).collect()} == {
        ("quantity", "1e30"), ("quantity", "Infinity"), ("quantity", "2.5"), ("transaction_date", "1e15"),
        ("transaction_date", "20240815"), ("transaction_date", "-1")}


def test_only_versions_without_any_reference_are_unused(spark, small_dir, scratch):
    def unused():
        return {r.folder for r in table_versions.unused_versions(spark, [f"{scratch}/history"]).collect()}

    def folder(table):
        return {os.path.dirname(f).replace("file://", "") for f in table.inputFiles()}

    history.distributor_history(spark, small_dir, f"{scratch}/history")
    first = folder(warehouse.overwrite_products(spark, small_dir))
    assert not first & unused()
    months = current_state.replace_month_partition(spark, small_dir)
    second = folder(warehouse.overwrite_products(spark, small_dir))
    found = unused()
    assert first <= found and not second & found
    assert not any(f.startswith(tuple(found)) for f in folder(months))
    assert not any(scratch in f for f in found)
    # What a stopped run left behind is named by no log.
    spark.range(3).write.parquet(f"{scratch}/history/v00000009-0123456789ab/versions")
    assert f"{scratch}/history/v00000009-0123456789ab" in unused()


def test_sheets_are_stored_as_typed_in(spark, small_dir):
    sales = workbook_load.ingest_workbooks(spark, small_dir)
    assert {r.transaction_status for r in sales.select("transaction_status").distinct().collect()} >= {"Returned", "Completed"}
    for table in SHEET_NAMES:
        assert spark.table(f"staging.sheet_{table}").count() > 0
