"""The shared daily run gives the same reports as running them one by one."""

import os
import threading

import pytest

from kobo.plans import analytics as a
from kobo.plans import reports
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_reports_match_single_reports(spark, request, folder, scratch):
    tables_dir = request.getfixturevalue(folder)
    out = os.path.join(scratch, "reports")
    assert_matches_sql(reports.daily_reports(spark, tables_dir, out), tables_dir,
                       reports.DAILY_REPORTS_SQL)
    for name in ("payment_mix_by_region", "distributor_pareto", "weekday_revenue",
                 "delivery_backlog"):
        stored = spark.read.parquet(os.path.join(out, name)).collect()
        assert_same_rows(stored, duckdb_rows(tables_dir, getattr(a, name.upper() + "_SQL"))[1])


def test_reports_are_computed_at_the_same_time(spark, small_dir, scratch, monkeypatch):
    both = threading.Barrier(2)

    def report(spark, tables_dir, sheets):
        both.wait(timeout=60)
        return sheets.products.limit(2)

    monkeypatch.setattr(reports, "REPORTS", {"first": report, "second": report})
    found = reports.daily_reports(spark, small_dir, f"{scratch}/reports").collect()
    assert [tuple(r) for r in found] == [("first", 2), ("second", 2)]
