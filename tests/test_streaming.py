"""Streaming jobs: final results against reference SQL, and restarts over several arrivals."""

import os

import duckdb
import pytest

from kobo.plans.current_state import LATEST_VERSIONS_SQL
from kobo.sources.sheets import read_sheet
from kobo.streaming import exports
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_rows

CASES = [
    (exports.streaming_upsert_transactions, LATEST_VERSIONS_SQL),
    (exports.streaming_daily_region_revenue, exports.DAILY_REGION_REVENUE_SQL),
    (exports.streaming_late_row_quarantine, exports.LATE_ROW_QUARANTINE_SQL),
    (exports.streaming_export_monitor, exports.EXPORT_MONITOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def _arrivals(tables_dir: str, target: str, parts: int) -> list[str]:
    """Split the transactions by export time into ``parts`` files, in arrival order."""
    con = duckdb.connect()
    src = os.path.join(tables_dir, "transactions.parquet")
    con.sql(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY extracted_at, source_file, "
            f"source_row) AS part FROM read_parquet('{src}')")
    os.makedirs(target, exist_ok=True)
    names = []
    for p in range(1, parts + 1):
        path = os.path.join(target, f"export_{p:03d}.parquet")
        con.sql(f"COPY (SELECT * EXCLUDE (part) FROM t WHERE part = {p}) TO '{path}' (FORMAT parquet)")
        names.append(path)
    return names


def test_streams_survive_restarts(spark, small_dir, scratch):
    staging = os.path.join(scratch, "arrivals")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = _arrivals(small_dir, staging, 4)
    distributors = read_sheet(spark, small_dir, "distributors")
    state, revenue, monitor = (os.path.join(scratch, n) for n in ("state", "revenue", "monitor"))
    for i, path in enumerate(files):
        os.link(path, os.path.join(landing, os.path.basename(path)))
        rows = exports.export_stream(spark, landing, pattern="export_*.parquet", files_per_batch=1)
        for q in (exports.start_current_state(rows, state, os.path.join(scratch, "ck_state")),
                  exports.start_daily_region_revenue(rows, distributors, revenue,
                                                     os.path.join(scratch, "ck_revenue")),
                  exports.start_export_monitor(rows, monitor, os.path.join(scratch, "ck_monitor"))):
            q.awaitTermination()
            assert q.exception() is None
    from kobo.plans.current_state import CurrentStateTable

    assert_same_rows(CurrentStateTable(spark, state).read().collect(),
                     duckdb_rows(small_dir, LATEST_VERSIONS_SQL)[1])
    assert_same_rows(exports.read_daily_region_revenue(spark, revenue).collect(),
                     duckdb_rows(small_dir, exports.DAILY_REGION_REVENUE_SQL)[1])
    assert_same_rows(exports.read_export_monitor(spark, monitor).collect(),
                     duckdb_rows(small_dir, exports.EXPORT_MONITOR_SQL)[1])


def test_totals_are_repaired_after_a_stop(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from kobo.sources.sheets import Sheets

    t = Sheets(spark, small_dir).transactions
    distributors = read_sheet(spark, small_dir, "distributors")
    state, totals = exports._region_folders(spark, scratch)
    state.merge(t.where(F.col("extracted_at") < "2024-01-01"), ["first"])
    exports.refresh_totals(state, totals, distributors)
    state.merge(t.where(F.col("extracted_at") >= "2024-01-01"), ["second"])
    # Stopped here: the second batch reached the state but not the totals.
    exports.refresh_totals(state, totals, distributors)
    assert_same_rows(exports.read_daily_region_revenue(spark, scratch).collect(),
                     duckdb_rows(small_dir, exports.DAILY_REGION_REVENUE_SQL)[1])


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reads_a_table_of_many_part_files(spark, small_dir, scratch, job, sql):
    for table in ("transactions", "distributors"):
        read_sheet(spark, small_dir, table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert_same_rows(job(spark, scratch).collect(), duckdb_rows(small_dir, sql)[1])


def test_streams_with_checkpoints_of_one_name_lose_nothing(spark, small_dir, scratch):
    from kobo.plans.current_state import CurrentStateTable

    state = os.path.join(scratch, "state")
    for path in _arrivals(small_dir, os.path.join(scratch, "arrivals"), 2):
        rows = exports.export_stream(spark, os.path.dirname(path), pattern=os.path.basename(path))
        checkpoint = os.path.join(scratch, os.path.basename(path) + "-stream", "checkpoint")
        exports.start_current_state(rows, state, checkpoint).awaitTermination()
    assert_same_rows(CurrentStateTable(spark, state).read().collect(), duckdb_rows(small_dir, LATEST_VERSIONS_SQL)[1])
