"""Checks, header rules, current state and data-quality jobs against reference SQL."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from kobo.plans import checks, current_state, headers, quality
from tests.fixtures import edge_tables
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_rows

CASES = [
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    (headers.normalize_columns, headers.NORMALIZE_COLUMNS_SQL),
    (headers.header_collisions, headers.HEADER_COLLISIONS_SQL),
    (headers.schema_drift_report, headers.SCHEMA_DRIFT_REPORT_SQL),
    (current_state.dedupe_transactions, current_state.DEDUPE_TRANSACTIONS_SQL),
    (current_state.current_sales, current_state.CURRENT_SALES_SQL),
    (current_state.upsert_transactions, current_state.LATEST_VERSIONS_SQL),
    (current_state.write_partitioned_sales, current_state.PARTITIONED_SALES_SQL),
    (current_state.replace_month_partition, current_state.PARTITIONED_SALES_SQL),
    (current_state.incremental_load_transactions, current_state.LATEST_VERSIONS_SQL),
    (quality.quarantine_invalid_transactions, quality.QUARANTINED_TRANSACTIONS_SQL),
    (quality.amount_arithmetic_check, quality.AMOUNT_ARITHMETIC_CHECK_SQL),
    (quality.discount_amount_check, quality.DISCOUNT_AMOUNT_CHECK_SQL),
    (quality.orphan_keys, quality.ORPHAN_KEYS_SQL),
    (quality.duplicate_dimension_keys, quality.DUPLICATE_DIMENSION_KEYS_SQL),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (quality.value_profile, quality.VALUE_PROFILE_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.reconcile_targets_actuals, quality.RECONCILE_TARGETS_ACTUALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_incremental_load_resumes_after_stops(spark, mid_dir, scratch):
    state = f"{scratch}/state"
    first = current_state.incremental_load_transactions(
        spark, mid_dir, state_root=state, files_per_commit=3, max_commits=2)
    assert first.count() > 0
    current_state.incremental_load_transactions(
        spark, mid_dir, state_root=state, files_per_commit=5, max_commits=1)
    final = current_state.incremental_load_transactions(spark, mid_dir, state_root=state)
    rows = final.collect()
    _, expected = duckdb_rows(mid_dir, current_state.LATEST_VERSIONS_SQL)
    assert_same_rows(rows, expected)
    again = current_state.incremental_load_transactions(spark, mid_dir, state_root=state)
    assert_same_rows(again.collect(), expected)


def test_many_workbooks_need_few_commits(spark, scratch):
    edge_tables(spark, scratch)
    t = spark.read.parquet(f"{scratch}/transactions.parquet")
    t.withColumn("source_file", F.col("transaction_id")).write.parquet(f"{scratch}/apart/transactions.parquet")
    loaded = current_state.incremental_load_transactions(spark, f"{scratch}/apart", state_root=f"{scratch}/state", files_per_commit=1)
    assert {r.transaction_id for r in loaded.collect()} == {f"X{i}" for i in range(1, 11)}
    log = current_state.CurrentStateTable(spark, f"{scratch}/state").folder.manifest.log()
    assert sorted(r["count"] for r in log.groupBy("version").count().collect()) == [1, 1, 2, 2, 4]


def test_upsert_is_idempotent_and_order_free(spark, small_dir, scratch):
    from kobo.sources.sheets import Sheets

    t = Sheets(spark, small_dir).transactions
    table = current_state.CurrentStateTable(spark, f"{scratch}/upsert")
    late, early = t.where(F.col("extracted_at") >= "2024-06-01"), t.where(F.col("extracted_at") < "2024-06-01")
    table.merge(late, ["late"])
    table.merge(early, ["early"])
    table.merge(t, ["late"])
    table.merge(t)
    _, expected = duckdb_rows(small_dir, current_state.LATEST_VERSIONS_SQL)
    assert_same_rows(table.read().collect(), expected)


def test_months_are_replaced_without_touching_others(spark, small_dir, scratch):
    expected = duckdb_rows(small_dir, current_state.PARTITIONED_SALES_SQL)[1]

    def files(sales):
        return {r.file for r in sales.where("sale_month is null or sale_month != '2024-08-01'")
                .select(F.input_file_name().alias("file")).distinct().collect()}

    for _ in range(2):
        sales = current_state.write_partitioned_sales(spark, small_dir, scratch)
        assert_same_rows(sales.collect(), expected)
    before = files(sales)
    assert before and all(scratch in f for f in before)
    for _ in range(2):
        sales = current_state.replace_month_partition(spark, small_dir)
        assert files(sales) == before
        assert_same_rows(sales.collect(), expected)
    one_month = sales.where("sale_month = '2024-08-01'")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        one_month.explain()
    assert "PartitionFilters: [isnotnull(sale_month" in plan.getvalue()
    assert one_month.count() > 0
    # A month that has no partition yet gets one, without rows.
    assert_same_rows(current_state.replace_month_partition(spark, small_dir, month="2031-01-01").collect(), expected)


def test_a_month_can_be_replaced_where_nothing_was_written(spark, small_dir, scratch):
    spark.sql("DROP TABLE IF EXISTS mart.sales_by_month")
    assert_same_rows(current_state.replace_month_partition(spark, small_dir, scratch).collect(),
                     duckdb_rows(small_dir, current_state.PARTITIONED_SALES_SQL)[1])


def test_merge_rewrites_only_touched_months(spark, small_dir, scratch):
    import glob

    from kobo.sources.sheets import Sheets

    t = Sheets(spark, small_dir).transactions
    table = current_state.CurrentStateTable(spark, f"{scratch}/months")
    table.merge(t, ["all"])
    before = set(glob.glob(f"{scratch}/months/sale_month=*/v=*"))
    # A re-export of August 2024 sales with a later export time.
    august = t.where("transaction_date >= '2024-08-01' AND transaction_date < '2024-09-01'") \
        .withColumn("extracted_at", F.col("extracted_at") + F.expr("INTERVAL 400 DAYS"))
    table.merge(august, ["august"])
    added = set(glob.glob(f"{scratch}/months/sale_month=*/v=*")) - before
    assert [p.split("/")[-2] for p in added] == ["sale_month=2024-08-01"]
    current = {r["transaction_id"]: r["extracted_at"] for r in table.read().collect()}
    moved = {r["transaction_id"]: r["extracted_at"] for r in august.collect()}
    assert all(current[k] == v for k, v in moved.items())
    assert len(current) == t.select("transaction_id").distinct().count()


def test_quarantine_leaves_clean_and_quarantined_tables(spark, odd_dir):
    from kobo.sources.sheets import Sheets

    failing = quality.quarantine_invalid_transactions(spark, odd_dir)
    clean = spark.table("raw.clean_transactions")
    held = spark.table("raw.quarantined_transactions")
    assert clean.count() + held.count() == Sheets(spark, odd_dir).transactions.count()
    assert held.select("source_file", "source_row").distinct().count() == failing.count()
    assert held.where(F.size("reasons") == 0).count() == 0
    assert "reasons" not in clean.columns
