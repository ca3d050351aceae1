"""Corrections, growth drivers, cross-selling, suggested distributors and merged workbooks."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from kobo.plans import attribution, corrections, cross_sell, growth_drivers, merged_history
from kobo.plans.current_state import LATEST_VERSIONS_SQL
from kobo.sources.sheets import SCHEMAS, Sheets
from kobo.sources.workbooks import decode_files, project_sheet
from tests.fixtures import edge_tables
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [(corrections.sale_corrections, corrections.SALE_CORRECTIONS_SQL),
         (growth_drivers.revenue_growth_drivers, growth_drivers.REVENUE_GROWTH_DRIVERS_SQL),
         (cross_sell.cross_sell_candidates, cross_sell.CROSS_SELL_CANDIDATES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, sql)


def _sales(spark, rows):
    """Transactions with the given values; other columns are NULL."""
    schema = SCHEMAS["transactions"]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def test_corrections_by_hand(spark):
    first = {"transaction_id": "A", "quantity": 1, "revenue_ngn": 5.0, "transaction_status": "Completed",
             "source_file": "a", "source_row": 1, "extracted_at": dt.datetime(2025, 1, 1)}
    again = first | {"source_file": "b", "extracted_at": dt.datetime(2025, 1, 2)}
    changed = again | {"source_file": "c", "quantity": None, "transaction_status": "completed"}
    found = corrections.corrected_versions(_sales(spark, [changed, first, again, first, changed, first | {"transaction_id": "B"}]))
    assert [tuple(r) for r in found.collect()] == [
        ("A", 3, dt.datetime(2025, 1, 2), "c", ["quantity", "transaction_status"], "Completed", "completed", 5.0, 5.0)]


def test_growth_drivers_by_hand(spark, scratch):
    # Every sale has quantity 2. Product 2 (Meals) sells at 100 a piece and then at 75; product 3 is new.
    sales = [("A", "2023-01-05", 2, 1, 200.0, None), ("B", "2024-02-05", 2, 1, 150.0, None), ("C", "2024-03-31", 2, 1, 150.0, None),
             ("D", "2024-03-31", 3, 1, 7.0, None), ("E", "2024-03-31", 1, 1, 7.0, None), ("F", "2024-04-01", 2, 1, 7.0, None)]
    found = growth_drivers.revenue_growth_drivers(spark, edge_tables(spark, scratch, sales)).collect()
    assert [tuple(r) for r in found] == [("Meals", dt.date(2024, 1, 1), 307.0, 200.0, -100.0, 200.0, 7.0)]


def test_candidates_by_hand(spark):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 3), (3, 4)], "distributor_id long, product_id long")
    offered = spark.createDataFrame([(2,), (3,), (4,)], "product_id long")
    found = cross_sell.candidates(bought, offered).orderBy("distributor_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 0.707107), (2, 1, 2, 0.707107)]


def test_scores_of_candidates_are_not_shuffled(spark):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "distributor_id long, product_id long")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        cross_sell.candidates(bought, bought.select("product_id").distinct()).explain()
    assert "Exchange hashpartitioning(distributor_id" in plan.getvalue()
    assert not re.search(r"Exchange hashpartitioning\(distributor_id#\w+, \w+_id#", plan.getvalue())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_are_no_worse_than_the_usual_distributor(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = {r.transaction_id: r for r in attribution.suggest_missing_distributors(spark, tables).collect()}
    _, sales = duckdb_rows(tables, f"""
        WITH s AS (SELECT *, transaction_date::DATE > (max(transaction_date) OVER ())::DATE - 90 AS late FROM ({LATEST_VERSIONS_SQL})
                   WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned'),
        k AS (SELECT s.*, coalesce(late, FALSE) AS held FROM s SEMI JOIN distributors USING (distributor_id)),
        n AS (SELECT salesperson_id, distributor_id, count(*) AS n FROM k WHERE NOT held GROUP BY ALL),
        usual AS (SELECT salesperson_id, arg_max(distributor_id, n) AS usual FROM n GROUP BY ALL)
        SELECT transaction_id, held, distributor_id, usual FROM k LEFT JOIN usual USING (salesperson_id) WHERE held
        UNION ALL SELECT transaction_id, FALSE, NULL, NULL FROM s WHERE distributor_id IS NULL""")
    assert {k: r.held_out for k, r in found.items()} == {s[0]: s[1] for s in sales}
    known = {r.distributor_id for r in Sheets(spark, tables).distributors.select("distributor_id").collect()}
    assert all(r.suggested_distributor_id in known and 0 <= r.score <= 1 for r in found.values())
    tested = [s for s in sales if s[1]]
    right = sum(found[s[0]].suggested_distributor_id == s[2] for s in tested)
    assert right >= sum(s[2] == s[3] for s in tested) - 0.02 * len(tested)


def test_suggestions_follow_salesperson_and_product(spark, scratch):
    def sale(i, person, product, distributor, day):
        return {"transaction_id": f"S{i}", "salesperson_id": person, "product_id": product, "distributor_id": distributor,
                "transaction_date": day, "source_file": "f", "source_row": i}

    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    rows = [sale(i, 1 + i % 2, i % 4, 1 + (i % 4 == 3), old) for i in range(400)]
    rows += [sale(900, 2, 3, None, new), sale(901, 2, 1, None, None), sale(902, None, None, 2, new), sale(903, 8, 3, 77, new)]
    _sales(spark, rows).write.parquet(f"{scratch}/transactions.parquet")
    listed = spark.createDataFrame([(1,), (2,), (3,), (1,)], "distributor_id long")
    listed.write.parquet(f"{scratch}/distributors.parquet")
    found = {r.transaction_id: r for r in attribution.suggest_missing_distributors(spark, scratch).collect()}
    assert {k: (r.held_out, r.suggested_distributor_id) for k, r in found.items()} == {
        "S900": (False, 2), "S901": (False, 1), "S902": (True, 1)}
    assert found["S902"].score == pytest.approx(0.75)


MERGED_REVENUE_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
d AS (SELECT * FROM distributors QUALIFY row_number() OVER (
      PARTITION BY distributor_id ORDER BY modified_at DESC NULLS LAST, file_name DESC, row_num DESC) = 1)
SELECT coalesce(lower(trim(region)), 'unknown') AS region, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       count(*) AS n_lines, coalesce(sum(revenue_ngn::DECIMAL(20, 4)), 0)::DOUBLE AS revenue
FROM latest LEFT JOIN d USING (distributor_id)
WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned' AND transaction_date IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_workbooks_join_the_history_in_any_order(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    books = spark.read.parquet(f"{tables}/workbooks.parquet")
    decoded, times = decode_files(books), books.select("file_name", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))
    sales = project_sheet(decoded, "transactions", keep=["file_name"]).where("transaction_id is not null").join(times, "file_name")
    Sheets(spark, tables).transactions.unionByName(sales.drop("extracted_at", "file_name").withColumnRenamed("modified_at", "extracted_at")) \
        .write.parquet(f"{scratch}/transactions.parquet")
    listed = project_sheet(decoded, "distributors", keep=["file_name", "row_num"]).where("distributor_id is not null").join(times, "file_name")
    listed.unionByName(Sheets(spark, tables).distributors, allowMissingColumns=True).write.parquet(f"{scratch}/distributors.parquet")
    # DuckDB reads single files or patterns.
    sql = MERGED_REVENUE_SQL.replace("FROM transactions", f"FROM '{scratch}/transactions.parquet/*.parquet'") \
        .replace("FROM distributors", f"FROM '{scratch}/distributors.parquet/*.parquet'")
    assert_matches_sql(merged_history.merge_workbooks(spark, tables, f"{scratch}/once"), tables, sql)

    parts = merged_history.MergedHistory(spark, f"{scratch}/parts")
    parts.start(Sheets(spark, tables))
    late = F.xxhash64("file_name") % 2 == 0
    parts.add(books.where(late))
    parts.add(books.where(~late))
    assert_matches_sql(parts.monthly_revenue(), tables, sql)


def test_a_stopped_merge_is_finished_by_the_next_run(spark, small_dir, scratch, monkeypatch):
    whole = sorted(map(str, merged_history.merge_workbooks(spark, small_dir).collect()))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(merged_history.MergedHistory, "_list", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merged_history.merge_workbooks(spark, small_dir, f"{scratch}/history")
    assert sorted(map(str, merged_history.merge_workbooks(spark, small_dir, f"{scratch}/history").collect())) == whole
    head = merged_history.MergedHistory(spark, f"{scratch}/history").distributors.head()
    assert sorted(map(str, merged_history.merge_workbooks(spark, small_dir, f"{scratch}/history").collect())) == whole
    assert merged_history.MergedHistory(spark, f"{scratch}/history").distributors.head() == head
