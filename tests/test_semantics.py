"""Rules pinned on small built rows: returns, flags, rounding, NULL ordering, name merging."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from kobo.functions.headers import HeaderError, normalize_header, normalize_header_text, normalized_names
from kobo.plans import checks, loading, marts
from tests.fixtures import EDGE_SALES, edge_tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_keeps_null_and_lower_case_status(spark, edge):
    clean = loading.clean_transactions(spark, edge)
    ids = {r["transaction_id"]: r for r in clean.collect()}
    assert set(ids) == {f"X{i}" for i in range(1, 11)} - {"X7"}
    flagged = {k for k, r in ids.items() if r["is_missing_distributor"]}
    assert flagged == {"X8"} and ids["X8"]["distributor_id"] == "Unknown"
    assert ids["X1"]["distributor_id"] == "1"
    assert {r["notes"] for r in ids.values()} == {"No Notes"}
    assert clean.count() + 1 == len(EDGE_SALES)


def test_achievement_rounds_half_to_even(spark, edge):
    got = {r["record_id"]: r["achievement_pct"] for r in loading.achievement_pct(spark, edge).collect()}
    assert got == {"R1": 75.0, "R2": 33.33, "R3": 0.12, "R4": None, "R5": None, "R6": None}


def test_marts(spark, edge):
    assert rows(marts.sales_performance(spark, edge), "product_name", "total_revenue_ngn") == [
        ("Flour", 287.0), ("Pasta", 610.5)]
    summary = rows(marts.distributor_summary(spark, edge), "region", "missing_distributor_count",
                   "distributor_revenue_ngn", "unattributed_revenue_ngn", "total_revenue_ngn")
    assert summary == [("North", 0, 390.0, None, 390.0), ("South", 0, 460.0, None, 460.0),
                       ("Unknown_Area", 1, 12.0, 40.0, 52.0)]


def test_checks_find_planted_violations(spark, edge, tmp_path):
    nulls = rows(checks.check_not_null(spark, edge), "model", "row_id")
    assert nulls == [("stg_monthly_targets", "R4"), ("stg_monthly_targets", "R5"),
                     ("stg_monthly_targets", "R6")]
    assert checks.check_unique(spark, edge).count() == 0
    repeated = EDGE_SALES + [EDGE_SALES[0], EDGE_SALES[6]]
    folder = edge_tables(spark, str(tmp_path / "rep"), repeated)
    assert rows(checks.check_unique(spark, folder), "transaction_id", "n_rows") == [("X1", 2)]


HEADERS = [
    (" Transaction ID ", "transaction_id"), ("Revenue NGN", "revenue_ngn"),
    ("Revenue (NGN)", "revenue_"), ("Discount %", "discount_"), ("Unit-Price", "unitprice"),
    ("Unit-Price NGN", "unitprice_ngn"), ("Unit Price ₦", "unit_price_"),
    ("Pack _ Size", "pack_size"), ("A (x) B (y)", "a_"), ("", ""), ("Unnamed: 16", "unnamed_16"),
    ("Ìbàdàn Route", "ìbàdàn_route"), ("Payment  Method:", "payment_method"),
    # Made-up headers with unusual white space: separator controls, an ideographic space,
    # a tab, a next-line character and a zero-width space.
    ("\x1cA\x1fB  c\x1e", "a_b_c"), ("\u3000Rev (x)\tNGN ", "rev_ngn"), ("a\x85b", "a_b"),
    ("x\u200by", "xy"),
]


def test_header_rule_in_spark_and_python(spark):
    df = spark.createDataFrame([(h,) for h, _ in HEADERS], "raw string")
    got = [r[0] for r in df.select(normalize_header("raw")).collect()]
    assert got == [n for _, n in HEADERS]
    assert [normalize_header_text(h) for h, _ in HEADERS] == [n for _, n in HEADERS]
    assert all(normalize_header_text(n) == n for _, n in HEADERS)
    with pytest.raises(HeaderError):
        normalized_names(["Cost (NGN)", "Cost (USD)"])
    with pytest.raises(HeaderError):
        normalized_names(["ok", "   "])


def test_unknown_flag_word_fails_the_job(spark, tmp_path):
    from pyspark.errors import PySparkException

    folder = edge_tables(spark, str(tmp_path / "flags"))
    bad = os.path.join(str(tmp_path), "bad")
    os.makedirs(bad)
    for name in os.listdir(folder):
        os.symlink(os.path.join(folder, name), os.path.join(bad, name))
    os.unlink(os.path.join(bad, "products.parquet"))
    from kobo.sources.sheets import PRODUCTS

    spark.createDataFrame([(1, "x", "c", 1.0, 1.0, "1kg", "maybe")], PRODUCTS) \
        .write.parquet(os.path.join(bad, "products.parquet"))
    with pytest.raises(PySparkException):
        loading.dim_products(spark, bad).collect()


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, marts.sales_performance(spark, mid_dir).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_region_totals_reconcile_with_staged_revenue(spark, mid_dir):
    from kobo.plans.loading import staged_transactions
    from kobo.sources.sheets import Sheets

    summary = marts.distributor_summary(spark, mid_dir).collect()
    staged = staged_transactions(spark, Sheets(spark, mid_dir)).agg(
        F.sum("revenue_ngn").cast("double")).first()[0]
    # Each region's total is rounded to a whole naira on its own.
    assert abs(sum(r["total_revenue_ngn"] for r in summary) - staged) <= 0.5 * len(summary)
    for r in summary:
        parts = (r["distributor_revenue_ngn"] or 0) + (r["unattributed_revenue_ngn"] or 0)
        assert abs(parts - r["total_revenue_ngn"]) <= 1


def test_scan_table_by_qualified_or_plain_name(spark, small_dir):
    from kobo.plans import warehouse
    from kobo.sources.catalog import scan_table

    warehouse.load_raw_layer(spark, small_dir).collect()
    assert scan_table(spark, "raw.raw_products").count() == scan_table(
        spark, "raw_products", "raw").count() == 360


def test_dataframe_columns_take_normalized_names(spark):
    from kobo.operators.cleaning import normalize_column_names

    df = spark.createDataFrame([(1, 2.0, "x")], ["Transaction ID", "Revenue (NGN)", "Pack _ Size"])
    assert normalize_column_names(df).columns == ["transaction_id", "revenue_", "pack_size"]
    clash = spark.createDataFrame([(1, 2)], ["Cost (NGN)", "Cost (USD)"])
    with pytest.raises(HeaderError):
        normalize_column_names(clash)
