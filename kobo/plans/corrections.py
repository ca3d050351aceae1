"""Audit trail of sales that later exports changed: what changed, when, and how revenue moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.operators.versions import VERSION_ORDER
from kobo.sources.sheets import EXPORT_COLUMNS, TRANSACTIONS, Sheets

COMPARED = [c for c in TRANSACTIONS.fieldNames() if c not in EXPORT_COLUMNS]


def corrected_versions(transactions: DataFrame) -> DataFrame:
    """One row for each version of a sale that differs from the one before it.

    Rows read twice share a version number, and since the second equals the first it is no
    correction; so copies need no pass of their own. Values are compared as written, and two
    NULLs are equal.
    """
    versions = Window.partitionBy("transaction_id").orderBy(*VERSION_ORDER)
    rows = transactions.select("*", F.dense_rank().over(versions).cast("long").alias("version_no"),
                               F.lag(F.struct(*COMPARED)).over(versions).alias("before"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED]))
    return rows.where("before is not null").withColumn("changed_columns", changed).where(F.size("changed_columns") > 0).select(
        "transaction_id", "version_no", "extracted_at", "source_file", "changed_columns",
        F.col("before.transaction_status").alias("status_before"), F.col("transaction_status").alias("status_after"),
        F.col("before.revenue_ngn").alias("revenue_before"), F.col("revenue_ngn").alias("revenue_after"))


def sale_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every correction of a sale in the exports, with the columns it changed."""
    return corrected_versions(Sheets(spark, tables_dir).transactions)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests: pairs each version with its predecessor.
SALE_CORRECTIONS_SQL = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at, source_file, source_row) AS version_no
    FROM (SELECT DISTINCT * FROM transactions))
SELECT a.transaction_id, a.version_no, a.extracted_at, a.source_file,
       list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in COMPARED)}],
                   lambda c: c IS NOT NULL) AS changed_columns,
       b.transaction_status AS status_before, a.transaction_status AS status_after,
       b.revenue_ngn AS revenue_before, a.revenue_ngn AS revenue_after
FROM versions a JOIN versions b ON a.transaction_id = b.transaction_id AND a.version_no = b.version_no + 1
WHERE len(changed_columns) > 0
"""
