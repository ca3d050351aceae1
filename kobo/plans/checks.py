"""Data checks on the staged models: not-null and unique transaction ids, not-null achievement.

A check returns the offending rows and passes when it returns none. The refresh job also
needs one summary row per check; that report is computed in a single aggregation pass per
model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.plans.loading import staged_targets, staged_transactions
from kobo.sources.sheets import Sheets


def not_null_rows(stg_transactions: DataFrame, stg_targets: DataFrame) -> DataFrame:
    missing_ids = stg_transactions.where(F.col("transaction_id").isNull()).select(
        F.lit("stg_transactions").alias("model"),
        F.lit("transaction_id").alias("column_name"),
        F.lit(None).cast("string").alias("row_id"),
    )
    missing_pct = stg_targets.where(F.col("achievement_pct").isNull()).select(
        F.lit("stg_monthly_targets").alias("model"),
        F.lit("achievement_pct").alias("column_name"),
        F.col("record_id").alias("row_id"),
    )
    return missing_ids.unionByName(missing_pct)


def repeated_ids(stg_transactions: DataFrame) -> DataFrame:
    return (
        stg_transactions.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_report(stg_transactions: DataFrame, stg_targets: DataFrame) -> DataFrame:
    """One row per check: check_name, model, column_name, failures."""
    per_id = stg_transactions.groupBy("transaction_id").agg(F.count("*").alias("n"))
    ids = F.col("transaction_id")
    tx = per_id.agg(
        F.coalesce(F.sum(F.when(ids.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count_if(ids.isNotNull() & (F.col("n") > 1)).cast("long").alias("repeats"),
    )
    tx_rows = tx.select(F.inline(F.array(
        F.struct(F.lit("not_null").alias("check_name"), F.lit("stg_transactions").alias("model"),
                 F.lit("transaction_id").alias("column_name"), F.col("nulls").alias("failures")),
        F.struct(F.lit("unique").alias("check_name"), F.lit("stg_transactions").alias("model"),
                 F.lit("transaction_id").alias("column_name"), F.col("repeats").alias("failures")),
    )))
    targets = stg_targets.agg(
        F.count_if(F.col("achievement_pct").isNull()).cast("long").alias("failures")
    ).select(
        F.lit("not_null").alias("check_name"), F.lit("stg_monthly_targets").alias("model"),
        F.lit("achievement_pct").alias("column_name"), "failures",
    )
    return tx_rows.unionByName(targets)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with a NULL transaction id or a NULL achievement percentage."""
    sheets = Sheets(spark, tables_dir)
    return not_null_rows(staged_transactions(spark, sheets), staged_targets(spark, sheets))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids occurring more than once among staged (non-returned) rows."""
    return repeated_ids(staged_transactions(spark, Sheets(spark, tables_dir)))


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
CHECK_NOT_NULL_SQL = """
SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name,
       CAST(NULL AS VARCHAR) AS row_id
FROM transactions
WHERE transaction_status IS DISTINCT FROM 'Returned' AND transaction_id IS NULL
UNION ALL
SELECT 'stg_monthly_targets', 'achievement_pct', CAST(record_id AS VARCHAR)
FROM monthly_targets
WHERE target_revenue_ngn IS NULL OR target_revenue_ngn = 0 OR actual_revenue_ngn IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT transaction_id, COUNT(*) AS n_rows
FROM transactions
WHERE transaction_status IS DISTINCT FROM 'Returned' AND transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING COUNT(*) > 1
"""
