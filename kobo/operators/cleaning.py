"""The loader's cleaning rules for transactions and monthly targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kobo.functions.headers import normalized_names
from kobo.functions.values import round_pct2

# Label given to a missing distributor key, status value removed on load, and note filler.
UNKNOWN_DISTRIBUTOR = "Unknown"
RETURNED = "Returned"
NO_NOTES = "No Notes"


def flag_missing_distributor(transactions: DataFrame) -> DataFrame:
    """Adds is_missing_distributor, true exactly where distributor_id is NULL."""
    return transactions.withColumn("is_missing_distributor", F.col("distributor_id").isNull())


def fill_unknown_distributor(transactions: DataFrame) -> DataFrame:
    """distributor_id becomes text; a NULL key becomes 'Unknown'. Flag first, then fill."""
    return transactions.withColumn(
        "distributor_id",
        F.coalesce(F.col("distributor_id").cast("string"), F.lit(UNKNOWN_DISTRIBUTOR)),
    )


def exclude_returns(transactions: DataFrame) -> DataFrame:
    """Drops rows whose status is exactly 'Returned'; a NULL status is kept."""
    return transactions.where(~F.col("transaction_status").eqNullSafe(RETURNED))


def fill_notes(transactions: DataFrame) -> DataFrame:
    """A NULL note becomes 'No Notes'; empty or blank notes stay as written."""
    return transactions.withColumn("notes", F.coalesce(F.col("notes"), F.lit(NO_NOTES)))


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """All four rules in the order the loader applies them; narrow, no shuffle."""
    return (
        transactions.transform(flag_missing_distributor)
        .transform(fill_unknown_distributor)
        .transform(exclude_returns)
        .transform(fill_notes)
    )


def with_achievement(targets: DataFrame) -> DataFrame:
    """Adds (or replaces) achievement_pct = actual / target x 100, two decimals, ties to even."""
    return targets.withColumn(
        "achievement_pct", round_pct2("actual_revenue_ngn", "target_revenue_ngn")
    )


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Renames every column by the header rule; refuses empty or colliding names."""
    return rows.toDF(*normalized_names(rows.columns))
