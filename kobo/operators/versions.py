"""Versions of a sale: exact copies, re-exports and the current state.

A sale (transaction_id) may be exported several times with changed values. Its current
version has the greatest (extracted_at, source_file, source_row). Spark keeps only the first
row of each key in a task before it shuffles, so a sale with a very large number of copies
never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kobo.functions.values import canonical

VERSION_ORDER = ("extracted_at", "source_file", "source_row")


def latest_versions(rows: DataFrame, key: str = "transaction_id",
                    order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept."""
    latest = Window.partitionBy(key).orderBy(*[F.desc_nulls_last(c) for c in order])
    return rows.withColumn("_version", F.row_number().over(latest)).where("_version = 1").drop("_version")


def drop_exact_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal. Hash aggregate with map-side combine."""
    return rows.distinct()


def is_returned(status: str = "transaction_status"):
    """True where the status, trimmed and lower-cased, is 'returned'; never NULL."""
    return canonical(status).eqNullSafe("returned")


def current_sales(transactions: DataFrame, columns: Sequence[str] | None = None,
                  dated_only: bool = False) -> DataFrame:
    """Current version of every sale, returns dropped, with normalized ``status`` (and
    ``payment`` when payment_method is carried).

    ``columns`` limits the transaction columns carried (the ordering and status columns are
    always read), so scans and the shuffle only move what the caller needs. ``dated_only``
    also drops rows without a sale date.
    """
    wanted = list(columns) if columns is not None else list(transactions.columns)
    needed = list(dict.fromkeys(["transaction_id", *wanted, "transaction_status",
                                 *VERSION_ORDER]))
    current = latest_versions(transactions.select(*needed))
    current = current.where(~is_returned())
    if dated_only:
        current = current.where(F.col("transaction_date").isNotNull())
    current = current.withColumn("status", canonical("transaction_status"))
    if "payment_method" in needed:
        current = current.withColumn("payment", canonical("payment_method"))
    return current
