"""Current state of every sale, built from export rows that repeat and correct each other.

Exports repeat rows (a workbook read twice) and re-export sales with changed status,
quantity and amounts. The current version of a sale has the greatest
(extracted_at, source_file, source_row). Merging is a latest-version aggregate over the
affected part of the stored state plus the new rows; because that choice is a maximum over
a total order, any batch split or order of merges gives the same table, and merging the
same rows again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kobo.functions.calendar import month_start
from kobo.operators.versions import current_sales as current_sales_of
from kobo.operators.versions import drop_exact_copies, latest_versions
from kobo.session import run_id, work_folder
from kobo.sources.catalog import MART, made_from, overwrite_partitioned_table, replace_partition
from kobo.sources.sheets import TRANSACTIONS, Sheets
from kobo.sources.month_partitions import MonthPartitionedFolder

CURRENT_SALES_COLUMNS = (
    "transaction_id", "transaction_date", "product_id", "distributor_id", "salesperson_id",
    "quantity", "unit_price_ngn", "discount_amount_ngn", "revenue_ngn", "cogs_ngn",
    "gross_profit_ngn", "delivery_status", "status", "payment", "extracted_at",
)

SALES_BY_MONTH = "sales_by_month"
PARTITIONED_SALES_COLUMNS = (
    "transaction_id", "transaction_date", "product_id", "distributor_id", "salesperson_id",
    "quantity", "revenue_ngn", "transaction_status", "extracted_at",
)


class CurrentStateTable:
    """The stored current version of every sale, partitioned by sale month.

    A merge looks up which months hold earlier versions of the incoming sales (reading only
    the id column, the month being a partition value), then rewrites just those months and
    the months of the incoming rows; every other month keeps its files. Exports mostly
    concern recent sales, so a merge's cost follows the months it touches rather than the
    size of the table. Each merge is committed with the units of work it covers, and a unit
    already committed is skipped, so replays apply nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = T.StructType(TRANSACTIONS.fields + [T.StructField("sale_month", T.DateType())])
        self.spark = spark
        self.folder = MonthPartitionedFolder(spark, root, schema, "sale_month")

    def merge(self, incoming: DataFrame, units: list[str] | None = None) -> None:
        if units and self.folder.has_units(units):
            return
        rows = incoming.select(*TRANSACTIONS.fieldNames()).withColumn(
            "sale_month", month_start("transaction_date"))
        entries = self.folder.entries()
        if not entries:
            self.folder.write_all(latest_versions(rows), units)
            return
        ids = rows.select("transaction_id").distinct()
        earlier = self.folder.read(entries=entries).select("transaction_id", "sale_month") \
            .join(ids, "transaction_id", "left_semi")
        months = rows.select("sale_month").union(earlier.select("sale_month"))
        # One row per month at most: the list of months to rewrite is small.
        touched = [r[0] for r in months.distinct().collect()]
        before = self.folder.read(touched, entries)
        merged = latest_versions(before.unionByName(rows))
        self.folder.replace_months(merged, touched, units, entries)

    def committed_units(self) -> DataFrame:
        return self.folder.committed_units()

    def read(self) -> DataFrame:
        return self.folder.read().select(*TRANSACTIONS.fieldNames())


def _state_folder(spark: SparkSession, kind: str, state_root: str | None) -> str:
    return state_root or work_folder(spark, kind, run_id())


def upsert_transactions(spark: SparkSession, tables_dir: str,
                        state_root: str | None = None) -> DataFrame:
    """Merge all export rows into the stored current-state table and return the table."""
    table = CurrentStateTable(spark, _state_folder(spark, "current_state", state_root))
    table.merge(Sheets(spark, tables_dir).transactions)
    return table.read()


def incremental_load_transactions(spark: SparkSession, tables_dir: str,
                                  state_root: str | None = None, files_per_commit: int = 16,
                                  max_commits: int | None = None) -> DataFrame:
    """Load export workbooks into the current-state table, resuming after a stop.

    Workbooks not yet committed are taken in ascending file name. Each group of them is merged and
    committed atomically, so every workbook's rows commit all or nothing and a rerun skips committed
    workbooks. A merge costs as much as the table is large, so a group has as many workbooks as are
    committed already, ``files_per_commit`` at least: the table is rewritten a few times, however many
    workbooks there are. ``max_commits`` stops early, which is how a partial run is simulated. A run
    with no new workbooks changes nothing.
    """
    table = CurrentStateTable(spark, _state_folder(spark, "incremental_state", state_root))
    transactions = Sheets(spark, tables_dir).transactions
    committed = table.committed_units().withColumnRenamed("unit", "source_file")
    pending = (
        transactions.select("source_file").where("source_file is not null").distinct()
        .join(committed, "source_file", "left_anti")
        .orderBy("source_file")
    )
    # Only workbook names reach the driver, never their rows.
    names = [r["source_file"] for r in pending.collect()]
    start, done, commits = 0, committed.count(), 0
    while start < len(names) and (max_commits is None or commits < max_commits):
        group = names[start:start + max(files_per_commit, done + start)]
        # The range lets the scan pass over files and row groups that hold none of these workbooks.
        rows = transactions.where(F.col("source_file").between(group[0], group[-1])) \
            .join(F.broadcast(spark.createDataFrame([(n,) for n in group], "source_file string")), "source_file", "left_semi")
        table.merge(rows, group)
        start += len(group)
        commits += 1
    return table.read()


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with exact repeated rows collapsed; re-exports stay."""
    return drop_exact_copies(Sheets(spark, tables_dir).transactions)


def current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current, non-returned sale lines with normalized status and payment."""
    rows = current_sales_of(Sheets(spark, tables_dir).transactions)
    return rows.select(*CURRENT_SALES_COLUMNS)


def partitioned_sales_rows(transactions: DataFrame) -> DataFrame:
    """Current version of every sale (all statuses) with its sale month."""
    rows = latest_versions(transactions.select(*PARTITIONED_SALES_COLUMNS, "source_file",
                                               "source_row"))
    return rows.select(*PARTITIONED_SALES_COLUMNS,
                       month_start("transaction_date").alias("sale_month"))


def write_partitioned_sales(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Replace ``mart.sales_by_month`` by the current sale lines, one partition per sale month.

    ``folder`` is where the table's files go. A read filtered to a month skips all other files.
    """
    rows = partitioned_sales_rows(Sheets(spark, tables_dir).transactions)
    return spark.table(overwrite_partitioned_table(spark, rows, MART, SALES_BY_MONTH, "sale_month", tables_dir, folder))


def replace_month_partition(spark: SparkSession, tables_dir: str, folder: str | None = None,
                            month: str = "2024-08-01") -> DataFrame:
    """Recompute the month that starts on ``month`` and replace only its partition.

    If the catalog has no such table made from ``tables_dir``, the whole is written first. A month
    left without rows reads as empty.
    """
    if made_from(spark, f"{MART}.{SALES_BY_MONTH}") != tables_dir:
        write_partitioned_sales(spark, tables_dir, folder)
    first = dt.date.fromisoformat(month)
    rows = partitioned_sales_rows(Sheets(spark, tables_dir).transactions).where(F.col("sale_month") == F.lit(first))
    replace_partition(spark, rows, MART, SALES_BY_MONTH, "sale_month", first)
    return spark.table(f"{MART}.{SALES_BY_MONTH}")


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
LATEST_VERSIONS_SQL = """
SELECT * FROM transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY extracted_at DESC, source_file DESC, source_row DESC) = 1
"""

CURRENT_SALES_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL})
SELECT transaction_id, transaction_date, product_id, distributor_id, salesperson_id, quantity,
       unit_price_ngn, discount_amount_ngn, revenue_ngn, cogs_ngn, gross_profit_ngn,
       delivery_status, lower(trim(transaction_status)) AS status,
       lower(trim(payment_method)) AS payment, extracted_at
FROM latest
WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned'
"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM transactions"

PARTITIONED_SALES_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL})
SELECT transaction_id, transaction_date, product_id, distributor_id, salesperson_id, quantity,
       revenue_ngn, transaction_status, extracted_at,
       CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month
FROM latest
"""
