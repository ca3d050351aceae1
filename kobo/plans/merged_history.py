"""Add new branch workbooks to the sales history that is already loaded.

The stored sales hold the current version of every sale, the stored distributors what the last
workbook said about each. Both are committed with the names of the files they cover: sales
first, distributors last. A run that stops in between leaves files that the distributors don't
name; the next run takes them again, and sales that are merged twice stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.functions.calendar import month_start
from kobo.functions.values import canonical, money
from kobo.operators.versions import is_returned
from kobo.plans.current_state import CurrentStateTable
from kobo.session import run_id, work_folder
from kobo.sources.sheets import DISTRIBUTORS, TRANSACTIONS, Sheets
from kobo.sources.snapshots import SnapshotTable
from kobo.sources.workbooks import decode_files, project_sheet

#: Names, in the commit logs, the history that was there before any workbook.
HISTORY = "history"
LISTED = ["modified_at", "file_name", "row_num"]


class MergedHistory:
    """The merged sales and distributors stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.sales = CurrentStateTable(spark, f"{root}/sales")
        self.distributors = SnapshotTable(spark, f"{root}/distributors")

    def start(self, sheets: Sheets) -> None:
        """Take in the loaded history; once it is in, nothing changes."""
        if self.distributors.has_units([HISTORY]):
            return
        self.sales.merge(sheets.transactions, [HISTORY])
        origin = [F.lit(None).cast(kind).alias(name) for name, kind in zip(LISTED, ("timestamp_ntz", "string", "long"))]
        self._list(sheets.distributors.select(*DISTRIBUTORS.fieldNames(), *origin), [HISTORY])

    def add(self, workbooks: DataFrame) -> None:
        """Take in the workbooks (file_name, modified_at, content) that aren't in yet.

        A workbook that was changed since counts as a new one. Sales and distributors without an id are ignored.
        """
        files = workbooks.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz")) \
            .withColumn("unit", F.concat_ws("@", "modified_at", "file_name"))
        new = files.join(self.distributors.committed_units(), "unit", "left_anti")
        # Only names reach the driver.
        units = [r["unit"] for r in new.select("unit").collect()]
        if not units:
            return
        decoded, times = decode_files(new), new.select("file_name", "modified_at")
        sales = project_sheet(decoded, "transactions", keep=["file_name"]).where("transaction_id is not null") \
            .join(times, "file_name").withColumn("extracted_at", F.col("modified_at"))
        self.sales.merge(sales.select(*TRANSACTIONS.fieldNames()), units)
        listed = project_sheet(decoded, "distributors", keep=["file_name", "row_num"]).where("distributor_id is not null")
        self._list(listed.join(times, "file_name"), units)

    def _list(self, listed: DataFrame, units: list[str]) -> None:
        """Keep the last listing of each distributor; one of a workbook beats the history's."""
        stored = self.distributors.read()
        if stored is not None:
            listed = stored.unionByName(listed)
        row = F.struct(*[c for c in DISTRIBUTORS.fieldNames() if c != "distributor_id"], *LISTED)
        last = listed.groupBy("distributor_id").agg(F.max(F.struct(*LISTED, row.alias("row"))).alias("last"))
        self.distributors.commit(last.select("distributor_id", "last.row.*"), units)

    def monthly_revenue(self) -> DataFrame:
        """(region, month, n_lines, revenue) of the stored sales that weren't returned and have a date."""
        sold = self.sales.read().where(~is_returned() & F.col("transaction_date").isNotNull())
        totals = sold.groupBy("distributor_id", month_start().alias("month")).agg(
            F.count("*").alias("n_lines"), F.sum(money("revenue_ngn")).alias("revenue"))
        regions = self.distributors.read().select("distributor_id", canonical("region").alias("region"))
        return totals.join(regions, "distributor_id", "left") \
            .groupBy(F.coalesce("region", F.lit("unknown")).alias("region"), "month").agg(
                F.sum("n_lines").alias("n_lines"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


def merge_workbooks(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Add the workbooks table to the loaded sales and return monthly revenue by region.

    The merged tables are kept at ``history_root`` (a new folder if unset); later runs there take only new files.
    """
    history = MergedHistory(spark, history_root or work_folder(spark, "merged_history", run_id()))
    history.start(Sheets(spark, tables_dir))
    history.add(spark.read.parquet(f"{tables_dir}/workbooks.parquet"))
    return history.monthly_revenue()
