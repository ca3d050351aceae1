"""Every version of the distributors' master data, as successive workbooks changed it.

The daily load keeps only the latest values. This job keeps what each workbook said about each
distributor, and from that the periods in which the values held. Only workbooks that no earlier
run took are decoded. Because the periods follow from the listings and their times alone, it
makes no difference in how many runs the workbooks came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.session import run_id, work_folder
from kobo.sources.snapshots import SnapshotTable
from kobo.sources.workbooks import decode_files, project_sheet

VALUES = ["distributor_name", "region", "city", "outlet_type", "onboarding_date", "is_active"]
SOURCE = ["modified_at", "file_name"]


def listings(workbooks: DataFrame) -> DataFrame:
    """What each workbook (file_name, modified_at, content) says about each distributor; the last row of a sheet counts."""
    rows = project_sheet(decode_files(workbooks), "distributors", keep=["file_name", "row_num"])
    rows = rows.where("distributor_id is not null").groupBy("file_name", "distributor_id").agg(
        F.max_by(F.struct(*VALUES), "row_num").alias("row"))
    return rows.join(workbooks.select(*SOURCE), "file_name").select("distributor_id", *SOURCE, "row.*")


def versions(listed: DataFrame) -> DataFrame:
    """One row for each period in which a distributor's values stayed the same."""
    own = Window.partitionBy("distributor_id")
    before = F.lag(F.struct(*VALUES)).over(own.orderBy(*SOURCE))
    started = listed.withColumn("_same", F.struct(*VALUES).eqNullSafe(before)).where("not _same")
    order = own.orderBy(*SOURCE)
    return started.select("distributor_id", F.row_number().over(order).cast("long").alias("version_no"), *VALUES,
                          F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(order).alias("valid_to"))


class DistributorHistory:
    """The stored listings and versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = SnapshotTable(spark, root)

    def add(self, workbooks: DataFrame) -> None:
        """Take in the workbooks that aren't in yet; without any, nothing changes.

        A workbook that was changed since counts as a new one.
        """
        unit = F.concat_ws("@", "modified_at", "file_name")
        new = workbooks.withColumn("unit", unit).join(self.table.committed_units(), "unit", "left_anti")
        # Only names reach the driver.
        units = [r["unit"] for r in new.select("unit").collect()]
        if not units:
            return
        listed, stored = listings(new.drop("unit")), self.table.read(part="listings")
        if stored is not None:
            listed = stored.unionByName(listed)
        self.table.commit({"listings": listed, "versions": versions(listed)}, units)

    def read(self) -> DataFrame:
        return self.table.read(part="versions")


def distributor_history(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Add the workbooks table to the history stored at ``history_root`` (a new one if unset) and return all versions."""
    history = DistributorHistory(spark, history_root or work_folder(spark, "distributor_history", run_id()))
    history.add(spark.read.parquet(f"{tables_dir}/workbooks.parquet"))
    return history.read()
