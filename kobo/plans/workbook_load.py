"""The daily load from export workbooks into the raw layer."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.operators.cleaning import RETURNED
from kobo.plans.warehouse import write_raw_layer
from kobo.sources.catalog import RAW, STAGING, overwrite_table
from kobo.sources.sheets import SHEET_NAMES
from kobo.sources.workbooks import decode_files, decode_folder, typed_sheets, unfit_values

_STATUS = {"unknown sheet": "unknown_sheet", "damaged file": "damaged_file"}


def load_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the six raw tables from the workbooks in ``folder``; report on every sheet."""
    return load_decoded(spark, decode_folder(spark, folder))


def load_workbook_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The same from workbooks that a table holds as rows of (file_name, content)."""
    return load_decoded(spark, decode_files(files))


def load_workbook_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same from the workbooks table of ``tables_dir``."""
    return load_workbook_files(spark, spark.read.parquet(f"{tables_dir}/workbooks.parquet"))


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the six typed sheets of the workbooks table as ``staging.sheet_<table>``, as they were typed in.

    Nothing is cleaned or dropped but refused sheets. Returns the sale lines.
    """
    sheets = typed_sheets(decode_files(spark.read.parquet(f"{tables_dir}/workbooks.parquet")))
    stored = {table: overwrite_table(spark, rows, STAGING, f"sheet_{table}") for table, rows in sheets.items()}
    return spark.table(stored["transactions"])


def load_decoded(spark: SparkSession, decoded: DataFrame) -> DataFrame:
    """Replace the six raw tables from decoded workbooks; report on every sheet.

    The report has one row per file and sheet: its status (loaded, bad_header, unknown_sheet
    or damaged_file), the rows it gave to its raw table and the values that became NULL
    because they don't fit their column. Table ``raw.unfit_values`` lists those values.
    """
    write_raw_layer(spark, SimpleNamespace(**typed_sheets(decoded)))
    unfit = spark.table(overwrite_table(spark, unfit_values(decoded), RAW, "unfit_values"))

    returned = (F.col("sheet_name") == SHEET_NAMES["transactions"]) \
        & F.col("cells")["transaction_status"].eqNullSafe(RETURNED)
    status = F.coalesce(*[F.when(F.col("refused") == why, name) for why, name in _STATUS.items()],
                        F.when(F.col("refused").isNotNull(), "bad_header"), F.lit("loaded"))
    sheets = decoded.groupBy("file_name", "sheet_name").agg(
        F.max("refused").alias("refused"), F.count_if(F.col("cells").isNotNull() & ~returned).alias("n_rows"))
    counts = unfit.groupBy("file_name", "sheet_name").agg(F.count("*").alias("n_unfit"))
    return sheets.join(counts, ["file_name", "sheet_name"], "left").select(
        "file_name", "sheet_name", status.alias("status"), "n_rows", F.coalesce("n_unfit", F.lit(0)).alias("n_unfit"))
