"""The six business sheets plus the header catalogue, as typed Parquet tables.

Each sheet is stored as one Parquet table named after it inside a tables folder. The schemas
are declared instead of inferred so that every job sees the same types whatever the folder
holds; timestamps are local times without zone (``timestamp_ntz``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


TRANSACTIONS = _schema(
    ("transaction_id", _S), ("transaction_date", _TS), ("product_id", _L),
    ("distributor_id", _L), ("salesperson_id", _L), ("quantity", _L),
    ("unit_price_ngn", _D), ("discount_pct", _D), ("discount_amount_ngn", _D),
    ("revenue_ngn", _D), ("cogs_ngn", _D), ("gross_profit_ngn", _D),
    ("payment_method", _S), ("delivery_status", _S), ("transaction_status", _S),
    ("notes", _S), ("source_file", _S), ("source_row", _L), ("extracted_at", _TS),
)

MONTHLY_TARGETS = _schema(
    ("record_id", _S), ("salesperson_id", _L), ("year", _L), ("month", _L), ("region", _S),
    ("target_revenue_ngn", _D), ("actual_revenue_ngn", _D),
)

PRODUCTS = _schema(
    ("product_id", _L), ("product_name", _S), ("category", _S), ("unit_price_ngn", _D),
    ("unit_cost_ngn", _D), ("pack_size", _S), ("is_active", _S),
)

DISTRIBUTORS = _schema(
    ("distributor_id", _L), ("distributor_name", _S), ("region", _S), ("city", _S),
    ("outlet_type", _S), ("onboarding_date", _TS), ("is_active", _S),
)

SALESPERSONS = _schema(
    ("salesperson_id", _L), ("salesperson_name", _S), ("region", _S), ("team", _S),
    ("hire_date", _TS), ("monthly_target_ngn", _D),
)

DATE_TABLE = _schema(
    ("date", _TS), ("year", _L), ("quarter", _L), ("month", _L), ("month_name", _S),
    ("week", _L), ("day_of_week", _S), ("is_weekend", _B), ("is_month_end", _B),
)

SHEET_COLUMNS = _schema(
    ("file_name", _S), ("sheet_name", _S), ("position", _L), ("raw_header", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "monthly_targets": MONTHLY_TARGETS,
    "products": PRODUCTS,
    "distributors": DISTRIBUTORS,
    "salespersons": SALESPERSONS,
    "date_table": DATE_TABLE,
    "sheet_columns": SHEET_COLUMNS,
}

# The six business sheets in the order the loader writes them.
BUSINESS_SHEETS = ("transactions", "monthly_targets", "products", "distributors",
                   "salespersons", "date_table")

# Workbook sheet name of each table.
SHEET_NAMES = {
    "transactions": "Transactions",
    "monthly_targets": "Monthly_Targets",
    "products": "Products",
    "distributors": "Distributors",
    "salespersons": "Salespersons",
    "date_table": "Date_Table",
}

# Bookkeeping columns that the export adds to transactions; workbooks do not carry them.
EXPORT_COLUMNS = ("source_file", "source_row", "extracted_at")


def sheet_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_sheet(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one sheet table from a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(sheet_path(tables_dir, name))


class Sheets:
    """Lazy access to the sheet tables of one folder: ``Sheets(spark, d).transactions``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_sheet(self.spark, self.tables_dir, name)

    def current_sales(self, columns: list[str] | None = None,
                      dated_only: bool = False) -> DataFrame:
        """Current, non-returned sale lines computed from the transactions sheet."""
        from kobo.operators.versions import current_sales

        return current_sales(self.transactions, columns, dated_only)


class PreparedSheets(Sheets):
    """Sheets whose current sale lines were computed once and stored, so that many reports
    share one latest-version pass. ``current`` holds every transactions column plus
    ``status`` and ``payment``."""

    def __init__(self, spark: SparkSession, tables_dir: str, current: DataFrame):
        super().__init__(spark, tables_dir)
        self._current = current

    def current_sales(self, columns: list[str] | None = None,
                      dated_only: bool = False) -> DataFrame:
        rows = self._current
        if dated_only:
            rows = rows.where(rows["transaction_date"].isNotNull())
        return rows
