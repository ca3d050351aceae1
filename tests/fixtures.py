"""Small sheet tables built by the tests, with the awkward rows the rules must handle."""

from __future__ import annotations

import datetime as dt
import os

from kobo.sources.sheets import SCHEMAS

_T0 = dt.datetime(2025, 1, 15, 9, 0, 0)


def _day(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


# (id, date, product, distributor, revenue, status): rows covering year and quarter edges,
# a NULL status, a rounding tie, a gap between months, an exact 'Returned', a missing key,
# an orphan distributor, and a lower-case 'returned' on an unknown product.
EDGE_SALES = [
    ("X1", "2023-12-31", 1, 1, 10.0, "Completed"),
    ("X2", "2024-07-01", 1, 1, 100.0, "Completed"),
    ("X3", "2024-08-15", 2, 1, 150.0, None),
    ("X4", "2024-09-30", 3, 1, 130.0, "Completed"),
    ("X5", "2024-07-10", 2, 2, 200.5, "Completed"),
    ("X6", "2024-09-10", 2, 2, 260.0, "Completed"),
    ("X7", "2024-08-01", 1, 2, 999.0, "Returned"),
    ("X8", "2024-08-02", 1, None, 40.0, "Completed"),
    ("X9", "2024-12-31", 1, 9, 7.0, "Completed"),
    ("X10", "2025-01-01", 9, 3, 5.0, "returned"),
]

# (record, salesperson, target, actual): plain, repeating fraction, tie to even, zero
# target, zero over zero, missing target.
EDGE_TARGETS = [
    ("R1", 1, 200.0, 150.0),
    ("R2", 1, 300.0, 100.0),
    ("R3", 2, 800.0, 1.0),
    ("R4", 2, 0.0, 50.0),
    ("R5", 2, 0.0, 0.0),
    ("R6", 3, None, 10.0),
]


def edge_tables(spark, folder: str, sales=EDGE_SALES) -> str:
    """Write the edge tables as sheet Parquet files into ``folder``."""
    transactions = [
        (tid, _day(day), product, distributor, 7, 2, 1.0, 0.0, 0.0, revenue, 1.0, 1.0,
         "Cash", "Delivered", status, None, "exports/edge.xlsx", i + 2,
         _T0 + dt.timedelta(minutes=i))
        for i, (tid, day, product, distributor, revenue, status) in enumerate(sales)
    ]
    targets = [(rid, sp, 2024, 7, "Zone 1", target, actual)
               for rid, sp, target, actual in EDGE_TARGETS]
    products = [(1, "Flour", "Baking", 10.0, 7.0, "1kg", "TRUE"),
                (2, "Pasta", "Meals", 10.0, 7.0, "500g", "yes"),
                (3, "Flour", "Meals", 10.0, 7.0, "5kg", "off")]
    distributors = [(1, "Acme", "North", "Kano", "Retail", _day("2020-01-01"), "on"),
                    (2, "Bolt", "South", "Lagos", "Wholesale", _day("2021-01-01"), "1"),
                    (3, "Cove", None, "Jos", None, None, None)]
    salespersons = [(1, "Ada", "Zone 1", "Rural", _day("2019-01-01"), 100.0),
                    (2, "Bayo", "Zone 2", None, None, None),
                    (3, "Chidi", "Zone 3", "Key Accounts", None, 5.0)]
    days = [(_day(d), 2024, 3, 9, "Sep", 39, "Mon", False, True) for d in ("2024-09-30",)]
    tables = {"transactions": transactions, "monthly_targets": targets, "products": products,
              "distributors": distributors, "salespersons": salespersons, "date_table": days,
              "sheet_columns": [("book.xlsx", "Transactions", 0, "Transaction ID")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
