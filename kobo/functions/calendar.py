"""Calendar expressions over sale timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_date(c: Column | str = "transaction_date") -> Column:
    return _col(c).cast("date")


def month_start(c: Column | str = "transaction_date") -> Column:
    """First day of the month as a date; NULL stays NULL."""
    return F.trunc(_col(c).cast("date"), "month")


def quarter_start(c: Column | str = "transaction_date") -> Column:
    return F.trunc(_col(c).cast("date"), "quarter")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from the date of ``earlier`` to the date of ``later``."""
    return F.datediff(_col(later).cast("date"), _col(earlier).cast("date"))


def on_or_after(c: Column | str, day: dt.date | str) -> Column:
    """Timestamp column on or after midnight of ``day``; stays a plain range for pushdown."""
    return _col(c) >= _midnight(day)


def before(c: Column | str, day: dt.date | str) -> Column:
    return _col(c) < _midnight(day)


def _as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def _midnight(day: dt.date | str) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal, comparable with the sale column."""
    return F.expr(f"TIMESTAMP_NTZ '{_as_date(day).isoformat()} 00:00:00'")
