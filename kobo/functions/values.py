"""Value rules: flags written as words, coded text, money and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words accepted as a true or false flag, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Exact decimal type of staged money columns.
MONEY = "decimal(20,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical(c: Column | str) -> Column:
    """Coded text with surrounding spaces removed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def money(c: Column | str) -> Column:
    """A money value as an exact decimal of scale 4."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of money values, returned as a double; NULL when nothing is summed.

    Summing decimals makes the total independent of how rows are partitioned, so reruns and
    differently sized clusters give identical figures.
    """
    return F.sum(money(c)).cast("double")


def round_pct2(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100 rounded to two decimals, ties to even.

    Rounds by decimal scaling on the double: rint(pct x 100) / 100. NULL when the
    denominator is 0 or NULL or the numerator is NULL.
    """
    pct = F.try_divide(_col(numerator), _col(denominator)) * F.lit(100.0)
    return F.rint(pct * F.lit(100.0)) / F.lit(100.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
