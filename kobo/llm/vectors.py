"""Column expressions for tables of vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sound(vector: str) -> Column:
    """True for vectors without null, infinite or undefined components; never null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def in_steps(vector: str, steps: int, shift: int = 0) -> Column:
    """Each component as the whole number of steps of ``1 / steps`` below it, plus ``shift``.

    Numbers too large for that stay at half the largest long.
    """
    most = float(2**62)

    def step(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), F.lit(steps) * x.cast("double")))) + F.lit(shift)

    return F.transform(vector, step)
