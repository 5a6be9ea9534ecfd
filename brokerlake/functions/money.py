"""Money arithmetic that does not depend on partitioning.

Summing doubles gives results that change in the last bits with the order of
the rows, which in Spark depends on partitioning. Amounts that ``decimal(24,6)``
holds exactly are summed as such, so every run and every cluster size gives the
same double at the end. Others, from 10^18 on or with more than six decimals,
are summed as doubles beside them, so no readable amount is left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(24,6)"


def exact_parts(c: Column | str) -> tuple[Column, Column]:
    """A money column as a decimal where that holds it exactly, and as a double where not; the other one is null."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    exact = c.try_cast(MONEY_DECIMAL)
    fits = F.coalesce(exact.cast("double") == c, F.lit(False))
    return F.when(fits, exact), F.when(~fits, c)


def exact_sum(c: Column | str) -> Column:
    """Sum of a money column, nulls skipped, null when nothing remains."""
    exact, other = exact_parts(c)
    total, rest = F.sum(exact).cast("double"), F.sum(other)
    return F.coalesce(total + rest, total, rest)


def joined_total(exact: Column | str, other: Column | str) -> Column:
    """One double from the sums of both ``exact_parts``; a missing sum counts as 0."""
    exact, other = (F.col(c) if isinstance(c, str) else c for c in (exact, other))
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(other, F.lit(0.0))


def negate(c: Column) -> Column:
    """0 minus the value, so a zero never comes out as -0.0."""
    return F.lit(0.0) - c
