"""NaN-aware numeric expressions.

Spark counts NaN as a value and lets it poison ``avg`` and ``max``; the statistics in
this library treat NaN like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def clean(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    c = col(c)
    return F.when(present(c), c)


def all_present(*cols: str | Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(c)
    return cond


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in doubles, NULL when either is missing or ``den`` is 0."""
    num, den = clean(col(num).cast("double")), clean(col(den).cast("double"))
    return F.try_divide(num, F.when(den != 0, den))
