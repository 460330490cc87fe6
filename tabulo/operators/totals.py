"""Add up fractions exactly."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.session import ship_package


def sum_fractions(df: DataFrame, keys: list[str], n: str, d: str, max_denominator: int = 12) -> DataFrame:
    """Exact sums of ``n/d`` per group: ``(*keys, n_rows, total, whole, n, d)``.

    ``total`` is the sum as a double. ``whole`` and ``n/d`` are the nearest whole number or mixed number with a
    denominator up to ``max_denominator`` (``n`` is 0 for a whole number); the smaller wins halfway. The exact sum
    decides. ``n`` must be 0 or more and ``d`` more than 0.

    Spark adds up the numerators of equal denominators, so that the last step gets a row's worth of each
    group's distinct denominators, however many rows it has.
    """
    same = df.groupBy(*keys, F.col(d).alias("_d")).agg(F.sum(F.col(n).cast("decimal(38,0)")).cast("string").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    parts = same.groupBy(*keys).agg(F.sum("_rows").alias("n_rows"), F.collect_list(F.concat("_n", F.lit("/"), "_d")).alias("_parts"))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sums = [_sum(map(Fraction, texts)) for texts in pdf.pop("_parts")]
            near = [nearest_mixed(total, max_denominator) for total in sums]
            yield pdf.assign(total=[float(total) for total in sums], **{name: [row[i] for row in near] for i, name in enumerate(("whole", "n", "d"))})
    ship_package(df.sparkSession)
    fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    return parts.mapInPandas(add, f"{fields}, n_rows long, total double, whole string, n long, d long")


def _sum(parts: Iterator[Fraction]) -> Fraction:
    """Add neighbours pairwise, so that long denominators only arise late."""
    parts = list(parts)
    while len(parts) > 1:
        parts = [sum(parts[i:i + 2]) for i in range(0, len(parts), 2)]
    return parts[0]


def nearest_mixed(total: Fraction, max_denominator: int) -> tuple[str, int, int]:
    """The nearest whole number (in digits) and reduced fraction ``n/d`` below 1; the smaller one halfway."""
    steps = sorted({Fraction(n, d) for d in range(1, max_denominator + 1) for n in range(d + 1)})
    whole, rest = divmod(total, 1)
    at = bisect_left(steps, rest)
    if at and rest - steps[at - 1] <= steps[at] - rest:
        at -= 1
    step = steps[at]
    return str(whole + step // 1), (step % 1).numerator, (step % 1).denominator
