"""Least squares that sets impossible readings aside, however much they distort the first fit."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.functions.numeric import all_present
from tabulo.operators.regression import LinearModel, fit_ols
from tabulo.session import fresh_dir
from tabulo.sources.catalog import delete_path

_ROUNDS_PER_TABLE = 8


@dataclass(frozen=True)
class CleanFit:
    """The fit over all rows, the one over those that stayed, and the latter's residual deviation."""

    first: LinearModel
    final: LinearModel
    sigma: float | None

    @property
    def n_dropped(self) -> int:
        return self.first.n - self.final.n


def residual_deviation(model: LinearModel) -> float | None:
    """Root of the residual sum of squares over ``n`` less the number of terms; None without rows to spare."""
    spare = model.n - len(model.terms)
    return math.sqrt(model.ss_resid / spare) if spare > 0 else None


def fit_clean(df: DataFrame, label: str, features: list[str], rejected_table: str | None = None, z_limit: float = 3.0) -> CleanFit:
    """Fit, drop every row more than ``z_limit`` deviations off, and repeat until a fit drops none.

    Dropped rows stay out; the number of rounds has no limit. ``df`` is read once and its complete rows are
    stored; each round is one pass over them that tests the bounds of earlier rounds and gathers the next fit's
    moments. After a few rounds the outcome is stored as a column, so the tests don't pile up. With
    ``rejected_table`` the dropped rows are saved there with their ``residual`` from the last fit.
    """
    spark = df.sparkSession
    folders = []

    def written(rows: DataFrame) -> DataFrame:
        folders.append(fresh_dir(spark, "scratch", "clean-fit"))
        rows.write.parquet(folders[-1])
        return spark.read.schema(rows.schema).parquet(folders[-1])

    try:
        rows = written(df.where(all_present(label, *features)).withColumn("_dropped", F.lit(False)))
        kept, rounds = ~F.col("_dropped"), 0
        first = final = fit_ols(rows, label, features)
        while (sigma := residual_deviation(final)) is not None:
            kept = kept & (F.abs(F.col(label) - final.prediction()) <= F.lit(z_limit * sigma))
            rounds += 1
            if rounds % _ROUNDS_PER_TABLE == 0:
                rows, kept = written(rows.withColumn("_dropped", ~kept)), ~F.col("_dropped")
            following = fit_ols(rows.where(kept), label, features)
            if following.n == final.n:
                break
            final = following
        if rejected_table:
            final.score(rows.where(~kept), residual=True).drop("_dropped", f"P_{label}").write.mode("overwrite").saveAsTable(rejected_table)
        return CleanFit(first, final, sigma)
    finally:
        for folder in folders:
            delete_path(spark, folder)
