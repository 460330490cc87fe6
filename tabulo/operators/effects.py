"""Effects of two factors at once, where one of them has any number of levels."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulo.session import fresh_dir
from tabulo.sources.catalog import delete_path


def two_way_effects(df: DataFrame, label: str, factor: str, absorbed: str) -> DataFrame:
    """Fit ``label`` as one level per value of ``absorbed`` plus one effect per value of ``factor``.

    Returns ``(factor, n, raw_diff, effect, std_error)``. Effects average 0 over the rows; ``raw_diff`` is the mean
    of the factor's rows less that of all. If the values of ``factor`` are not all linked through shared values of
    ``absorbed``, directly or by way of others, they can't be compared and both last columns are NULL.

    ``absorbed`` never becomes indicator columns: rows collapse into one cell per pair of values, and eliminating
    its levels leaves one equation per value of ``factor``. Only these equations, the square of the number of such
    values, reach the Spark driver; that factor should have at most a few thousand. ``label`` and both factors must be filled.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "scratch", "cells")
    level = Window.partitionBy("level")
    cells = df.groupBy(F.col(absorbed).alias("level"), F.col(factor).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean"), F.var_pop(label).alias("spread"))
    size = F.sum("n").over(level)
    off = F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(level) / size
    try:
        cells.select("*", size.alias("level_n"), off.alias("off")).write.parquet(path)
        cells = spark.read.parquet(path)
        values = cells.groupBy("value").agg(F.sum("n").alias("n"), F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("mean"),
                                            F.sum(F.col("n") * F.col("off")).alias("pull")).orderBy("value").collect()
        other = cells.select("level", F.col("value").alias("other"), F.col("n").alias("other_n"))
        shared = cells.join(other, "level").groupBy("value", "other").agg(F.sum(F.col("n") * F.col("other_n") / F.col("level_n")).alias("weight")).collect()
        within, levels = cells.agg(F.sum(F.col("n") * (F.col("spread") + F.col("off") ** 2)), F.count_distinct("level")).first()
    finally:
        delete_path(spark, path)
    schema = f"{factor} {df.schema[factor].dataType.simpleString()}, n bigint, raw_diff double, effect double, std_error double"
    if not values:
        return spark.createDataFrame([], schema)
    place = {row["value"]: i for i, row in enumerate(values)}
    n, means, pull = (np.array([row[c] for row in values], dtype=float) for c in ("n", "mean", "pull"))
    matrix = np.diag(n)
    for row in shared:
        matrix[place[row["value"]], place[row["other"]]] -= row["weight"]
    effects, errors = _solved(matrix, pull, n, within, int(n.sum()) - levels - len(values) + 1)
    overall = float(n @ means / n.sum())
    return spark.createDataFrame([(row["value"], row["n"], row["mean"] - overall, effect, error)
                                  for row, effect, error in zip(values, effects, errors, strict=True)], schema)


def _solved(matrix: np.ndarray, pull: np.ndarray, n: np.ndarray, within: float, spare: int) -> tuple[list, list]:
    """Effects that average 0 over the rows, and their standard errors."""
    if not _linked(matrix):
        return [None] * len(n), [None] * len(n)
    inverse = np.linalg.inv(matrix + np.outer(n, n) / n.sum())
    effects = inverse @ pull
    if spare <= 0:
        return effects.tolist(), [None] * len(n)
    variance = max(within - float(effects @ pull), 0.0) / spare
    return effects.tolist(), [math.sqrt(max(v, 0.0) * variance) for v in np.diag(inverse @ matrix @ inverse)]


def _linked(matrix: np.ndarray) -> bool:
    """Whether nonzero entries link all rows of a square matrix."""
    reached, fresh = np.zeros(len(matrix), dtype=bool), np.arange(len(matrix)) == 0
    while fresh.any():
        reached |= fresh
        fresh = (matrix[fresh] != 0).any(axis=0) & ~reached
    return bool(reached.all())
