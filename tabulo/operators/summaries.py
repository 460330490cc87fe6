"""Profiles that grow with the data: one stored summary per period, merged for any span of periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulo.functions.numeric import clean

# Items a quantile sketch keeps per level; ranks are then off by about 0.3% of the rows at most.
SKETCH_ITEMS = 1024


def summarise(df: DataFrame, period: str, columns: list[str]) -> DataFrame:
    """One mergeable summary per period and column: ``(period, variable, n, n_miss, mean, squares, min, max, sketch)``.

    ``squares`` is the sum of squared distances from the mean. NULL and NaN count as missing.
    """
    long = df.select(period, *[clean(c).cast("double").alias(c) for c in columns]).unpivot(period, columns, "variable", "value")
    return long.groupBy(period, "variable").agg(
        F.count("value").alias("n"), (F.count(F.lit(1)) - F.count("value")).alias("n_miss"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.expr(f"kll_sketch_agg_double(value, {SKETCH_ITEMS})").alias("sketch"))


def profile_to_date(summaries: DataFrame, period: str) -> DataFrame:
    """Per period and variable the profile of everything up to the end of that period: ``(period, variable, n, n_miss,
    mean, stddev, min, p25, median, p75, max)``.

    Restrict ``summaries`` to some periods to profile only these. Quartiles are values of the data, with a
    rank within 1% of the rows; all else is exact. A running merge reads each summary once.
    """
    so_far = Window.partitionBy("variable").orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Distances are taken from the first mean, so that large values don't cancel out.
    origin = F.first("mean", ignorenulls=True).over(Window.partitionBy("variable").orderBy(period).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    off = F.col("mean") - F.col("_origin")
    merged = summaries.withColumn("_origin", origin).select(
        period, "variable", "_origin", *[F.sum(c).over(so_far).alias(c) for c in ("n", "n_miss")],
        F.sum(F.col("n") * off).over(so_far).alias("_off"), F.sum(F.col("squares") + F.col("n") * off * off).over(so_far).alias("_squares"),
        F.min("min").over(so_far).alias("min"), F.max("max").over(so_far).alias("max"),
        F.expr("kll_merge_agg_double(sketch)").over(so_far).alias("_sketch"))
    some = F.col("n") > 0
    spread = F.greatest(F.col("_squares") - F.col("_off") * F.col("_off") / F.col("n"), F.lit(0.0))
    quartiles = F.when(some, F.expr("kll_sketch_get_quantile_double(_sketch, array(0.25D, 0.5D, 0.75D))"))
    return merged.select(
        period, "variable", "n", "n_miss", F.when(some, F.col("_origin") + F.col("_off") / F.col("n")).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))).alias("stddev"), "min",
        quartiles[0].alias("p25"), quartiles[1].alias("median"), quartiles[2].alias("p75"), "max")
