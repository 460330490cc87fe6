"""Straight-line trends per group, their confidence bands and bootstrap intervals.

Each group keeps its own slope. Fits come from SQL regression aggregates
(``regr_*``), which combine partially on every executor, so a group holding a large
share of the rows costs no more than a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulo.functions.numeric import clean
from tabulo.operators import distributions as dist
from tabulo.session import ship_package


def _pairs(df: DataFrame, x: str, y: str, by: str | Column, by_name: str) -> DataFrame:
    g = F.col(by) if isinstance(by, str) else by
    return df.select(g.alias(by_name), clean(x).cast("double").alias("x"), clean(y).cast("double").alias("y")) \
             .where(F.col(by_name).isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())


def group_trend(df: DataFrame, x: str, y: str, by: str | Column, by_name: str = "group") -> DataFrame:
    """``(group, n, slope, intercept, r2)`` of the least-squares line of y on x per group;
    slope, intercept and r2 are NULL when n < 2 or x is constant."""
    pts = _pairs(df, x, y, by, by_name)
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("x") > 0)
    return pts.groupBy(by_name).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope("y", "x")).alias("slope"),
        F.when(ok, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(ok, F.regr_r2("y", "x")).alias("r2"))


def _with_t_quantile(stats: DataFrame, df_col: str, level: float, out_col: str) -> DataFrame:
    """Add the two-sided Student t quantile for each row's degrees of freedom (per group, on
    the executors)."""
    schema = T.StructType(stats.schema.fields + [T.StructField(out_col, T.DoubleType())])
    p = 0.5 + level / 2.0

    def add(batches):
        for pdf in batches:
            pdf[out_col] = [dist.t_quantile(p, float(v)) if v and v > 0 else None for v in pdf[df_col]]
            yield pdf

    ship_package(stats.sparkSession)
    return stats.mapInPandas(add, schema)


def trend_band(df: DataFrame, x: str, y: str, by: str | Column, by_name: str = "group",
               points: int = 100, level: float = 0.95) -> DataFrame:
    """Fitted line with a confidence band on an even grid of x per group:
    ``(group, point, x, fit, std_error, lower, upper)``. Groups with fewer than 3 points
    give no rows; where x is constant the line is undefined and all but x is NULL."""
    pts = _pairs(df, x, y, by, by_name)
    stats = pts.groupBy(by_name).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"),
        F.avg("y").alias("my"))
    stats = stats.where(F.col("n") >= 3).withColumns(
        {"dfr": F.col("n") - 2, "sxx": F.when(F.col("sxx") > 0, F.col("sxx"))})
    stats = _with_t_quantile(stats, "dfr", level, "tq")
    slope = F.col("sxy") / F.col("sxx")
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    grid = stats.select(by_name, "n", "mx", "my", "lo", "hi", "sxx", "tq", slope.alias("b"),
                        F.sqrt(sse / F.col("dfr")).alias("sigma"),
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xg = F.col("lo") + F.col("point").cast("double") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    fit = F.col("my") + F.col("b") * (F.col("xg") - F.col("mx"))
    se = F.col("sigma") * F.sqrt(F.lit(1.0) / F.col("n") + (F.col("xg") - F.col("mx")) ** 2 / F.col("sxx"))
    return (grid.withColumn("xg", xg).withColumn("fit", fit).withColumn("std_error", se)
                .select(by_name, F.col("point").cast("int"), F.col("xg").alias("x"), "fit", "std_error",
                        (F.col("fit") - F.col("tq") * F.col("std_error")).alias("lower"),
                        (F.col("fit") + F.col("tq") * F.col("std_error")).alias("upper")))


# ----------------------------------------------------------------- bootstrap
def _poisson_cdf(kmax: int = 12) -> list[float]:
    out, term, acc = [], math.exp(-1.0), 0.0
    for k in range(kmax + 1):
        acc += term
        out.append(acc)
        term /= (k + 1)
    return out


def poisson_weight(seed: int, replicate: Column, key: Column) -> Column:
    """A Poisson(1) bootstrap weight that depends only on (seed, replicate, key)."""
    u = F.xxhash64(F.lit(seed), replicate, key).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    expr = None
    for k, c in enumerate(_poisson_cdf()):
        expr = F.when(u < c, F.lit(k)) if expr is None else expr.when(u < c, F.lit(k))
    return expr.otherwise(F.lit(13)).cast("double")


def replicate(df: DataFrame, key: str, replicates: int, seed: int, with_original: bool = False) -> DataFrame:
    """Each row once per replicate with its Poisson weight ``_w`` (rows of weight 0 dropped).

    ``with_original`` adds replicate ``-1``, the sample itself (every weight 1), so the
    point estimate comes out of the same aggregate as the replicates.
    """
    first = -1 if with_original else 0
    out = df.withColumn("_b", F.explode(F.sequence(F.lit(first), F.lit(replicates - 1))))
    w = poisson_weight(seed, F.col("_b"), F.col(key).cast("string"))
    out = out.withColumn("_w", F.when(F.col("_b") < 0, F.lit(1.0)).otherwise(w))
    return out.where(F.col("_w") > 0)


def weighted_line(reps: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Weighted least-squares line and squared correlation per ``keys`` (weights ``_w``):
    ``(*keys, weight, x_min, x_max, slope, intercept, r2)``, ``weight`` being the sum of
    the weights and ``x_min``/``x_max`` the range of ``x`` among rows of positive weight.

    Sums are taken of differences from one of the points, so that large values with a small
    spread keep their digits."""
    w = F.col("_w")
    origin = reps.select(F.col(x).cast("double"), F.col(y).cast("double")).where(
        F.col(x).isNotNull() & F.col(y).isNotNull()).first() or (0.0, 0.0)
    x_range = F.min(x).alias("x_min"), F.max(x).alias("x_max")
    x, y = (F.col(c) - F.lit(at) for c, at in zip((x, y), origin))
    sw, swx, swy = F.sum(w), F.sum(w * x), F.sum(w * y)
    swxx, swyy, swxy = F.sum(w * x * x), F.sum(w * y * y), F.sum(w * x * y)
    agg = reps.groupBy(*keys).agg(sw.alias("sw"), swx.alias("sx"), swy.alias("sy"),
                                  swxx.alias("sxx"), swyy.alias("syy"), swxy.alias("sxy"),
                                  *x_range)
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw")
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("sw")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw")
    slope = F.try_divide(cxy, F.when(cxx > 0, cxx))
    return agg.select(*keys, F.col("sw").alias("weight"), "x_min", "x_max", slope.alias("slope"),
                      (F.lit(origin[1]) - slope * F.lit(origin[0]) + (F.col("sy") - slope * F.col("sx")) / F.col("sw")).alias("intercept"),
                      F.try_divide(cxy * cxy, F.when((cxx > 0) & (cyy > 0), cxx * cyy)).alias("r2"))
