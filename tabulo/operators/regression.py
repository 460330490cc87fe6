"""Least squares with an intercept, its inference, scoring and portable score code.

The fit needs one pass: a single aggregate of the count, the means and the centred
cross-products (``covar_pop``) of the label and the features, computed with
partial aggregation on every executor. Only that (p+1)×(p+1) moment matrix reaches
the Spark driver, where a small solve produces the estimates. Centred moments keep
the solve accurate when values carry a large offset.

Terms are admitted in order; a term that is (numerically) a linear combination of
the intercept and earlier terms is aliased: its estimate is NULL and it is left out
of the fit and of scoring.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulo.functions.numeric import all_present, present
from tabulo.operators import distributions as dist
from tabulo.session import ship_package

INTERCEPT = "(Intercept)"
_ALIAS_TOL = 1e-12


@dataclass(frozen=True)
class LinearModel:
    label: str
    features: tuple[str, ...]
    estimates: tuple[float | None, ...]          # intercept first
    std_errors: tuple[float | None, ...] = ()
    n: int = 0
    df_resid: int = 0
    ss_resid: float | None = None
    ss_total: float | None = None
    dep_mean: float | None = None
    factors: tuple[tuple[str, tuple[str, ...]], ...] = ()   # text columns with their levels, baseline first
    extra: dict = field(default_factory=dict, compare=False)

    # ----------------------------------------------------------------- basics
    @property
    def terms(self) -> tuple[str, ...]:
        return (INTERCEPT, *self.features)

    @property
    def rank(self) -> int:
        """Number of non-aliased features (intercept excluded)."""
        return sum(e is not None for e in self.estimates[1:])

    @property
    def sigma(self) -> float | None:
        if self.df_resid <= 0 or self.ss_resid is None:
            return None
        return math.sqrt(max(self.ss_resid, 0.0) / self.df_resid)

    # -------------------------------------------------------------- inference
    def t_values(self) -> list[float | None]:
        out = []
        for est, se in zip(self.estimates, self._se()):
            out.append(None if est is None or se is None or se == 0 else est / se)
        return out

    def p_values(self) -> list[float | None]:
        return [None if t is None else dist.t_two_sided_p(t, self.df_resid) for t in self.t_values()]

    def _se(self) -> list[float | None]:
        if not self.std_errors or self.df_resid <= 0:
            return [None] * len(self.terms)
        return list(self.std_errors)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """``(term, estimate, std_error, t_value, p_value)``, intercept first."""
        rows = list(zip(self.terms, self.estimates, self._se(), self.t_values(), self.p_values()))
        schema = "term string, estimate double, std_error double, t_value double, p_value double"
        return spark.createDataFrame(rows, schema)

    def fit_summary_values(self) -> dict:
        n, dfr, dfm = self.n, self.df_resid, self.rank
        sst, sse = self.ss_total, self.ss_resid
        ssm = None if sst is None or sse is None else sst - sse
        r2 = _div(ssm, sst)
        adj = None if r2 is None or dfr <= 0 else 1.0 - (1.0 - r2) * (n - 1) / dfr
        sigma = self.sigma
        f_value = None
        if ssm is not None and dfm > 0 and dfr > 0 and sse:
            f_value = (ssm / dfm) / (sse / dfr)
        f_p = None if f_value is None else dist.f_upper_p(f_value, dfm, dfr)
        cv = None if sigma is None or not self.dep_mean else 100.0 * sigma / self.dep_mean
        return dict(n=n, df_model=dfm, df_resid=dfr, ss_model=ssm, ss_resid=sse, ss_total=sst,
                    r2=r2, adj_r2=adj, sigma=sigma, f_value=f_value, f_p_value=f_p,
                    dep_mean=self.dep_mean, coeff_var=cv)

    def fit_summary(self, spark: SparkSession, df: DataFrame | None = None) -> DataFrame:
        """One row of fit statistics; with ``df``, adds residual min, quartiles and max.

        Quartiles interpolate linearly at position ``1 + p(n-1)`` and are found by
        distributed order statistics (no global sort, nothing whole on the Spark driver).
        """
        from tabulo.operators.quantiles import linear_quantiles

        vals = self.fit_summary_values()
        schema = ("n bigint, df_model bigint, df_resid bigint, ss_model double, ss_resid double, "
                  "ss_total double, r2 double, adj_r2 double, sigma double, f_value double, "
                  "f_p_value double, dep_mean double, coeff_var double")
        if df is not None:
            from tabulo.session import fresh_dir
            from tabulo.sources.catalog import delete_path

            resid = self.score(df, residual=True).where(present("residual")).select("residual")
            # The quantile passes read one written column instead of recomputing the lineage.
            path = fresh_dir(spark, "scratch", "residuals")
            resid.write.parquet(path)
            try:
                q = linear_quantiles(spark.read.parquet(path), "residual", [0.0, 0.25, 0.5, 0.75, 1.0])
            finally:
                delete_path(spark, path)
            for name, v in zip(("resid_min", "resid_p25", "resid_median", "resid_p75", "resid_max"), q):
                vals[name] = v
            schema += (", resid_min double, resid_p25 double, resid_median double, "
                       "resid_p75 double, resid_max double")
        return spark.createDataFrame([tuple(vals.values())], schema)

    def estimates_table(self, spark: SparkSession, alpha: float = 0.05) -> DataFrame:
        """One row per statistic (PARMS, STDERR, T, PVALUE, L95B, U95B), one column per term."""
        se, tv, pv = self._se(), self.t_values(), self.p_values()
        tq = dist.t_quantile(1.0 - alpha / 2.0, self.df_resid) if self.df_resid > 0 else None
        lower = [None if e is None or s is None or tq is None else e - tq * s for e, s in zip(self.estimates, se)]
        upper = [None if e is None or s is None or tq is None else e + tq * s for e, s in zip(self.estimates, se)]
        stats = [("PARMS", list(self.estimates)), ("STDERR", se), ("T", tv), ("PVALUE", pv),
                 ("L95B", lower), ("U95B", upper)]
        names = ["intercept", *self.features]
        schema = T.StructType([T.StructField("stat", T.StringType()), T.StructField("depvar", T.StringType()),
                               T.StructField("rmse", T.DoubleType())]
                              + [T.StructField(c, T.DoubleType()) for c in names])
        rows = [(s, self.label, self.sigma, *vals) for s, vals in stats]
        return spark.createDataFrame(rows, schema)

    # ---------------------------------------------------------------- scoring
    def prediction(self) -> Column:
        """Predicted label; NULL when a used feature is NULL or NaN, or a factor has a level the fit never saw."""
        if self.estimates[0] is None:
            return F.lit(None).cast("double")
        indicators = self._indicators()
        known = F.lit(True)
        for column, levels in self.factors:
            known = known & F.col(column).isin(*levels)
        expr = F.lit(float(self.estimates[0]))
        for f, e in self._used():
            if f in indicators:
                column, level = indicators[f]
                value = (F.col(column) == level).cast("double")
            else:
                value = F.col(f).cast("double")
                known = known & present(f)
            expr = expr + F.lit(float(e)) * value
        return F.when(known, expr)

    def _used(self) -> list[tuple[str, float]]:
        return [(f, e) for f, e in zip(self.features, self.estimates[1:]) if e is not None]

    def _indicators(self) -> dict[str, tuple[str, str]]:
        """The factor column and level behind each indicator term."""
        return {indicator_name(c, level): (c, level) for c, levels in self.factors for level in levels[1:]}

    def score(self, df: DataFrame, residual: bool = False) -> DataFrame:
        """Add ``P_<label>`` (and ``residual = label - P_<label>``)."""
        out = df.withColumn(f"P_{self.label}", self.prediction())
        if residual:
            p = F.col(f"P_{self.label}")
            y = F.col(self.label)
            out = out.withColumn("residual", F.when(present(y) & present(p), y - p))
        return out

    def to_sql(self) -> str:
        """Score code: one SQL expression over the feature columns giving the prediction.

        Coefficients are written with 17 significant digits so they parse back to the
        same doubles; the expression is NULL where ``prediction`` is.
        """
        indicators = self._indicators()
        lines = [f"-- score code: predicted {self.label}",
                 "CASE"]
        for column, levels in self.factors:
            q = _quote(column)
            lines.append(f"  WHEN {q} IS NULL OR {q} NOT IN ({', '.join(map(_text, levels))}) THEN CAST(NULL AS DOUBLE)")
        for f, _ in self._used():
            if f not in indicators:
                q = _quote(f)
                lines.append(f"  WHEN {q} IS NULL OR isnan({q}) THEN CAST(NULL AS DOUBLE)")
        lines.append("  ELSE")
        lines.append(f"    CAST({_lit(self.estimates[0])} AS DOUBLE)")
        for f, e in self._used():
            value = _quote(f)
            if f in indicators:
                column, level = indicators[f]
                value = f"({_quote(column)} = {_text(level)})"
            lines.append(f"    + CAST({_lit(e)} AS DOUBLE) * CAST({value} AS DOUBLE)")
        lines.append("END")
        return "\n".join(lines)

    # ------------------------------------------------------------ persistence
    def to_rows(self) -> list[tuple]:
        meta = json.dumps({"label": self.label, "features": list(self.features), "n": self.n,
                           "df_resid": self.df_resid, "ss_resid": self.ss_resid,
                           "ss_total": self.ss_total, "dep_mean": self.dep_mean,
                           "factors": self.factors})
        se = self.std_errors or (None,) * len(self.terms)
        return [(i, t, e, s, meta) for i, (t, e, s) in enumerate(zip(self.terms, self.estimates, se))]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), MODEL_SCHEMA)

    def save(self, spark: SparkSession, table: str) -> None:
        """Store the model as a table, one row per term."""
        self.to_frame(spark).coalesce(1).write.mode("overwrite").saveAsTable(table)

    @staticmethod
    def from_frame(df: DataFrame) -> "LinearModel":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        meta = json.loads(rows[0]["meta"])
        se = tuple(r["std_error"] for r in rows)
        return LinearModel(label=meta["label"], features=tuple(meta["features"]),
                           estimates=tuple(r["estimate"] for r in rows),
                           std_errors=se if any(s is not None for s in se) else (),
                           n=meta["n"], df_resid=meta["df_resid"], ss_resid=meta["ss_resid"],
                           ss_total=meta["ss_total"], dep_mean=meta["dep_mean"],
                           factors=tuple((c, tuple(levels)) for c, levels in meta.get("factors", [])))

    @staticmethod
    def load(spark: SparkSession, table: str) -> "LinearModel":
        return LinearModel.from_frame(spark.table(table))


MODEL_SCHEMA = "position int, term string, estimate double, std_error double, meta string"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _lit(v: float) -> str:
    return format(float(v), ".16e")


def _div(a, b):
    return None if a is None or not b else a / b


# --------------------------------------------------------------------- fitting
def moment_columns(label: str, features: list[str]) -> list[Column]:
    """Aggregates whose single row determines the least-squares fit."""
    cols = [label, *features]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    return aggs


def solve_moments(label: str, features: list[str], n: int, means: list[float | None],
                  cov: np.ndarray) -> LinearModel:
    """Least squares from the count, means and population covariances of [label, *features]."""
    p = len(features)
    if n == 0:
        return LinearModel(label, tuple(features), (None,) * (p + 1), (), 0, 0, None, None, None)
    S = cov * n                                   # centred cross-products
    accepted: list[int] = []
    for j in range(1, p + 1):
        sjj = S[j, j]
        if not sjj > 0:
            continue
        if accepted:
            A = S[np.ix_(accepted, accepted)]
            b = S[accepted, j]
            resid = sjj - b @ np.linalg.solve(A, b)
        else:
            resid = sjj
        if resid > _ALIAS_TOL * sjj:
            accepted.append(j)
    y_mean = means[0]
    sst = float(S[0, 0])
    est: list[float | None] = [None] * (p + 1)
    se: list[float | None] = [None] * (p + 1)
    if accepted:
        A = S[np.ix_(accepted, accepted)]
        inv = np.linalg.inv(A)
        beta = inv @ S[accepted, 0]
        sse = float(sst - S[0, accepted] @ beta)
    else:
        inv, beta, sse = None, np.zeros(0), sst
    sse = max(sse, 0.0)
    xbar = np.array([means[j] for j in accepted]) if accepted else np.zeros(0)
    intercept = float(y_mean - xbar @ beta) if accepted else float(y_mean)
    est[0] = intercept
    for k, j in enumerate(accepted):
        est[j] = float(beta[k])
    df_resid = n - len(accepted) - 1
    if df_resid > 0:
        s2 = sse / df_resid
        se[0] = math.sqrt(max(s2 * (1.0 / n + (xbar @ inv @ xbar if accepted else 0.0)), 0.0))
        for k, j in enumerate(accepted):
            se[j] = math.sqrt(max(s2 * inv[k, k], 0.0))
    return LinearModel(label, tuple(features), tuple(est), tuple(se), n, df_resid, sse, sst, float(y_mean))


def fit_ols(df: DataFrame, label: str, features: list[str], factors: tuple[str, ...] = ()) -> LinearModel:
    """Least squares with intercept over rows where label, features and factors are all present.

    Each of ``factors``, a text column, enters as indicators against its first sorted level.
    The model keeps the levels, so it scores the same raw columns.
    """
    df = df.where(all_present(label, *features)) if factors else df
    features, kept = list(features), []
    for column in factors:
        levels = factor_levels(df, column)
        df, names = encode_factor(df.where(F.col(column).isNotNull()), column, levels)
        features += names
        kept.append((column, tuple(levels)))
    cols = [label, *features]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).where(all_present(*cols))
    row = data.agg(*moment_columns(label, features)).collect()[0]
    return replace(_model_from_row(label, features, row.asDict()), factors=tuple(kept))


def _model_from_row(label: str, features: list[str], row: dict) -> LinearModel:
    k = len(features) + 1
    n = int(row["n"] or 0)
    means = [row[f"m{i}"] for i in range(k)]
    cov = np.zeros((k, k))
    if n:
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    return solve_moments(label, features, n, means, cov)


def fit_ols_by(df: DataFrame, label: str, features: list[str], by: list[str]) -> DataFrame:
    """A separate least-squares fit per group: ``(*by, term, n, estimate)``.

    One partial aggregate of moments per group (skew-safe: a hot group is combined
    on every executor before the shuffle), then each group's small solve runs in a
    Pandas function over the moment rows, distributed across the cluster.
    """
    cols = [label, *features]
    data = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]).where(all_present(*cols))
    moments = data.groupBy(*by).agg(*moment_columns(label, features))
    by_types = {f.name: f.dataType for f in moments.schema.fields if f.name in by}
    out_schema = T.StructType([T.StructField(b, by_types[b]) for b in by]
                              + [T.StructField("term", T.StringType()), T.StructField("n", T.LongType()),
                                 T.StructField("estimate", T.DoubleType())])
    terms = [INTERCEPT, *features]

    def solve(batches):
        import pandas as pd
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                m = _model_from_row(label, features, rec)
                for t, e in zip(terms, m.estimates):
                    out.append({**{b: rec[b] for b in by}, "term": t, "n": int(rec["n"]),
                                "estimate": e})
            yield pd.DataFrame(out, columns=[*by, "term", "n", "estimate"])

    ship_package(df.sparkSession)
    return moments.mapInPandas(solve, out_schema)


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def encode_factor(df: DataFrame, column: str, levels: list[str], name: str | None = None) -> tuple[DataFrame, list[str]]:
    """Indicator columns for every level but the first (the baseline).

    A value that is NULL or not among ``levels`` (a level unseen when the model was fitted)
    gives NULL indicators, so it is left out of a fit and scores NULL.
    """
    names = []
    known = F.col(column).isin(*levels)
    for lvl in levels[1:]:
        ind = indicator_name(name or column, lvl)
        df = df.withColumn(ind, F.when(known, (F.col(column) == lvl).cast("double")))
        names.append(ind)
    return df, names


def factor_levels(df: DataFrame, column: str, max_levels: int = 1000) -> list[str]:
    """Sorted distinct non-NULL levels; refuses more than ``max_levels``."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return sorted(r[0] for r in rows)


def evaluate(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """Holdout accuracy ``(*by, n, r2_corr, r2_sse, rmse)`` over rows where both are present.

    ``r2_corr`` is the squared Pearson correlation of actual and predicted; ``r2_sse``
    is ``1 - SSE/SST``. A zero denominator gives NULL.
    """
    by = by or []
    ok = df.where(present(actual) & present(predicted)).select(
        *by, F.col(actual).alias("a"), F.col(predicted).alias("p"))
    n = F.count(F.lit(1))
    sse = F.sum((F.col("a") - F.col("p")) ** 2)
    sst = F.var_pop("a") * n
    r = F.try_divide(F.covar_pop("a", "p"), F.stddev_pop("a") * F.stddev_pop("p"))
    return ok.groupBy(*by).agg(
        n.cast("bigint").alias("n"),
        (r * r).alias("r2_corr"),
        (F.lit(1.0) - F.try_divide(sse, F.when(sst != 0, sst))).alias("r2_sse"),
        F.sqrt(F.try_divide(sse, n.cast("double"))).alias("rmse"),
    )


def residual_drift(scored: DataFrame, keys: list[str | Column], sigma: float | None,
                   z_limit: float = 3.0, residual: str = "residual") -> DataFrame:
    """Per group, how far a model's residuals sit from zero, for monitoring a fitted model.

    ``(*keys, n, n_outliers, mean_residual, sd_residual, drift_z)``. Runs whose residual
    exceeds ``z_limit`` model sigmas are counted as outliers and left out of the mean and
    deviation, so a few impossible readings do not pass for drift. ``drift_z`` is the
    inlier mean in units of its standard error under the model (``sigma / sqrt(m)``);
    NULL without inliers, without a sigma, or after an exact fit (sigma 0), where every residual but 0 is an outlier. Grouping uses partial aggregation, so a
    group holding most rows costs one partial row per task.
    """
    r = F.col(residual)
    scored = scored.where(present(r))
    if sigma is not None:
        outlier = F.abs(r) > F.lit(z_limit * sigma)
    else:
        outlier = F.lit(False)
    inlier = F.when(~outlier, r)
    out = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(outlier, F.lit(1))).alias("n_outliers"),
        F.avg(inlier).alias("mean_residual"), F.stddev_samp(inlier).alias("sd_residual"),
        F.count(inlier).alias("_m"))
    se = F.try_divide(F.lit(sigma).cast("double"), F.sqrt(F.col("_m").cast("double")))
    return out.withColumn("drift_z", F.when(F.col("_m") > 0, F.try_divide(F.col("mean_residual"), se))).drop("_m")
