"""Sketch quartiles meet their rank tolerance; bootstrap outputs match NumPy on the same weights."""

import math

import numpy as np
from pyspark.sql import functions as F

from tabulo.plans import cars, pupils


def _rank_ok(sorted_vals, value, p):
    m = len(sorted_vals)
    target = math.ceil(p * m)
    lo = np.searchsorted(sorted_vals, value, side="left") + 1
    hi = np.searchsorted(sorted_vals, value, side="right")
    return lo <= hi and (lo - 0.01 * m) <= target <= (hi + 0.01 * m)


def test_describe_approx_quartiles_within_tolerance(spark, sf001):
    approx = {r["variable"]: r for r in cars.car_runs_describe_approx(spark, sf001).collect()}
    exact = {r["variable"]: r for r in cars.car_runs_describe(spark, sf001).collect()}
    runs = cars.distinct_runs(spark, sf001).toPandas()
    for var, row in approx.items():
        vals = np.sort(runs[var].dropna().to_numpy())
        for p, name in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
            assert _rank_ok(vals, row[name], p), (var, name)
        for c in ("n", "n_miss", "min", "max"):
            assert row[c] == exact[var][c]
        assert math.isclose(row["mean"], exact[var]["mean"], rel_tol=1e-9)


def test_model_quantiles_approx_within_tolerance(spark, sf001):
    keyed = cars._keyed_runs(spark, sf001).where(~F.isnan("mpg") & F.col("mpg").isNotNull()).toPandas()
    groups = {k: np.sort(g["mpg"].to_numpy()) for k, g in keyed.groupby("model")}
    for r in cars.car_mpg_quantiles_by_model_approx(spark, sf001).collect():
        vals = groups[r["model"]]
        assert r["n"] == len(vals)
        for p, name in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
            assert _rank_ok(vals, r[name], p)


def test_bootstrap_outputs(spark, sf001):
    row = cars.car_holdout_r2_bootstrap(spark, sf001).collect()[0]
    assert row["replicates"] == 100 and 0 <= row["r2_lower"] <= row["r2_upper"] <= 1
    band = pupils.pupil_trend_bootstrap_band(spark, sf001).collect()
    assert len(band) == 200 and all(r["lower"] <= r["upper"] for r in band)


def _weighted_r2(g):
    w, x, y = g["_w"].to_numpy(), g["P_mpg"].to_numpy(), g["mpg"].to_numpy()
    mx, my = np.average(x, weights=w), np.average(y, weights=w)
    cxy = (w * (x - mx) * (y - my)).sum()
    return cxy * cxy / ((w * (x - mx) ** 2).sum() * (w * (y - my) ** 2).sum())


def test_r2_bootstrap_matches_numpy(spark, sf001):
    from tabulo.functions.numeric import present
    from tabulo.operators import trends

    _, train, holdout = cars.mileage_split(spark, sf001)
    scored = (cars.fit_mileage(train).score(holdout).where(present("mpg") & present("P_mpg"))
              .select("run_id", "mpg", "P_mpg"))
    reps = trends.replicate(scored, "run_id", 100, 42).toPandas()
    again = trends.replicate(scored.repartition(3), "run_id", 100, 42).toPandas()
    key = ["_b", "run_id"]
    assert reps.sort_values(key)["_w"].tolist() == again.sort_values(key)["_w"].tolist()
    assert abs(reps["_w"].sum() / (100 * scored.count()) - 1.0) < 0.01
    r2 = np.array([_weighted_r2(g) for _, g in reps.groupby("_b")])
    pdf = scored.toPandas()
    point = np.corrcoef(pdf["mpg"], pdf["P_mpg"])[0, 1] ** 2
    row = cars.car_holdout_r2_bootstrap(spark, sf001).collect()[0]
    assert row["n"] == len(pdf) and row["replicates"] == 100
    assert math.isclose(row["r2_corr"], point, rel_tol=1e-9)
    assert math.isclose(row["r2_lower"], np.percentile(r2, 2.5), rel_tol=1e-9)
    assert math.isclose(row["r2_upper"], np.percentile(r2, 97.5), rel_tol=1e-9)
    assert math.isclose(row["r2_boot_mean"], r2.mean(), rel_tol=1e-9)
    assert math.isclose(row["r2_boot_se"], r2.std(ddof=1), rel_tol=1e-7)


def test_trend_band_matches_numpy(spark, sf001):
    from tabulo.functions.numeric import all_present
    from tabulo.operators import trends

    data = pupils.pupils_by_sex(spark, sf001).where(all_present("height", "weight")).select(
        "pupil_id", "sex", F.col("height").alias("x"), F.col("weight").alias("y"))
    reps = trends.replicate(data, "pupil_id", 100, 42).toPandas()
    plain = data.toPandas()
    got = {(r["sex"], r["point"]): r for r in pupils.pupil_trend_bootstrap_band(spark, sf001).collect()}
    for sex, g in plain.groupby("sex"):
        lo, hi = g["x"].min(), g["x"].max()
        slope, intercept = np.polyfit(g["x"], g["y"], 1)
        lines = []
        for _, r in reps[reps["sex"] == sex].groupby("_b"):
            w, x, y = r["_w"].to_numpy(), r["x"].to_numpy(), r["y"].to_numpy()
            mx, my = np.average(x, weights=w), np.average(y, weights=w)
            b = (w * (x - mx) * (y - my)).sum() / (w * (x - mx) ** 2).sum()
            lines.append((my - b * mx, b))
        for point in (0, 37, 99):
            x = lo + point * (hi - lo) / 99
            row = got[(sex, point)]
            yb = [a + b * x for a, b in lines]
            assert math.isclose(row["x"], x, rel_tol=1e-12)
            assert math.isclose(row["fit"], intercept + slope * x, rel_tol=1e-9)
            assert math.isclose(row["lower"], np.percentile(yb, 2.5), rel_tol=1e-9)
            assert math.isclose(row["upper"], np.percentile(yb, 97.5), rel_tol=1e-9)
            assert row["replicates"] == 100
