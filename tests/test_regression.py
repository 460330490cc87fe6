"""Least squares, inference, scoring and score code, against known values and NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulo.operators import regression
from tabulo.operators.regression import LinearModel
from tabulo.operators.trends import group_trend

MINI = [(1, 1.0, "F", 3.0), (2, 2.0, "F", 4.0), (3, 3.0, "F", 8.0), (4, 4.0, "F", 9.0),
        (5, 1.0, "M", 6.0), (6, 2.0, "M", 9.0), (7, 3.0, "M", 10.0), (8, 4.0, "M", 15.0)]


@pytest.fixture()
def mini(spark):
    df = spark.createDataFrame(MINI, "id int, x double, g string, y double")
    df, ind = regression.encode_factor(df, "g", regression.factor_levels(df, "g"))
    return df, ind


def test_factor_fit_matches_known_inference(spark, mini):
    df, ind = mini
    assert ind == ["g_M"]
    m = regression.fit_ols(df, "y", ["x", *ind])
    assert m.estimates == pytest.approx((-0.25, 2.5, 4.0))
    assert m._se() == pytest.approx([0.981071, 0.331662, 0.741620], rel=1e-5)
    assert m.p_values() == pytest.approx([0.809008, 0.000651, 0.002958], rel=1e-3)
    s = m.fit_summary_values()
    assert (s["ss_resid"], s["ss_total"]) == pytest.approx((5.5, 100.0))
    assert s["r2"] == pytest.approx(0.945) and s["adj_r2"] == pytest.approx(0.923, abs=1e-3)
    assert s["sigma"] == pytest.approx(1.048809, rel=1e-6)
    assert s["f_value"] == pytest.approx(42.954545, rel=1e-7)
    resid = {r["id"]: r["residual"] for r in m.score(df, residual=True).collect()}
    assert [resid[i] for i in range(1, 9)] == pytest.approx([0.75, -0.75, 0.75, -0.75, -0.25, 0.25, -1.25, 1.25])


def test_estimates_table_limits_use_t_quantile(spark, mini):
    df, ind = mini
    m = regression.fit_ols(df, "y", ["x", *ind])
    rows = {r["stat"]: r for r in m.estimates_table(spark).collect()}
    assert rows["L95B"]["x"] == pytest.approx(2.5 - 2.570582 * 0.331662, rel=1e-5)
    assert rows["PARMS"]["depvar"] == "y" and rows["PARMS"]["rmse"] == pytest.approx(1.048809, rel=1e-6)


def test_collinear_and_constant_terms_are_aliased(spark, mini):
    df, _ = mini
    df = df.withColumn("x2", 2 * F.col("x")).withColumn("c", F.lit(5.0))
    m = regression.fit_ols(df, "y", ["x", "x2", "c", "g_M"])
    assert m.estimates[2] is None and m.estimates[3] is None
    assert m.estimates[1] == pytest.approx(2.5) and m.estimates[4] == pytest.approx(4.0)
    assert m.df_resid == 5


def test_large_offset_and_partitioning_do_not_change_the_fit(spark, mini):
    df, ind = mini
    base = regression.fit_ols(df, "y", ["x", *ind])
    shifted = regression.fit_ols(df.withColumn("x", F.col("x") + 1e9).repartition(7), "y", ["x", *ind])
    assert shifted.estimates[1:] == pytest.approx(base.estimates[1:], rel=1e-6)


def test_empty_and_single_row_inputs(spark, mini):
    df, ind = mini
    none = regression.fit_ols(df.limit(0), "y", ["x"])
    assert none.n == 0 and none.estimates == (None, None)
    one = regression.fit_ols(df.limit(1), "y", ["x"])
    assert one.n == 1 and one.estimates[1] is None and one.sigma is None


def test_evaluate_on_shifted_predictions(spark, mini):
    df, _ = mini
    out = regression.evaluate(df.withColumn("p", F.col("y") + 10), "y", "p").collect()[0]
    assert out["r2_corr"] == pytest.approx(1.0) and out["r2_sse"] == pytest.approx(-7.0)


def test_group_trend_has_own_slope_per_group(spark, mini):
    df, _ = mini
    rows = {r["group"]: r for r in group_trend(df, "x", "y", "g").collect()}
    assert (rows["F"]["slope"], rows["F"]["intercept"]) == pytest.approx((2.2, 0.5))
    assert rows["F"]["r2"] == pytest.approx(0.930769, rel=1e-6)
    assert (rows["M"]["slope"], rows["M"]["intercept"], rows["M"]["r2"]) == pytest.approx((2.8, 3.0, 0.933333), rel=1e-6)


def test_mileage_model_matches_numpy(spark, sf001):
    from tabulo.plans import cars
    _, train, _ = cars.mileage_split(spark, sf001)
    m = cars.fit_mileage(train)
    pdf = train.select("mpg", "wt", "hp", "am").toPandas().dropna()
    X = np.column_stack([np.ones(len(pdf)), pdf[["wt", "hp", "am"]].to_numpy()])
    beta, *_ = np.linalg.lstsq(X, pdf["mpg"].to_numpy(), rcond=None)
    assert m.n == len(pdf)
    assert list(m.estimates) == pytest.approx(list(beta), rel=1e-9)


def test_score_code_and_reload_score_like_the_model(spark, sf001):
    from tabulo.plans import cars
    _, train, holdout = cars.mileage_split(spark, sf001)
    m = cars.fit_mileage(train)
    scored = m.score(holdout).withColumn("from_code", F.expr(m.to_sql()))
    for r in scored.select("P_mpg", "from_code").collect():
        if r["P_mpg"] is None:
            assert r["from_code"] is None
        else:
            assert math.isclose(r["P_mpg"], r["from_code"], rel_tol=1e-12)
    again = LinearModel.from_frame(m.to_frame(spark))
    assert again.estimates == m.estimates and again.features == m.features
    reloaded = {r["run_id"]: r["P_mpg"] for r in cars.car_mpg_model_reload_score(spark, sf001).collect()}
    direct = {r["run_id"]: r["P_mpg"] for r in cars.car_mpg_score_holdout(spark, sf001).collect()}
    assert reloaded == direct


def test_score_code_export_rejoins_to_the_exported_text(spark, sf001):
    from tabulo.plans import cars
    m = cars.fit_mileage(cars.mileage_split(spark, sf001)[1])
    row = cars.score_code_export_audit(spark, sf001).collect()[0]
    assert row["code"] == m.to_sql() and row["n_lines"] == len(m.to_sql().split("\n"))


def test_per_cylinder_fit_matches_separate_fits(spark, sf001):
    from tabulo.plans import cars
    by = {(r["cyl"], r["term"]): r["estimate"] for r in cars.car_mpg_ols_by_cyl(spark, sf001).collect()}
    runs = cars.distinct_runs(spark, sf001)
    for cyl in {k[0] for k in by}:
        m = cars.fit_mileage(runs.where(F.col("cyl") == cyl))
        for term, est in zip(m.terms, m.estimates):
            assert (by[(cyl, term)] is None) == (est is None)
            if est is not None:
                assert by[(cyl, term)] == pytest.approx(est, rel=1e-9)


def test_holdout_outliers_match_brute_force(spark, sf001):
    from tabulo.plans import cars
    _, train, holdout = cars.mileage_split(spark, sf001)
    m = cars.fit_mileage(train)
    pdf = m.score(holdout, residual=True).select("run_id", "residual").toPandas().dropna()
    want = sorted(pdf.loc[(pdf["residual"] / m.sigma).abs() > 3.0, "run_id"])
    got = sorted(r["run_id"] for r in cars.car_mpg_holdout_outliers(spark, sf001).collect())
    assert got == want and len(got) > 0


def test_missing_cells_are_left_out_and_unseen_levels_score_null(spark, mini):
    df, ind = mini
    extra = spark.createDataFrame([(9, None, "F", 1.0), (10, float("nan"), "M", 2.0), (11, 3.0, "M", None)],
                                  "id int, x double, g string, y double")
    extra, _ = regression.encode_factor(extra, "g", ["F", "M"])
    m = regression.fit_ols(df.unionByName(extra), "y", ["x", *ind])
    assert m.n == 8 and m.estimates == pytest.approx((-0.25, 2.5, 4.0))
    new = spark.createDataFrame([(1.0, "X"), (1.0, "M"), (None, "M")], "x double, g string")
    new, _ = regression.encode_factor(new, "g", ["F", "M"])
    scores = [r["P_y"] for r in m.score(new).collect()]
    assert scores[0] is None and scores[1] == pytest.approx(-0.25 + 2.5 + 4.0) and scores[2] is None


def test_residual_drift_matches_python(spark):
    rows = [("A", 1.0), ("A", -0.5), ("A", 9.0), ("A", None), ("B", 0.25), ("B", -6.5), ("C", None)]
    df = spark.createDataFrame(rows, "g string, residual double")
    got = {r["g"]: r for r in regression.residual_drift(df, ["g"], sigma=2.0, z_limit=3.0).collect()}
    assert set(got) == {"A", "B"}
    a = got["A"]
    assert (a["n"], a["n_outliers"]) == (3, 1)
    assert a["mean_residual"] == pytest.approx(0.25) and a["sd_residual"] == pytest.approx(math.sqrt(1.125))
    assert a["drift_z"] == pytest.approx(0.25 / (2.0 / math.sqrt(2)))
    b = got["B"]
    assert (b["n"], b["n_outliers"], b["sd_residual"]) == (2, 1, None)
    assert b["drift_z"] == pytest.approx(0.25 / 2.0)
    only_out = spark.createDataFrame([("X", 50.0)], "g string, residual double")
    x = regression.residual_drift(only_out, ["g"], sigma=2.0).collect()[0]
    assert (x["n"], x["n_outliers"], x["mean_residual"], x["drift_z"]) == (1, 1, None, None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lab_drift_matches_brute_force(spark, sf001, tables):
    import os

    from tabulo.plans import cars
    base = os.path.join(os.path.dirname(sf001.rstrip("/")), tables)
    _, train, holdout = cars.mileage_split(spark, base)
    m = cars.fit_mileage(train)
    pdf = m.score(holdout, residual=True).select("lab", "tested_at", "residual").toPandas()
    pdf = pdf.dropna(subset=["residual", "tested_at"])
    pdf["lab"] = pdf["lab"].str.strip().str.replace(r" {2,}", " ", regex=True).str.upper()
    pdf = pdf.dropna(subset=["lab"])
    pdf["month"] = pdf["tested_at"].dt.to_period("M").dt.start_time.dt.date
    got = {(r["lab"], r["month"]): r for r in cars.car_lab_drift(spark, base).collect()}
    assert len(got) == pdf.groupby(["lab", "month"]).ngroups > 0
    for (lab, month), grp in pdf.groupby(["lab", "month"]):
        r = got[(lab, month)]
        out = (grp["residual"] / m.sigma).abs() > 3.0
        inl = grp.loc[~out, "residual"]
        assert (r["n"], r["n_outliers"]) == (len(grp), int(out.sum()))
        if len(inl):
            assert r["mean_residual"] == pytest.approx(inl.mean(), rel=1e-9, abs=1e-9)
            assert r["drift_z"] == pytest.approx(inl.mean() / (m.sigma / math.sqrt(len(inl))), rel=1e-9, abs=1e-9)


def test_mileage_jobs_match_numpy(spark, sf001):
    """The registered mileage jobs against a NumPy least-squares fit of the same runs."""
    from tabulo.plans import cars
    _, train, holdout = cars.mileage_split(spark, sf001)
    tr = train.select("mpg", "wt", "hp", "am").toPandas().dropna()
    X = np.column_stack([np.ones(len(tr)), tr[["wt", "hp", "am"]].to_numpy()])
    y = tr["mpg"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, p = X.shape
    sse, sst = float(resid @ resid), float(((y - y.mean()) ** 2).sum())
    sigma2 = sse / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)

    coef = {r["term"]: r for r in cars.car_mpg_coefficients(spark, sf001).collect()}
    for term, b, s in zip([regression.INTERCEPT, "wt", "hp", "am"], beta, se):
        row = coef[term]
        assert row["estimate"] == pytest.approx(b, rel=1e-9)
        assert row["std_error"] == pytest.approx(s, rel=1e-7)
        assert row["t_value"] == pytest.approx(b / s, rel=1e-7)

    fs = cars.car_mpg_fit_summary(spark, sf001).collect()[0]
    assert (fs["n"], fs["df_model"], fs["df_resid"]) == (n, p - 1, n - p)
    assert fs["ss_resid"] == pytest.approx(sse, rel=1e-8)
    assert fs["r2"] == pytest.approx(1 - sse / sst, rel=1e-8)
    assert fs["f_value"] == pytest.approx(((sst - sse) / (p - 1)) / (sse / (n - p)), rel=1e-7)
    qs = np.quantile(resid, [0.0, 0.25, 0.5, 0.75, 1.0])
    got = [fs[c] for c in ("resid_min", "resid_p25", "resid_median", "resid_p75", "resid_max")]
    assert got == pytest.approx(list(qs), rel=1e-9, abs=1e-9)

    est = {r["stat"]: r for r in cars.car_mpg_estimates_table(spark, sf001).collect()}
    assert [est["PARMS"][c] for c in ("intercept", "wt", "hp", "am")] == pytest.approx(list(beta), rel=1e-9)
    assert [est["STDERR"][c] for c in ("intercept", "wt", "hp", "am")] == pytest.approx(list(se), rel=1e-7)
    assert est["PARMS"]["rmse"] == pytest.approx(np.sqrt(sigma2), rel=1e-8)

    ho = holdout.select("mpg", "wt", "hp", "am").toPandas().dropna()
    pred = np.column_stack([np.ones(len(ho)), ho[["wt", "hp", "am"]].to_numpy()]) @ beta
    a = ho["mpg"].to_numpy()
    acc = cars.car_mileage_holdout_model(spark, sf001).collect()[0]
    assert acc["n"] == len(ho)
    assert acc["r2_corr"] == pytest.approx(np.corrcoef(a, pred)[0, 1] ** 2, rel=1e-8)
    assert acc["rmse"] == pytest.approx(np.sqrt(((a - pred) ** 2).mean()), rel=1e-8)
    assert acc["r2_sse"] == pytest.approx(1 - ((a - pred) ** 2).sum() / ((a - a.mean()) ** 2).sum(), rel=1e-8)


def test_model_with_a_factor_scores_raw_rows(spark):
    """weight = 2 height + 5 for the quoted level; saved and SQL forms score the same raw columns."""
    rows = [(float(h), sex, 2.0 * h + 5.0 * (sex == "o'\\M")) for h in range(1, 9) for sex in ("F", "o'\\M")]
    df = spark.createDataFrame(rows + [(1.0, None, 7.0)], "height double, sex string, weight double")
    model = regression.fit_ols(df, "weight", ["height"], factors=("sex",))
    assert model.n == 16 and model.estimates == pytest.approx((0.0, 2.0, 5.0), abs=1e-9)
    model = regression.LinearModel.from_frame(model.to_frame(spark))
    raw = spark.createDataFrame([(1, 10.0, "F"), (2, 10.0, "o'\\M"), (3, 10.0, "X"), (4, 10.0, None), (5, None, "F")],
                                "id long, height double, sex string")
    scored = model.score(raw).selectExpr("P_weight", f"{model.to_sql().split(chr(10), 1)[1]} AS by_sql", "id").orderBy("id").collect()
    assert [r["P_weight"] for r in scored[:2]] == pytest.approx([20.0, 25.0])
    assert [r["by_sql"] for r in scored[:2]] == pytest.approx([20.0, 25.0])
    assert all(r["P_weight"] is None and r["by_sql"] is None for r in scored[2:])


def test_drift_after_an_exact_fit(spark):
    from tabulo.operators.regression import residual_drift
    scored = spark.createDataFrame([("a", 0.0), ("a", 2.0), ("b", 1.0)], "g string, residual double")
    found = {r["g"]: (r["n"], r["n_outliers"], r["drift_z"]) for r in residual_drift(scored, ["g"], 0.0).collect()}
    assert found == {"a": (2, 1, None), "b": (1, 1, None)}
