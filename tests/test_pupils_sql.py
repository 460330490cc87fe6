"""Pupil jobs against independent DuckDB statements of their results."""

import pytest

from tabulo.plans import pupils
from tests.compare import assert_same

CASES = [
    (pupils.pupil_profile_publish, pupils.PROFILE_SQL),
    (pupils.pupil_height_weight_heatmap, pupils.HEIGHT_WEIGHT_HEATMAP_SQL),
    (pupils.pupil_weight_trend_by_sex, pupils.TREND_BY_SEX_SQL),
    (pupils.pupil_height_histogram, pupils.HEIGHT_HISTOGRAM_SQL),
    (pupils.pupil_height_histogram_by_sex, pupils.HEIGHT_HISTOGRAM_BY_SEX_SQL),
    (pupils.pupil_name_measures, pupils.NAME_MEASURES_SQL),
    (pupils.pupil_height_unit_suspects, pupils.HEIGHT_UNIT_SUSPECTS_SQL),
    (pupils.pupils_publish_external, pupils.ALL_PUPILS_SQL),
    (pupils.pupil_jdbc_copy, pupils.ALL_PUPILS_NAN_AS_NULL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, job, sql):
    assert_same(job(spark, sf001), duck, sql)


def test_trend_band_and_factor_fit_match_numpy(spark, sf001):
    """Bands and the factor model against NumPy fits of the same pupils; the t quantile
    is the library's, which is checked against closed forms on its own."""
    import math

    import numpy as np

    from tabulo.functions.numeric import all_present
    from tabulo.operators import distributions as dist
    from tabulo.operators import regression

    pdf = pupils.pupils_by_sex(spark, sf001).where(all_present("height", "weight")).select(
        "sex", "height", "weight").toPandas()
    band = {(r["sex"], r["point"]): r for r in pupils.pupil_weight_trend_band(spark, sf001).collect()}
    assert len(band) == 100 * pdf["sex"].nunique()
    for sex, g in pdf.groupby("sex"):
        x, y = g["height"].to_numpy(), g["weight"].to_numpy()
        n = len(x)
        slope, intercept = np.polyfit(x, y, 1)
        sigma = math.sqrt(((y - (intercept + slope * x)) ** 2).sum() / (n - 2))
        sxx = ((x - x.mean()) ** 2).sum()
        t = dist.t_quantile(0.975, n - 2)
        for point in (0, 50, 99):
            gx = x.min() + point * (x.max() - x.min()) / 99
            r = band[(sex, point)]
            fit = intercept + slope * gx
            se = sigma * math.sqrt(1 / n + (gx - x.mean()) ** 2 / sxx)
            assert r["x"] == pytest.approx(gx, rel=1e-12)
            assert r["fit"] == pytest.approx(fit, rel=1e-9)
            assert r["std_error"] == pytest.approx(se, rel=1e-7)
            assert (r["lower"], r["upper"]) == pytest.approx((fit - t * se, fit + t * se), rel=1e-8)

    X = np.column_stack([np.ones(len(pdf)), pdf["height"], (pdf["sex"] == "M").astype(float)])
    y = pdf["weight"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dfr = len(y) - 3
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (resid @ resid) / dfr)
    got = {r["term"]: r for r in pupils.pupil_weight_factor_fit(spark, sf001).collect()}
    for term, b, s in zip([regression.INTERCEPT, "height", "sex_M"], beta, se):
        assert got[term]["estimate"] == pytest.approx(b, rel=1e-9)
        assert got[term]["std_error"] == pytest.approx(s, rel=1e-7)
        assert got[term]["p_value"] == pytest.approx(dist.t_two_sided_p(b / s, dfr), rel=1e-6, abs=1e-300)
