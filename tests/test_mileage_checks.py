"""The checks of the mileage model against NumPy versions over the same runs."""

import re

import numpy as np
import pytest

from tabulo.operators.effects import two_way_effects
from tabulo.operators.robust import fit_clean
from tabulo.operators.score_code import linear_formulas
from tabulo.plans import cars

MEASURES = ["mpg", "wt", "hp", "am"]


def complete(df, *others):
    pdf = df.select("run_id", *others, *MEASURES).toPandas()
    return pdf.dropna(subset=MEASURES)


def lstsq(pdf):
    x = np.column_stack([np.ones(len(pdf)), pdf[["wt", "hp", "am"]]])
    beta = np.linalg.lstsq(x, pdf["mpg"], rcond=None)[0]
    return beta, pdf["mpg"].to_numpy() - x @ beta


@pytest.fixture(scope="module")
def clean(spark, sf001):
    rows = complete(cars.car_runs_sample_exact(spark, sf001))
    first, kept = lstsq(rows)[0], rows
    while True:
        beta, residual = lstsq(kept)
        sigma = np.sqrt(residual @ residual / (len(kept) - 4))
        if (np.abs(residual) <= 3 * sigma).all():
            return first, beta, sigma, rows, kept
        kept = kept[np.abs(residual) <= 3 * sigma]


def test_clean_fit_takes_many_rounds(spark):
    # Ever larger errors: each round uncovers the next.
    y = [float(i % 5) for i in range(200)] + [10.0 * 4**k for k in range(14)]
    df = spark.createDataFrame([(v, float(i % 7)) for i, v in enumerate(y)], "y double, x double")
    fit = fit_clean(df, "y", ["x"])
    assert fit.n_dropped == 14 and fit.final.n == 200 and fit.sigma < 2
    tiny = fit_clean(df.limit(2), "y", ["x"])
    assert tiny.sigma is None and tiny.n_dropped == 0 and fit_clean(df.limit(0), "y", ["x"]).final.n == 0


def test_effects_need_links(spark):
    rows = [("a", "m", 1.0), ("b", "m", 3.0), ("b", "n", 5.0), ("c", "n", 5.0), ("c", "n", 7.0)]
    linked = spark.createDataFrame(rows, "lab string, model string, y double")
    found = {r["lab"]: r for r in two_way_effects(linked, "y", "lab", "model").collect()}
    assert found["c"]["effect"] - found["b"]["effect"] == pytest.approx(1) and found["b"]["effect"] - found["a"]["effect"] == pytest.approx(2)
    apart = two_way_effects(linked.union(spark.createDataFrame([("d", "o", 9.0)], linked.schema)), "y", "lab", "model").collect()
    assert all(r["effect"] is None and r["std_error"] is None and r["raw_diff"] is not None for r in apart) and len(apart) == 4
    assert two_way_effects(linked.limit(0), "y", "lab", "model").count() == 0


def test_formulas_in_text(spark):
    texts = ["x _linp=1+(2)*a+(-3.5e-1)*b;", "_linp = 1 + (2) * a;\n_linp\n=\n.5 + ( +1. ) * a + (0)*b ; _linp = 9 + (9)*a + (9)*b;", "_linp = 1 + 2 * a + (3) * b;", None]
    found = linear_formulas(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "_linp", ["a", "b"]).collect()
    assert {r["id"]: r["coefficients"] for r in found} == {0: [1.0, 2.0, -0.35], 1: [0.5, 1.0, 0.0]}
