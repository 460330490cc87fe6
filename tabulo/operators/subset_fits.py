"""Compare every set of features as predictors of one label."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tabulo.operators.backtest import Moments
from tabulo.operators.regression import moment_columns


def fit_every_subset(train: DataFrame, test: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Least squares on each non-empty set of ``features``, fitted on ``train`` and judged on ``test``.

    ``(predictors, n_terms, r2_train, r2_corr, rmse)``: names joined by ``+``, their number, R² of the fit, squared
    correlation of label and prediction, root of the mean squared residual. NULL where a denominator is 0. A feature
    that is a linear combination of earlier ones is left out of the fit. Label and features must be filled.

    Both tables are read once, however many sets there are: means and products of all columns decide every fit and
    its accuracy, and only these reach the Spark driver. The number of sets doubles with each feature.
    """
    width = len(features) + 1
    seen, held = (_moments(df, label, features, width) for df in (train, test))
    rows = []
    for size in range(1, width):
        for chosen in combinations(range(1, width), size):
            names, at = [features[i - 1] for i in chosen], [0, *chosen]
            part = Moments(seen.n, seen.means[at], seen.products[np.ix_(at, at)])
            model = part.fit(label, names)
            r2 = 1 - model.ss_resid / model.ss_total if model.ss_total else None
            rows.append(("+".join(names), size, r2, *_accuracy(held, at, model.estimates)))
    return train.sparkSession.createDataFrame(rows, "predictors string, n_terms int, r2_train double, r2_corr double, rmse double")


def _moments(df: DataFrame, label: str, features: list[str], width: int) -> Moments:
    row = df.agg(*moment_columns(label, features)).first().asDict()
    return Moments.of_row(row, width) if row["n"] else Moments.none(width)


def _accuracy(held: Moments, at: list[int], estimates: tuple[float | None, ...]) -> tuple[float | None, float | None]:
    """Squared correlation and root mean squared residual of a linear prediction, from the moments of the rows it is made for."""
    if not held.n or estimates[0] is None:
        return None, None
    slopes = np.array([e or 0.0 for e in estimates[1:]])
    products, means = held.products[np.ix_(at, at)], held.means[at]
    label, predicted, shared = products[0, 0], slopes @ products[1:, 1:] @ slopes, slopes @ products[1:, 0]
    off = means[0] - estimates[0] - slopes @ means[1:]
    rmse = math.sqrt(max(label - 2 * shared + predicted, 0.0) / held.n + off * off)
    return float(shared**2 / (label * predicted)) if label > 0 and predicted > 0 else None, rmse
