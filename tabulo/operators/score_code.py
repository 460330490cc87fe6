"""Read linear formulas out of captured score code and judge them all on the same rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.functions.numeric import all_present
from tabulo.operators.regression import moment_columns

_NUMBER = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def linear_formulas(files: DataFrame, variable: str, features: list[str], text: str = "text") -> DataFrame:
    """Add ``coefficients``, intercept first, of the first formula in ``text``; rows without one are left out.

    A formula reads ``variable = A + (B) * feature + ... ;`` with the features in the given order, and with any
    or no white space between its parts.
    """
    parts = [re.escape(variable), "=", _NUMBER]
    for feature in features:
        parts += [r"\+", r"\(", _NUMBER, r"\)", r"\*", re.escape(feature)]
    pattern = r"\s*".join([*parts, ";"])
    numbers = F.array(*[F.regexp_extract(text, pattern, i + 1).cast("double") for i in range(len(features) + 1)])
    return files.where(F.col(text).rlike(pattern)).withColumn("coefficients", numbers)


def evaluate_formulas(formulas: DataFrame, rows: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Add each formula's accuracy over the complete ``rows``: ``n``, ``r2_corr`` (squared correlation of label and
    prediction), ``r2_sse`` (1 - SSE/SST) and ``rmse``, each NULL where a denominator is 0.

    ``rows`` are read once, whatever the number of formulas: the means and covariances of label and features give
    the mean, the variance and the error of any linear prediction.
    """
    row = rows.where(all_present(label, *features)).agg(*moment_columns(label, features)).first()
    n = row["n"]
    count = F.lit(n).cast("bigint").alias("n")
    if not n:
        none = F.lit(None).cast("double")
        return formulas.select("*", count, none.alias("r2_corr"), none.alias("r2_sse"), none.alias("rmse"))

    def weight(i: int) -> Column:
        return F.get("coefficients", F.lit(i))
    size = len(features) + 1
    covariance = {(i, j): F.lit(row[f"c{min(i, j)}_{max(i, j)}"]) for i in range(size) for j in range(size)}
    mean = weight(0) + sum(weight(i) * row[f"m{i}"] for i in range(1, size))
    spread = sum(weight(i) * weight(j) * covariance[i, j] for i in range(1, size) for j in range(1, size))
    both = sum(weight(i) * covariance[0, i] for i in range(1, size))
    total = covariance[0, 0]
    error = F.greatest((mean - row["m0"]) ** 2 + total - 2 * both + spread, F.lit(0.0))
    return formulas.select("*", count, F.try_divide(both * both, F.when(spread > 0, spread) * total).alias("r2_corr"),
                           (1 - F.try_divide(error, total)).alias("r2_sse"), F.sqrt(error).alias("rmse"))
