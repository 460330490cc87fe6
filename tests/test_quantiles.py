"""Order statistics and quartile rules against sorting in Python."""

import math
import random

import pytest

from tabulo.operators import quantiles


def test_order_statistics_match_sorting(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_SMALL", 500)
    rnd = random.Random(7)
    values = [rnd.gauss(0, 1) for _ in range(20_000)] + [5.0] * 300 + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    ranks = [1, 2, 5000, 10_000, 15_000, 20_150, 20_300]
    got = quantiles.order_statistics(df, "v", ranks)
    ordered = sorted(v for v in values if v is not None)
    assert got == {r: ordered[r - 1] for r in ranks}


def test_long_columns_are_ranked_together(spark, monkeypatch):
    """However long the columns are, they share the passes, and none is searched rank by rank."""
    monkeypatch.setattr(quantiles, "_SMALL", 0)
    monkeypatch.setattr(quantiles, "_ACCURACY", 100)
    monkeypatch.setattr(quantiles, "order_statistics", lambda *_: pytest.fail("a column was searched on its own"))
    rnd = random.Random(9)
    rows = [(rnd.gauss(0, 1), float(rnd.randint(0, 3)), None if k % 3 else float(k), None) for k in range(4_000)]
    found = quantiles.describe_columns(spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5), ["a", "b", "c", "d"])
    for column, (_, n, _, _, _, _, *quartiles, _) in zip(zip(*rows), found, strict=True):
        ordered = sorted(x for x in column if x is not None)
        assert n == len(ordered)
        ranks = [quantiles._quartile_ranks(n, q) for q in (1, 2, 3)] if n else []
        assert quartiles == ([(ordered[i - 1] + ordered[j - 1]) / 2 for i, j in ranks] or [None] * 3)


def test_linear_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "v double")
    assert quantiles.linear_quantiles(df, "v", [0.0, 0.25, 0.5, 1.0]) == [1.0, 1.75, 2.5, 4.0]


def test_grouped_quartiles_average_rule(spark):
    rows = [("a", float(y)) for y in (3, 4, 8, 9, 6, 9, 10, 15)] + [("b", 1.0), ("b", 2.0), ("b", 3.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    out = {r["g"]: (r["p25"], r["median"], r["p75"]) for r in quantiles.grouped_describe(df, ["g"]).collect()}
    assert out["a"] == (5.0, 8.5, 9.5)
    assert out["b"] == (1.0, 2.0, 3.0)
    assert not any(math.isnan(x) for x in out["a"])


def test_grouped_describe_splits_a_hot_group_across_tasks(spark):
    import statistics

    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 5000))) for _ in range(30_000)]
    rows += [("cold", float(x)) for x in (1, 2, 3, 4)] + [("cold", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    out = {r["g"]: r for r in quantiles.grouped_describe(df, ["g"]).collect()}
    hot = sorted(v for g, v in rows if g == "hot")
    m = len(hot)

    def q(p):
        k = p * m / 4
        return (hot[int(k) - 1] + hot[int(k)]) / 2 if (p * m) % 4 == 0 else hot[math.ceil(k) - 1]

    assert (out["hot"]["p25"], out["hot"]["median"], out["hot"]["p75"]) == (q(1), q(2), q(3))
    assert out["hot"]["stddev"] == pytest.approx(statistics.stdev(hot), rel=1e-12)
    assert (out["cold"]["n"], out["cold"]["n_miss"], out["cold"]["p25"], out["cold"]["median"]) == (4, 1, 1.5, 2.5)
    assert out["empty"]["n"] == 0 and out["empty"]["p25"] is None and out["empty"]["mean"] is None


def test_ties_never_reach_the_driver(spark, monkeypatch):
    """200,000 equal values: the bracket closes on the value, whatever the limit."""
    monkeypatch.setattr(quantiles, "_SMALL", 100)
    df = spark.range(200_000).selectExpr("CASE WHEN id < 100 THEN double(id) ELSE 500D END AS v")
    assert quantiles.order_statistics(df, "v", [1, 50, 101, 200_000]) == {1: 0.0, 50: 49.0, 101: 500.0, 200_000: 500.0}


def test_null_group_is_described_at_any_size(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 3.0), ("a", 4.0)], "g string, value double")
    row = next(r for r in quantiles.grouped_describe(df, ["g"]).collect() if r["g"] is None)
    assert (row["stddev"], row["p25"], row["median"], row["p75"]) == (1.0, 1.0, 2.0, 3.0)
