"""Cases where jobs once depended on size, session or process."""

import pytest
from pyspark.sql import functions as F

from tabulo import session
from tabulo.operators import regression, trends
from tabulo.plans import cars


def test_lines_far_from_zero_keep_their_digits(spark):
    rows = spark.range(1000).selectExpr("1e8 + id % 10 AS x", "2 * (1e8 + id % 10) + id % 3 AS y", "1D AS _w", "0 AS b")
    exact = rows.agg(F.regr_slope("y", "x")).first()[0]
    assert trends.weighted_line(rows, ["b"], "x", "y").first()["slope"] == pytest.approx(exact, rel=1e-9)


def test_band_of_a_constant_group_has_its_points(spark):
    rows = spark.createDataFrame([("a", 60.0, float(w)) for w in range(5)], "g string, x double, y double")
    band = trends.trend_band(rows, "x", "y", "g").collect()
    assert len(band) == 100 and {r["x"] for r in band} == {60.0} and {r["fit"] for r in band} == {None}


def test_nearly_collinear_terms_stay_and_exact_ones_go(spark):
    rows = spark.range(20_000).selectExpr("double(id % 97) AS a", "double(id % 97) + (id % 7) * 1e-4 AS b", "2 * double(id % 97) AS c")
    rows = rows.withColumn("y", F.col("a") + 1000 * F.col("b"))
    fit = regression.fit_ols(rows, "y", ["a", "b", "c"])
    assert fit.estimates[2] == pytest.approx(1000, rel=1e-3) and fit.estimates[3] is None


def test_model_drift_ignores_the_time_zone(spark, sf0001):
    found = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted(map(tuple, cars.car_model_drift(spark, sf0001).select("model", "month", "n").collect())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0]


def test_a_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://made-up:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_root(Session())
