"""Stored summaries, merged records, factor scores and overviews against pandas and DuckDB."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabulo.operators.dedupe import merge_reentries
from tabulo.plans import cars, overview, pupils
from tabulo.sources import catalog
from tabulo.sources.tables import CAR_MEASURES
from tests.compare import assert_same


def test_profile_to_date(spark, sf001):
    runs = cars.distinct_runs(spark, sf001).select("loaded_at", *CAR_MEASURES).toPandas()
    month = runs["loaded_at"].dt.to_period("M").dt.to_timestamp()
    found = {(str(r["month"]), r["variable"]): r for r in cars.car_runs_profile_to_date(spark, sf001, "test_profile_to_date").collect()}
    assert len(found) == month.nunique() * len(CAR_MEASURES)
    for start in sorted(month.unique()):
        for name in CAR_MEASURES:
            known, row = runs.loc[month <= start, name], found[str(start.date()), name]
            v = np.sort(known.dropna().to_numpy())
            assert (row["n"], row["n_miss"], row["min"], row["max"]) == (len(v), len(known) - len(v), v[0], v[-1])
            assert row["mean"] == pytest.approx(v.mean(), rel=1e-9) and row["stddev"] == pytest.approx(v.std(ddof=1), rel=1e-9)
            for p, column in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
                low, high = np.searchsorted(v, row[column], "left") + 1, np.searchsorted(v, row[column], "right")
                assert low <= high and low - 0.01 * len(v) <= math.ceil(p * len(v)) <= high + 0.01 * len(v)


def test_a_new_month_reads_only_itself(spark):
    catalog.ensure_namespace(spark, "test_new_month")
    runs = spark.range(3000).select(F.col("id").alias("run_id"), *[F.rand(i).alias(m) for i, m in enumerate(CAR_MEASURES)],
                                    F.expr("timestamp_seconds(1704067200 + id * 86400 DIV 40)").alias("loaded_at"))
    whole, table = "test_new_month.whole", "test_new_month.by_month"
    cars.store_load_months(runs, whole)
    cars.store_load_months(runs.where("loaded_at < '2024-02-01'"), table)
    before = sorted(map(str, spark.table(table).drop("sketch").collect()))
    for month in ("2024-02-01", "2024-03-01"):
        # Earlier runs are gone by now, so they can't be read.
        cars.store_load_months(runs.where(F.col("loaded_at") >= month), table, month)
    assert sorted(map(str, spark.table(table).drop("sketch").collect())) == sorted(map(str, spark.table(whole).drop("sketch").collect()))
    assert set(before) < set(map(str, spark.table(table).drop("sketch").collect()))


def test_reentries_merge(spark, duck, sf001):
    merged = pupils.pupil_reentries_merge(spark, sf001, "test_reentries")
    assert_same(merged, duck, pupils.REENTRIES_MERGED_SQL)
    replaced = spark.table("test_reentries.pupils_replaced")
    kept = {r["pupil_id"] for r in merged.collect()}
    gone = {r["pupil_id"]: r["kept_pupil_id"] for r in replaced.collect()}
    assert not kept & gone.keys() and set(gone.values()) <= kept and len(kept) + len(gone) == pupils.pupils(spark, sf001).count() and gone
    again, none = merge_reentries(merged.drop("n_entries"), "pupil_id")
    assert again.where("n_entries > 1").count() == none.count() == 0


def test_reentries_with_missing_values(spark):
    nan = float("nan")
    df = spark.createDataFrame([(3, None, nan), (1, None, nan), (2, "a", None), (5, "a", None), (4, "a ", None)], "id int, s string, x double")
    merged, replaced = merge_reentries(df, "id")
    assert {(r["id"], r["n_entries"]) for r in merged.collect()} == {(1, 2), (2, 2), (4, 1)}
    assert {tuple(r) for r in replaced.collect()} == {(3, 1), (5, 2)}


def test_factor_scores(spark, sf001):
    rows = pupils.pupils(spark, sf001).toPandas().set_index("pupil_id")
    sex = rows["sex"].fillna("").str.strip(" ").str.upper()
    fit = rows[sex.isin(["F", "M"])].dropna(subset=["height", "weight"])
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(fit)), fit["height"], sex[fit.index] == "M"]).astype(float), fit["weight"], rcond=None)[0]
    found = pupils.pupil_weight_factor_score(spark, sf001, "test_factor_score").toPandas().set_index("pupil_id").loc[rows.index]
    expected = (beta[0] + beta[1] * rows["height"] + beta[2] * (sex == "M")).where(sex.isin(["F", "M"]))
    assert np.allclose(found["P_weight"], expected, equal_nan=True) and np.allclose(found["residual"], rows["weight"] - expected, equal_nan=True)


def test_all_numeric_columns(spark, duck, sf001):
    found = overview.tables_numeric_describe(spark, sf001)
    assert found.count() == 19
    parts = [f"SELECT 'pupils' AS table_name, * FROM ({cars.describe_sql('SELECT pupil_id::DOUBLE AS pupil_id, age, height, weight FROM pupils', ['pupil_id', 'age', 'height', 'weight'])})",
             f"SELECT 'quantities' AS table_name, * FROM ({cars.describe_sql('SELECT qty_id::DOUBLE AS qty_id, numer::DOUBLE AS numer, denom::DOUBLE AS denom FROM quantities', ['qty_id', 'numer', 'denom'])})"]
    assert_same(found.where("table_name <> 'car_runs'"), duck, " UNION ALL ".join(parts))


def test_save_modes(spark):
    catalog.ensure_namespace(spark, "test_save_modes")
    one, two = spark.range(1), spark.range(2)
    catalog.save_managed(one, "test_save_modes.t", mode="overwrite")
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        catalog.save_managed(two, "test_save_modes.t")
    assert spark.table("test_save_modes.t").count() == 1 and catalog.save_managed(two, "test_save_modes.t", mode="overwrite").count() == 2
    with pytest.raises(ValueError):
        catalog.save_managed(two, "test_save_modes.t", mode="append")
