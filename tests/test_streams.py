"""Streams resume from their checkpoint without repeating or losing rows."""

import tempfile

from pyspark.sql import functions as F

from tabulo.plans import cars
from tabulo.streaming import runs


def _split_input(spark, sf001, folder, parts):
    raw = cars.car_runs(spark, sf001)
    pieces = raw.withColumn("_p", F.abs(F.xxhash64("run_id", "loaded_at")) % parts)
    for i in range(parts):
        pieces.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/car_runs_{i}.parquet")


def test_dedupe_stream_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="tabulo-stream-")
    src = f"{work}/in"
    _split_input(spark, sf001, f"{work}/all", 4)
    import shutil
    shutil.copytree(f"{work}/all/car_runs_0.parquet", f"{src}/car_runs_0.parquet")
    q = runs.stream_dedupe(runs.read_runs_stream(spark, src, max_files_per_trigger=1), f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    for i in range(1, 4):
        shutil.copytree(f"{work}/all/car_runs_{i}.parquet", f"{src}/car_runs_{i}.parquet")
    q = runs.stream_dedupe(runs.read_runs_stream(spark, src, max_files_per_trigger=1), f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    out = runs.read_sink(spark, f"{work}/out")
    assert out.count() == out.select("run_id").distinct().count() == cars.car_runs_row_count(spark, sf001).collect()[0]["n_runs"]


import pytest


@pytest.mark.parametrize("snapshot_every", [20, 2])
def test_model_stream_restart_matches_batch(spark, sf001, snapshot_every):
    work = tempfile.mkdtemp(prefix="tabulo-stream-")
    import shutil
    _split_input(spark, sf001, f"{work}/all", 3)
    src = f"{work}/in"
    shutil.copytree(f"{work}/all/car_runs_0.parquet", f"{src}/car_runs_0.parquet")
    runs.model_mileage_state(runs.read_runs_stream(spark, src), f"{work}/log", f"{work}/ck",
                             snapshot_every=snapshot_every).awaitTermination()
    for i in (1, 2):
        shutil.copytree(f"{work}/all/car_runs_{i}.parquet", f"{src}/car_runs_{i}.parquet")
    runs.model_mileage_state(runs.read_runs_stream(spark, src, max_files_per_trigger=1),
                             f"{work}/log", f"{work}/ck", snapshot_every=snapshot_every).awaitTermination()
    if snapshot_every == 2:
        assert runs._complete_folders(spark, f"{work}/log/snapshot", "upto=") == [1]
    got = {r["model"]: (r["runs"], r["mpg_n"]) for r in runs.current_model_mileage(spark, f"{work}/log").collect()}
    keyed = cars._keyed_runs(spark, sf001)
    want = {r["model"]: (r["runs"], r["mpg_n"]) for r in keyed.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(~F.isnan("mpg"), F.col("mpg"))).alias("mpg_n")).collect()}
    assert got == want


def test_merge_is_idempotent(spark, sf001):
    from tabulo.operators.quality import merge_new
    first = cars.car_runs_merge_new(spark, sf001, namespace="t_merge_idem")
    n = first.count()
    assert merge_new(spark, cars.car_runs(spark, sf001), "t_merge_idem.car_runs_merged") == 0
    assert spark.table("t_merge_idem.car_runs_merged").count() == n
