"""Exact seeded split: size, membership and independence from partitioning."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tabulo.operators import sampling


def _ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_mini_split(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 9)], "id long")
    train, test = sampling.train_test_split(df, "id", 0.7, 42)
    assert _ids(train) == [3, 5, 6, 7, 8] and _ids(test) == [1, 2, 4]


def test_split_size_is_computed_in_doubles(spark):
    df = spark.range(1, 91).withColumnRenamed("id", "k")
    train = sampling.sample_exact(df, "k", 0.7, 42)
    assert train.count() == math.floor(0.7 * 90) == 62


def test_same_rows_under_any_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_SMALL_BUCKET", 10)
    df = spark.range(0, 5000).withColumnRenamed("id", "id")
    a = _ids(sampling.sample_exact(df.repartition(1), "id"))
    b = _ids(sampling.sample_exact(df.repartition(7), "id"))
    assert a == b and len(a) == 3500


@settings(max_examples=15, deadline=None)
@given(st.sets(st.integers(-10**12, 10**12), min_size=0, max_size=60), st.floats(0, 1))
def test_matches_a_global_sort(spark, keys, fraction):
    import hashlib
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    order = sorted(keys, key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    want = sorted(order[: math.floor(fraction * len(keys))])
    assert _ids(sampling.sample_exact(df, "id", fraction, 42)) == want
