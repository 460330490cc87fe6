"""Exact quantiles that scale.

Two strategies, both without a global sort and without moving a column to one task:

* ``grouped_describe``: per group, count each distinct value (partial aggregation
  collapses repeats before the shuffle), then a running count over the group's
  sorted distinct values gives every rank. The counts are range partitioned, so a
  large group is cut into slices; their offsets come from a small table of totals.
* ``order_statistics``: the k-th smallest values of one column. An approximate
  quantile sketch (mergeable, partial aggregation) brackets each target rank; the
  rows inside the bracket are counted and the bracket is narrowed until it is small
  enough to order directly. Nothing but bracket bounds and counts reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ACCURACY = 10_000
_SMALL = 20_000


def quartile_rank_exprs(m: Column, q: int) -> tuple[Column, Column]:
    """Ranks whose values average to quartile ``q/4`` of ``m`` sorted values.

    If ``q*m/4`` is a whole number k: ranks k and k+1; otherwise ``ceil(q*m/4)`` twice.
    """
    mq = m * F.lit(q)
    whole = (mq % 4) == 0
    k = F.floor(mq / 4).cast("bigint")
    kc = F.floor((mq + 3) / 4).cast("bigint")
    return F.when(whole, k).otherwise(kc), F.when(whole, k + 1).otherwise(kc)


def _local_running_counts(keys: list[str], count_col: str):
    """Per partition (sorted by keys and value): the running count within each group, and the
    partition's id. Groups run on across Arrow batches, so the running count is carried."""
    def run(batches):
        import pandas as pd
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_key, carry = None, 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            keyed = pdf[keys].astype(object).where(pdf[keys].notna(), "\x00")
            cum = pdf.groupby(keys, sort=False, dropna=False)[count_col].cumsum().astype("int64")
            first_key = tuple(keyed.iloc[0])
            if last_key is not None and first_key == last_key:
                lead = (keyed == pd.Series(first_key, index=keys)).all(axis=1)
                cum = cum + lead.astype("int64") * carry
            last_key, carry = tuple(keyed.iloc[-1]), int(cum.iloc[-1])
            pdf["_lcum"] = cum
            pdf["_pid"] = pid
            yield pdf
    return run


def grouped_describe(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """All summary statistics of ``value`` per group: ``(*keys, n, n_miss, mean, stddev, min,
    p25, median, p75, max)``; NULL values count as missing.

    The input is read once: its rows collapse into (group, value) counts by partial
    aggregation, and those counts are written to the work folder, so every later pass
    is small. The counts are range partitioned, which splits a large group across many
    tasks, and a small table of per-task group totals gives each slice its offset;
    moments are partial aggregates with each group's mean joined back.
    """
    from tabulo.session import ensure_checkpoint_dir, fresh_dir
    from tabulo.sources.catalog import delete_path

    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    folders = [fresh_dir(spark, "scratch", name) for name in ("value_counts", "ranks")]
    try:
        return _grouped_describe(values, keys, value, *folders).checkpoint()
    finally:
        for folder in folders:
            delete_path(spark, folder)


def _grouped_describe(values: DataFrame, keys: list[str], value: str, counts_path: str, ranks_path: str) -> DataFrame:
    spark = values.sparkSession
    v = F.col(value)
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    counts.write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)

    valid = F.when(v.isNotNull(), F.col("_c"))
    first = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(valid), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("_c"))), F.lit(0)).alias("n_miss"),
        F.try_divide(F.sum(valid * v), F.sum(valid).cast("double")).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    spread = (_joined(counts.where(v.isNotNull()), first.select(*keys, F.col("mean").alias("_mean")), keys)
                    .groupBy(*keys).agg(F.sum(F.col("_c") * (v - F.col("_mean")) ** 2).alias("_ss")))
    moments = _joined(first, spread, keys, "left").withColumn(
        "stddev", F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))).drop("_ss")
    quart = _ranked_by_slices(counts.where(v.isNotNull()), keys, value, ranks_path).groupBy(*keys).agg(*_quartile_aggs(v))
    return _joined(moments, quart, keys, "left").select(
        *keys, F.col("n").cast("bigint").alias("n"), F.col("n_miss").cast("bigint").alias("n_miss"),
        "mean", "stddev", "min", "p25", "median", "p75", "max")


def _quartile_aggs(v: Column) -> list[Column]:
    """p25, median and p75 from rows carrying ``_cum`` (running count) and ``_m`` (group size)."""
    aggs = []
    for q, name in ((1, "p25"), (2, "median"), (3, "p75")):
        t1, t2 = quartile_rank_exprs(F.col("_m"), q)
        v1 = F.min(F.when(F.col("_cum") >= t1, v))
        v2 = F.min(F.when(F.col("_cum") >= t2, v))
        aggs.append(F.when(F.first(t1) == F.first(t2), v1).otherwise((v1 + v2) / 2).alias(name))
    return aggs


def _ranked_by_slices(counts: DataFrame, keys: list[str], value: str, path: str) -> DataFrame:
    """``(*keys, value, _c, _cum, _m)`` from range-partitioned
    slices that keep running counts; per-slice offsets come from a small totals table."""
    from tabulo.session import ship_package

    spark = counts.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = counts.repartitionByRange(width, *keys, value).sortWithinPartitions(*keys, value)
    schema = T.StructType(ordered.schema.fields + [T.StructField("_lcum", T.LongType()),
                                                   T.StructField("_pid", T.IntegerType())])
    ship_package(spark)
    local = ordered.mapInPandas(_local_running_counts(keys, "_c"), schema)
    # Writing the slices fixes their task ids, so later passes see one consistent order.
    local.write.parquet(path)
    sliced = spark.read.parquet(path)
    totals = sliced.groupBy("_pid", *keys).agg(F.max("_lcum").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
                            F.sum("_t").over(Window.partitionBy(*keys)).alias("_m"))
    return (_joined(sliced, offsets, ["_pid", *keys])
                  .select(*keys, value, "_c", (F.col("_off") + F.col("_lcum")).alias("_cum"), "_m"))


def standings(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Where each distinct ``value`` stands in its group: ``(*keys, value, n, percentile, z)``, to join on.

    ``percentile`` is 100 times the share of rows with a smaller value plus half of those with an equal one; the
    percentiles of a group's rows average 50. ``z`` is the distance from the mean in sample deviations, NULL where
    these are 0 or missing. A group of any size is ranked in slices. ``value`` must be filled.
    """
    from tabulo.session import ensure_checkpoint_dir, fresh_dir
    from tabulo.sources.catalog import delete_path

    ensure_checkpoint_dir(df.sparkSession)
    path = fresh_dir(df.sparkSession, "scratch", "standings")
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    spread = df.groupBy(*keys).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))
    try:
        ranked = _joined(_ranked_by_slices(counts, keys, value, path), spread, keys)
        return ranked.select(
            *keys, value, F.col("_m").cast("bigint").alias("n"), (100 * (F.col("_cum") - F.col("_c") / 2) / F.col("_m")).alias("percentile"),
            F.try_divide(F.col(value) - F.col("_mean"), F.col("_sd")).alias("z")).checkpoint()
    finally:
        delete_path(df.sparkSession, path)


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where NULL is a group like any other."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & left[k].eqNullSafe(right[f"_right_{k}"])
    return left.join(right, same, how).drop(*[f"_right_{k}" for k in keys])


def order_statistics(df: DataFrame, value: str, ranks: list[int]) -> dict[int, float]:
    """The ``ranks``-th smallest non-NULL values (1-based) of column ``value``.

    All targets share each pass: one sketch pass brackets every rank, one pass counts
    the rows below and inside each bracket, narrowing again while a bracket is large and
    holds more than one value (a sketch that misses its rank is followed by halving), and one
    pass collects the rows of the small brackets, which are ordered on the Spark driver. A bracket holds about ``8 / 10,000`` of the rows per level.
    """
    v = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    targets = sorted(set(ranks))
    n = v.count()
    for t in targets:
        if not 1 <= t <= n:
            raise ValueError(f"rank {t} outside 1..{n}")
    # per target: [lo, hi, below, size]; lo/hi None means the whole column
    state = {t: [None, None, 0, n] for t in targets}
    margin = 4.0 / _ACCURACY
    while big := [t for t in targets if state[t][3] > _SMALL and (state[t][0] is None or state[t][0] != state[t][1])]:
        sketches = []
        for t in big:
            lo, hi, below, size = state[t]
            pos = (t - below) / size
            probs = [max(0.0, pos - margin), min(1.0, pos + margin)]
            sketches.append(F.percentile_approx(F.when(_in(lo, hi), F.col("v")), probs, _ACCURACY))
        bounds = v.agg(*sketches).collect()[0]
        counts = []
        for t, (a, b) in zip(big, bounds):
            lo, hi, _, _ = state[t]
            inside = _in(lo, hi)
            counts += [F.count(F.when(inside & (F.col("v") < a), 1)),
                       F.count(F.when(inside & (F.col("v") >= a) & (F.col("v") <= b), 1))]
        got = v.agg(*counts).collect()[0]
        for i, (t, (a, b)) in enumerate(zip(big, bounds)):
            lo, hi, below, size = state[t]
            nb, ns = below + got[2 * i], got[2 * i + 1]
            if nb < t <= nb + ns and (ns < size or a == b):
                state[t] = [a, b, nb, ns]
            else:
                state[t] = _halved(v, t, *state[t])
    open_ranks = [t for t in targets if state[t][0] is None or state[t][0] != state[t][1]]
    cond = F.lit(False)
    for t in open_ranks:
        cond = cond | _in(state[t][0], state[t][1])
    pool = sorted(r[0] for r in v.where(cond).collect()) if open_ranks else []
    out: dict[int, float] = {}
    for t in targets:
        lo, hi, below, _ = state[t]
        if t in open_ranks:
            out[t] = [x for x in pool if lo is None or lo <= x <= hi][t - below - 1]
        else:
            out[t] = lo
    return out


def _halved(v: DataFrame, rank: int, lo: float | None, hi: float | None, below: int, size: int) -> list:
    """The half of a bracket, by value, that holds the rank: always fewer distinct values than before."""
    inside = v.where(_in(lo, hi))
    lo, hi = inside.agg(F.min("v"), F.max("v")).first()
    if lo == hi:
        return [lo, hi, below, size]
    middle = max(lo, min(lo / 2 + hi / 2, math.nextafter(hi, lo)))
    low = F.col("v") <= F.lit(middle)
    count, last, first = inside.agg(F.count(F.when(low, 1)), F.max(F.when(low, F.col("v"))), F.min(F.when(~low, F.col("v")))).first()
    return [lo, last, below, count] if rank <= below + count else [first, hi, below + count, size - count]


def _in(lo, hi) -> Column:
    if lo is None:
        return F.lit(True)
    return (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))


def describe_columns(df: DataFrame, columns: list[str]) -> list[tuple]:
    """``(column, n, n_miss, mean, stddev, min, p25, median, p75, max)`` of double columns without NaN, in two passes or three.

    The first pass gathers moments and a sketch that puts a narrow bracket around each quartile. The second counts
    the values below and at the ends of each bracket and collects those strictly inside, about ``8 / 10,000`` of the
    rows whatever the ties. In longer columns these values are too many to collect: a third pass, for all such columns
    together, counts them and ranks them in slices. A bracket that misses is left to ``order_statistics``.
    """
    margin = 4.0 / _ACCURACY
    probs = [p + side for p in (0.25, 0.5, 0.75) for side in (-margin, margin)]
    long = df.unpivot([], columns, "variable", "value")
    v = F.col("value")
    stats = {r["variable"]: r for r in long.groupBy("variable").agg(
        F.count(v).alias("n"), (F.count(F.lit(1)) - F.count(v)).alias("n_miss"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.percentile_approx(v, probs, _ACCURACY).alias("bounds")).collect()}
    filled = [(c, r["bounds"], r["n"] <= _SMALL * _ACCURACY // 10) for c, r in stats.items() if r["n"]]
    inside = {}
    if filled:
        # One row per column, which the Spark driver holds already.
        bounds = F.broadcast(df.sparkSession.createDataFrame(filled, "variable string, bounds array<double>, short boolean"))
        aggs = []
        for i in range(0, len(probs), 2):
            low, high = F.col("bounds")[i], F.col("bounds")[i + 1]
            between = (v > low) & (v < high)
            aggs.append(F.struct(F.count(F.when(v < low, 1)), F.count(F.when(v == low, 1)), F.collect_list(F.when(between & F.col("short"), v)),
                                 F.count(F.when((v == high) & (low < high), 1)), F.count(F.when(between, 1))).alias(f"q{i // 2}"))
        inside = {r["variable"]: r for r in long.join(bounds, "variable").groupBy("variable").agg(*aggs).collect()}
    wanted = []
    for c, _, short in filled:
        for q in () if short else range(3):
            below, at_low, _, _, between = inside[c][f"q{q}"]
            wanted += [(c, q, t, t - below - at_low) for t in set(_quartile_ranks(stats[c]["n"], q + 1)) if 0 < t - below - at_low <= between]
    ranked = _ranked_between(long.join(bounds, "variable").where("NOT short"), wanted) if wanted else {}
    out = []
    for c in columns:
        r = stats.get(c)
        if r is None:
            out.append((c, 0, 0, *[None] * 7))
            continue
        ranks = [_quartile_ranks(r["n"], q) for q in (1, 2, 3)] if r["n"] else []
        found = {t: ranked[c, t] if (c, t) in ranked else _in_bracket(t, r["bounds"][2 * q:2 * q + 2], *inside[c][f"q{q}"])
                 for q, pair in enumerate(ranks) for t in pair}
        if missed := [t for t, x in found.items() if x is None]:
            found |= order_statistics(df, c, missed)
        quartiles = [found[a] if a == b else (found[a] + found[b]) / 2 for a, b in ranks] or [None] * 3
        out.append((c, r["n"], r["n_miss"], r["mean"], r["stddev"], r["min"], *quartiles, r["max"]))
    return out


def _ranked_between(long: DataFrame, wanted: list[tuple[str, int, int, int]]) -> dict[tuple[str, int], float]:
    """Values by ``(variable, rank)`` for ``wanted`` rows of variable, bracket, rank and place strictly inside that bracket."""
    from tabulo.session import fresh_dir
    from tabulo.sources.catalog import delete_path

    spark, v = long.sparkSession, F.col("value")
    bracket = F.coalesce(*[F.when((v > F.col("bounds")[2 * q]) & (v < F.col("bounds")[2 * q + 1]), q) for q in range(3)])
    keys = ["variable", "bracket"]
    folders = [fresh_dir(spark, "scratch", name) for name in ("between", "ranks")]
    try:
        long.withColumn("bracket", bracket).where("bracket IS NOT NULL").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c")).write.parquet(folders[0])
        slices = _ranked_by_slices(spark.read.parquet(folders[0]), keys, "value", folders[1])
        places = F.broadcast(spark.createDataFrame(wanted, "variable string, bracket int, rank bigint, place bigint"))
        found = slices.join(places, keys).where("place <= _cum AND place > _cum - _c").select("variable", "rank", "value").collect()
    finally:
        for folder in folders:
            delete_path(spark, folder)
    return {(r["variable"], r["rank"]): r["value"] for r in found}


def _in_bracket(rank: int, ends: list[float], below: int, at_low: int, values: list[float], at_high: int, between: int) -> float | None:
    """The value of a rank, if it lies at an end of a bracket or among its known ``values``."""
    place = rank - below
    if place < 1 or place > at_low + between + at_high:
        return None
    if place <= at_low:
        return ends[0]
    if place > at_low + between:
        return ends[1]
    return sorted(values)[place - at_low - 1] if values else None


def _quartile_ranks(m: int, q: int) -> tuple[int, int]:
    """``quartile_rank_exprs`` for a number."""
    return (q * m // 4, q * m // 4 + 1) if q * m % 4 == 0 else (-(-q * m // 4),) * 2


def linear_quantiles(df: DataFrame, value: str, probs: list[float]) -> list[float | None]:
    """Quantiles interpolating linearly at position ``1 + p(n-1)`` of the sorted values."""
    n = df.where(F.col(value).isNotNull()).count()
    if n == 0:
        return [None] * len(probs)
    spots = []
    for p in probs:
        h = 1 + p * (n - 1)
        spots.append((h, int(math.floor(h)), int(math.ceil(h))))
    stats = order_statistics(df, value, [r for _, a, b in spots for r in (a, b)])
    return [stats[a] + (h - a) * (stats[b] - stats[a]) for h, a, b in spots]
