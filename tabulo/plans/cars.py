"""Jobs over car fuel-economy test runs (``car_runs``).

Repeated rows with the same ``run_id`` are copies of one run; every job that counts
runs works on one row per ``run_id``. The mileage model is ``mpg ~ wt + hp + am``,
fitted on an exact, seeded 70% sample of the distinct runs and judged on the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.numeric import present, safe_ratio
from tabulo.functions.text import normalised_key
from tabulo.operators import profile, regression, summaries, trends
from tabulo.operators.dedupe import distinct_by, with_copy_count
from tabulo.operators.quality import flag_runs, merge_new
from tabulo.operators.regression import LinearModel
from tabulo.operators.sampling import find_cut
from tabulo.sources import catalog, jdbc, textfiles
from tabulo.sources.tables import CAR_MEASURES, CAR_RUNS, read_table
from tabulo.session import fresh_dir

MILEAGE_LABEL = "mpg"
MILEAGE_FEATURES = ["wt", "hp", "am"]
SPLIT_FRACTION, SPLIT_SEED = 0.7, 42
CORR_MEASURES = ["mpg", "cyl", "disp", "hp", "drat", "wt", "qsec"]
MILEAGE_NAMESPACE = "tabulo_mileage"
PUBLISH_NAMESPACE = "tabulo_cars"
PROFILE_NAMESPACE = "tabulo_cars_profile"
RUN_COLUMNS = [f.name for f in CAR_RUNS.fields]
_MICROS_PER_DAY = 86_400_000_000


def car_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of ``car_runs`` with the declared schema, repeated rows included."""
    return read_table(spark, base_dir, "car_runs")


def car_runs_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of ``car_runs`` unchanged, with the declared column names and types."""
    return car_runs(spark, base_dir)


def distinct_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct ``run_id``."""
    return distinct_by(car_runs(spark, base_dir), "run_id")


def car_runs_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(n_rows, n_runs)``: all rows and distinct runs."""
    return car_runs(spark, base_dir).agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_distinct("run_id").alias("n_runs"))


def car_runs_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run once, with ``copies``, the number of rows that carried it."""
    return with_copy_count(car_runs(spark, base_dir), "run_id", "copies")


# ------------------------------------------------------------------ the split
def mileage_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(runs, training, holdout)``; the split is exact and independent of partitioning."""
    raw = car_runs(spark, base_dir)
    cut = find_cut(raw, "run_id", SPLIT_FRACTION, SPLIT_SEED)
    inside = cut.in_sample("run_id", SPLIT_SEED)
    runs = distinct_by(raw, "run_id")
    return runs, runs.where(inside), runs.where(~inside)


def car_runs_sample_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training runs: exactly floor(0.7 n) of the n distinct runs."""
    return mileage_split(spark, base_dir)[1]


def car_runs_holdout_complement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The holdout runs: the distinct runs not in the training sample."""
    return mileage_split(spark, base_dir)[2]


def fit_mileage(train: DataFrame) -> LinearModel:
    return regression.fit_ols(train, MILEAGE_LABEL, MILEAGE_FEATURES)


def car_mpg_ols_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(term, estimate)`` of the mileage model on the training runs."""
    train = mileage_split(spark, base_dir)[1]
    return fit_mileage(train).coefficients(spark).select("term", "estimate")


def car_mpg_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimates, standard errors, t values and p-values of the mileage model."""
    return fit_mileage(mileage_split(spark, base_dir)[1]).coefficients(spark)


def car_mpg_fit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums of squares, R², F test and residual quartiles of the mileage model."""
    train = mileage_split(spark, base_dir)[1]
    model = fit_mileage(train)
    return model.fit_summary(spark, train)


def _store(df: DataFrame, name: str) -> DataFrame:
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def car_mpg_estimates_table(spark: SparkSession, base_dir: str,
                            namespace: str = MILEAGE_NAMESPACE) -> DataFrame:
    """The mileage model's estimates, one row per statistic, stored as ``<namespace>.car_est``."""
    model = fit_mileage(mileage_split(spark, base_dir)[1])
    catalog.ensure_namespace(spark, namespace)
    return _store(model.estimates_table(spark).coalesce(1), f"{namespace}.car_est")


def score_holdout(model: LinearModel, holdout: DataFrame) -> DataFrame:
    return model.score(holdout, residual=True).select("run_id", "mpg", "P_mpg", "residual")


def car_mpg_score_holdout(spark: SparkSession, base_dir: str,
                          namespace: str = MILEAGE_NAMESPACE) -> DataFrame:
    """Every holdout run scored: ``(run_id, mpg, P_mpg, residual)``; ``(mpg, P_mpg)`` is stored
    as ``<namespace>.car_tst_p``."""
    _, train, holdout = mileage_split(spark, base_dir)
    scored = score_holdout(fit_mileage(train), holdout)
    catalog.ensure_namespace(spark, namespace)
    _store(scored.select("mpg", "P_mpg"), f"{namespace}.car_tst_p")
    return scored


def car_mpg_model_reload_score(spark: SparkSession, base_dir: str,
                               namespace: str = MILEAGE_NAMESPACE) -> DataFrame:
    """Save the mileage model as a table, load it in a new session and score the holdout there."""
    _, train, _ = mileage_split(spark, base_dir)
    model = fit_mileage(train)
    catalog.ensure_namespace(spark, namespace)
    table = f"{namespace}.car_mpg_model"
    model.save(spark, table)
    later = spark.newSession()
    loaded = LinearModel.load(later, table)
    return score_holdout(loaded, mileage_split(later, base_dir)[2])


def car_mpg_ols_by_cyl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mileage model fitted separately per cylinder count: ``(cyl, term, n, estimate)``."""
    runs = distinct_runs(spark, base_dir).where(present("cyl"))
    return regression.fit_ols_by(runs, MILEAGE_LABEL, MILEAGE_FEATURES, ["cyl"])


def score_code_lines(model: LinearModel) -> list[str]:
    return model.to_sql().split("\n")


def car_mileage_holdout_model(spark: SparkSession, base_dir: str,
                              namespace: str = MILEAGE_NAMESPACE) -> DataFrame:
    """The main modelling flow: split, publish the three run tables once, fit, store the
    estimates and the scored holdout, export the score code, and report holdout accuracy
    ``(n, r2_corr, r2_sse, rmse)``."""
    catalog.ensure_namespace(spark, namespace)
    _, train, holdout = publish_split(spark, namespace, base_dir)
    model = fit_mileage(train)
    _store(model.estimates_table(spark).coalesce(1), f"{namespace}.car_est")
    scored = _store(model.score(holdout).select("mpg", "P_mpg"), f"{namespace}.car_tst_p")
    location = catalog.namespace_location(spark, namespace)
    textfiles.write_lines(spark, score_code_lines(model), f"{location}/score_code/mpg")
    return regression.evaluate(scored, "mpg", "P_mpg")


def publish_split(spark: SparkSession, namespace: str, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish all, training and holdout runs as external tables, each only when absent.

    Returns ``(report, training, holdout)``. When this run writes ``car_all``, the split
    reads those files, so the runs are deduplicated (one shuffle) only once.
    """
    location = catalog.namespace_location(spark, namespace)
    runs = distinct_runs(spark, base_dir)
    all_path = f"{location}/external/car_all"
    rows = []
    wrote_all = catalog.publish_external(runs, f"{namespace}.car_all", all_path)
    if wrote_all:
        runs = spark.read.schema(CAR_RUNS).parquet(all_path)
    rows.append(("car_all", wrote_all))
    cut = find_cut(runs, "run_id", SPLIT_FRACTION, SPLIT_SEED, unique=wrote_all)
    inside = cut.in_sample("run_id", SPLIT_SEED)
    train, holdout = runs.where(inside), runs.where(~inside)
    for name, df in (("car_trn", train), ("car_tst", holdout)):
        rows.append((name, catalog.publish_external(df, f"{namespace}.{name}", f"{location}/external/{name}")))
    report = spark.createDataFrame(
        [(name, spark.table(f"{namespace}.{name}").count(), "EXTERNAL", written) for name, written in rows],
        "table_name string, row_count bigint, table_type string, written boolean")
    return report, train, holdout


def car_split_publish_once(spark: SparkSession, base_dir: str,
                           namespace: str = PUBLISH_NAMESPACE) -> DataFrame:
    """Publish ``car_all``, ``car_trn`` and ``car_tst`` as external tables, each written only
    when absent: ``(table_name, row_count, table_type, written)``."""
    catalog.ensure_namespace(spark, namespace)
    return publish_split(spark, namespace, base_dir)[0]


def score_code_export_audit(spark: SparkSession, base_dir: str,
                            namespace: str = MILEAGE_NAMESPACE) -> DataFrame:
    """Export the mileage model's score code as a text file, read it back as numbered lines and
    rejoin them: ``(n_lines, code)``."""
    model = fit_mileage(mileage_split(spark, base_dir)[1])
    catalog.ensure_namespace(spark, namespace)
    path = f"{catalog.namespace_location(spark, namespace)}/score_code/audit"
    textfiles.write_lines(spark, score_code_lines(model), path)
    lines = textfiles.read_lines(spark, path)
    from tabulo.operators.lines import concat_lines
    return concat_lines(lines, "file_path").select(F.col("n_lines").cast("bigint"), "code")


# ------------------------------------------------------------------ profiles
def car_runs_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact summary statistics of every car measure over distinct runs."""
    return profile.describe(distinct_runs(spark, base_dir), list(CAR_MEASURES))


def car_runs_describe_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for inputs too large to sort."""
    return profile.describe(distinct_runs(spark, base_dir), list(CAR_MEASURES), exact=False)


def store_load_months(runs: DataFrame, table: str, month: str | None = None) -> None:
    """Store one summary of the car measures per UTC month of loading in ``table``. With ``month``, its first day, only
    that month's runs are read and its summary is added or replaced; without it the table is built anew."""
    loaded = F.col("loaded_at")
    if month:
        first = F.lit(f"{month} 00:00:00+00:00").cast("timestamp")
        runs = runs.where((loaded >= first) & (loaded < first + F.expr("INTERVAL 32 DAYS"))).where(_utc_month("loaded_at") == F.lit(month).cast("date"))
    new = summaries.summarise(distinct_by(runs, "run_id").withColumn("month", _utc_month("loaded_at")), "month", list(CAR_MEASURES))
    if month:
        runs.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION (month = DATE '{month}') SELECT * FROM {{new}}", new=new.drop("month"))
    else:
        new.write.mode("overwrite").partitionBy("month").saveAsTable(table)


def car_runs_profile_to_date(spark: SparkSession, base_dir: str, namespace: str = PROFILE_NAMESPACE) -> DataFrame:
    """The car measures as known at the end of each load month, merged from stored monthly summaries:
    ``(month, variable, n, n_miss, mean, stddev, min, p25, median, p75, max)``."""
    catalog.ensure_namespace(spark, namespace)
    table = f"{namespace}.car_load_months"
    store_load_months(car_runs(spark, base_dir), table)
    return summaries.profile_to_date(spark.table(table), "month")


def _keyed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = distinct_runs(spark, base_dir)
    return runs.withColumn("model", normalised_key("model")).where(F.col("model").isNotNull())


def car_model_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mileage statistics per normalised car model."""
    out = profile.describe(_keyed_runs(spark, base_dir), ["mpg"], by=["model"])
    return out.drop("variable")


def car_mpg_quantiles_by_model_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based mileage quartiles per model: ``(model, n, p25, median, p75)``."""
    runs = _keyed_runs(spark, base_dir).where(present("mpg"))
    q = F.percentile_approx("mpg", [0.25, 0.5, 0.75], profile.SKETCH_ACCURACY)
    return runs.groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "model", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75"))


def car_mpg_trend_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """mpg on wt per model: ``(model, n, slope, intercept, r2)``."""
    return trends.group_trend(_keyed_runs(spark, base_dir), "wt", "mpg", "model", "model")


def car_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of the car measures over complete pairs of distinct runs."""
    return profile.corr_matrix(distinct_runs(spark, base_dir), CORR_MEASURES)


def car_runs_select_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manual four-cylinder runs with ``hp_per_wt``. Copies of a run agree on every column, so
    the filter runs before deduplication and reaches the Parquet scan."""
    raw = car_runs(spark, base_dir).where((F.col("am") == 1.0) & (F.col("cyl") == 4.0))
    runs = distinct_by(raw.select("run_id", "model", "mpg", "wt", "hp"), "run_id")
    return runs.select("run_id", "model", "mpg", "wt", "hp", safe_ratio("hp", "wt").alias("hp_per_wt"))


def _utc_month(at: str) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    day = F.floor(F.unix_micros(at) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def car_runs_late_arrivals(spark: SparkSession, base_dir: str, late_days: int = 7) -> DataFrame:
    """Per UTC month of testing: ``(month, runs, late_runs, max_delay_days)``."""
    runs = distinct_runs(spark, base_dir).select("run_id", "tested_at", "loaded_at")
    delay = F.unix_micros("loaded_at") - F.unix_micros("tested_at")
    return runs.groupBy(_utc_month("tested_at").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(delay > F.lit(late_days * _MICROS_PER_DAY), 1)).alias("late_runs"),
        F.max(F.floor(delay / F.lit(_MICROS_PER_DAY))).cast("bigint").alias("max_delay_days"))


def car_scratch_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy all rows into a scratch table, count them, and bin mpg (20) against cyl (5)."""
    path = fresh_dir(spark, "scratch", "car_runs")
    car_runs(spark, base_dir).write.parquet(path)
    scratch = spark.read.schema(CAR_RUNS).parquet(path)
    scratch.createOrReplaceTempView("car_scratch")
    spark.table("car_scratch").count()
    return profile.heatmap_bins(spark.table("car_scratch"), "mpg", "cyl", 20, 5)


def lab_key(c: str = "lab"):
    """Lab code with blanks trimmed, inner blank runs collapsed and upper-cased."""
    return F.upper(F.regexp_replace(F.trim(F.col(c)), " {2,}", " "))


def car_lab_mileage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mileage statistics per normalised lab code (codes arrive with case and blank
    variants), to compare labs: ``(lab, n, n_miss, mean, stddev, min, p25, median, p75, max)``."""
    runs = distinct_runs(spark, base_dir).withColumn("lab", lab_key()).where(F.col("lab").isNotNull())
    return profile.describe(runs, ["mpg"], by=["lab"]).drop("variable")


def car_mpg_holdout_outliers(spark: SparkSession, base_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Holdout runs whose residual from the mileage model exceeds ``z_limit`` training sigmas,
    such as impossible readings: ``(run_id, model, mpg, P_mpg, residual, z)``. After an exact fit
    (sigma 0) every run off the line counts, with a NULL z."""
    _, train, holdout = mileage_split(spark, base_dir)
    model = fit_mileage(train)
    sigma = model.sigma
    scored = model.score(holdout, residual=True).where(present("residual"))
    if not sigma:
        return scored.select("run_id", "model", "mpg", "P_mpg", "residual",
                             F.lit(None).cast("double").alias("z")).where("residual <> 0")
    z = F.col("residual") / F.lit(sigma)
    return scored.select("run_id", "model", "mpg", "P_mpg", "residual", z.alias("z")).where(
        F.abs(F.col("z")) > z_limit)


def car_lab_drift(spark: SparkSession, base_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Whether a lab drifts over time: holdout residuals of the mileage model per normalised
    lab code and month of testing, ``(lab, month, n, n_outliers, mean_residual, sd_residual,
    drift_z)``. Holdout runs give out-of-sample residuals; gross outliers are counted apart."""
    _, train, holdout = mileage_split(spark, base_dir)
    model = fit_mileage(train)
    scored = model.score(holdout, residual=True).where(F.col("tested_at").isNotNull())
    keys = [lab_key().alias("lab"), _utc_month("tested_at").alias("month")]
    out = regression.residual_drift(scored, keys, model.sigma, z_limit)
    return out.where(F.col("lab").isNotNull())


def car_model_drift(spark: SparkSession, base_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Whether a car model drifts from the mileage model over time, to tell a lab effect from a changing
    mix: holdout residuals per model (blanks and case aside) and UTC month of testing, ``(model, month, n,
    n_outliers, resid_mean, resid_sd, resid_mean_se)``. Outliers beyond ``z_limit`` sigmas are counted apart."""
    _, train, holdout = mileage_split(spark, base_dir)
    fit = fit_mileage(train)
    key = F.lower(F.trim(F.regexp_replace("model", " +", " "))).alias("model")
    scored = fit.score(holdout, residual=True).where("model IS NOT NULL AND tested_at IS NOT NULL")
    out = regression.residual_drift(scored, [key, _utc_month("tested_at").alias("month")], fit.sigma, z_limit)
    others = F.sqrt(F.col("n") - F.col("n_outliers"))
    return out.select("model", "month", "n", "n_outliers", F.col("mean_residual").alias("resid_mean"), F.col("sd_residual").alias("resid_sd"),
                      F.when(F.col("sd_residual") > 0, F.col("mean_residual") / (F.col("sd_residual") / others)).alias("resid_mean_se"))


# --------------------------------------------------------- ingest and merge
INGEST_NAMESPACE = "tabulo_ingest"


def ingest_validate(spark: SparkSession, raw: DataFrame, namespace: str = INGEST_NAMESPACE,
                    clean_name: str = "car_runs_clean", quarantine_name: str = "car_runs_quarantine") -> DataFrame:
    """Deduplicate raw runs, split valid from invalid ones and write both tables.

    One job writes every distinct run once, partitioned by status; the clean and
    quarantine tables are the two partitions. The write replaces the previous output
    as a whole, so a rerun or a restart after a stop yields the same two tables.
    """
    catalog.ensure_namespace(spark, namespace)
    stage = f"{catalog.namespace_location(spark, namespace)}/ingest/{clean_name}"
    flagged = flag_runs(distinct_by(raw, "run_id"))
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    flagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(stage)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CAR_RUNS.fields)
    for name, part, extra in ((clean_name, "clean", ""), (quarantine_name, "quarantine", ", `reason` string")):
        loc = f"{stage}/status={part}"
        fs, p = catalog._fs(spark, loc)
        fs.mkdirs(p)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({ddl}{extra}) USING parquet "
                  f"LOCATION '{loc}'")
        spark.catalog.refreshTable(f"{namespace}.{name}")
    return spark.table(f"{namespace}.{clean_name}").select(*RUN_COLUMNS)


def car_runs_ingest_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid distinct runs; invalid ones go to the quarantine table with their reason."""
    return ingest_validate(spark, car_runs(spark, base_dir))


MERGE_NAMESPACE = "tabulo_merge"


def create_runs_table(spark: SparkSession, table: str, buckets: int | None = None) -> None:
    """An empty managed runs table, bucketed by ``run_id``, unless it exists; by default with as many
    buckets as a shuffle has partitions, so that merges read it without an exchange."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CAR_RUNS.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet "
              f"CLUSTERED BY (run_id) INTO {buckets} BUCKETS")


def car_runs_merge_new(spark: SparkSession, base_dir: str, namespace: str = MERGE_NAMESPACE) -> DataFrame:
    """Merge car runs batch by batch, in order of load year, into the clean runs table; runs
    already present are left unchanged and re-merging a batch inserts nothing."""
    catalog.ensure_namespace(spark, namespace)
    table = f"{namespace}.car_runs_merged"
    create_runs_table(spark, table)
    raw = car_runs(spark, base_dir)
    years = sorted(r[0] for r in raw.where("loaded_at IS NOT NULL").select(F.year("loaded_at")).distinct().collect())
    for y in years:
        first, after = (F.lit(f"{year:04d}-01-01").cast("timestamp") for year in (y, y + 1))
        merge_new(spark, raw.where((F.col("loaded_at") >= first) & (F.col("loaded_at") < after)), table)
    return spark.table(table).select(*RUN_COLUMNS)


def car_runs_jdbc_write(spark: SparkSession, base_dir: str, url: str | None = None,
                        table: str = "CAR_RUNS_COPY") -> DataFrame:
    """Write the distinct runs' mileage columns to a new JDBC table (failing if it exists) and
    return the table read back."""
    url = url or jdbc.derby_memory_url(f"tabulo_cars_{abs(hash(base_dir)) % 10**8}")
    cols = ["run_id", "model", "mpg", "wt", "hp", "am", "tested_at"]
    runs = distinct_by(car_runs(spark, base_dir).select(*cols), "run_id")
    jdbc.write_jdbc(runs, url, table, mode="error")
    back = jdbc.read_jdbc(spark, url, table, partition_column="run_id",
                          num_partitions=spark.sparkContext.defaultParallelism)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in cols])


# --------------------------------------------------------------- bootstrap
def car_holdout_r2_bootstrap(spark: SparkSession, base_dir: str, replicates: int = 100,
                             seed: int = 42) -> DataFrame:
    """Poisson-bootstrap interval of the holdout R² (squared correlation of mpg and P_mpg).

    Every holdout run gets an independent Poisson(1) weight per replicate, computed from a
    hash of (seed, replicate, run_id), so the result does not depend on partitioning.
    Replicate statistics are partial aggregates: no resampled copy is ever materialised.
    The point estimate is one more replicate with every weight 1, so the holdout runs are
    scanned once: ``(n, r2_corr, replicates, r2_lower, r2_upper, r2_boot_mean, r2_boot_se)``.
    """
    _, train, holdout = mileage_split(spark, base_dir)
    scored = fit_mileage(train).score(holdout).where(present("mpg") & present("P_mpg")) \
                               .select("run_id", "mpg", "P_mpg")
    reps = trends.replicate(scored, "run_id", replicates, seed, with_original=True)
    per = trends.weighted_line(reps, ["_b"], "P_mpg", "mpg")
    boot = F.col("_b") >= 0
    r2 = F.when(boot, F.col("r2"))
    return per.agg(F.coalesce(F.max(F.when(~boot, F.col("weight"))), F.lit(0.0)).cast("bigint").alias("n"),
                   F.max(F.when(~boot, F.col("r2"))).alias("r2_corr"),
                   F.count(r2).alias("replicates"),
                   F.percentile(r2, 0.025).alias("r2_lower"), F.percentile(r2, 0.975).alias("r2_upper"),
                   F.avg(r2).alias("r2_boot_mean"), F.stddev_samp(r2).alias("r2_boot_se"))


# ------------------------------------------------------------ reference SQL
# Independent statements of what some jobs return, in DuckDB SQL over the raw tables
# registered as views under their own names. Tests compare the jobs with them.

_DISTINCT_RUNS = "SELECT DISTINCT ON (run_id) * FROM car_runs"

ROW_COUNT_SQL = "SELECT count(*) AS n_rows, count(DISTINCT run_id) AS n_runs FROM car_runs"

DEDUPE_SQL = """
SELECT run_id, first(model) AS model, first(lab) AS lab, first(mpg) AS mpg, first(cyl) AS cyl,
       first(disp) AS disp, first(hp) AS hp, first(drat) AS drat, first(wt) AS wt, first(qsec) AS qsec,
       first(vs) AS vs, first(am) AS am, first(gear) AS gear, first(carb) AS carb,
       first(tested_at) AS tested_at, first(loaded_at) AS loaded_at, first(notes) AS notes,
       count(*) AS copies
FROM car_runs GROUP BY run_id
"""

_RANKED_RUNS = f"""
WITH runs AS ({_DISTINCT_RUNS}),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(run_id AS VARCHAR)), run_id) AS rn,
         count(*) OVER () AS n_all
  FROM runs)
"""

SAMPLE_EXACT_SQL = _RANKED_RUNS + """
SELECT * EXCLUDE (rn, n_all) FROM ranked WHERE rn <= floor(CAST(0.7 AS DOUBLE) * n_all)
"""

HOLDOUT_COMPLEMENT_SQL = _RANKED_RUNS + """
SELECT * EXCLUDE (rn, n_all) FROM ranked WHERE rn > floor(CAST(0.7 AS DOUBLE) * n_all)
"""

SELECT_FILTER_SQL = f"""
SELECT run_id, model, mpg, wt, hp,
       CASE WHEN hp IS NULL OR wt IS NULL OR isnan(hp) OR isnan(wt) OR wt = 0 THEN NULL ELSE hp / wt END
         AS hp_per_wt
FROM ({_DISTINCT_RUNS}) WHERE am = 1 AND cyl = 4
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', tested_at)) AS DATE) AS month,
       count(*) AS runs,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(tested_at) > 7 * 86400000000) AS late_runs,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(tested_at)) / 86400000000)) AS BIGINT) AS max_delay_days
FROM ({_DISTINCT_RUNS}) GROUP BY 1
"""


def describe_sql(source: str, variables: list[str], group: str | None = None) -> str:
    """Exact summary statistics per variable (and group) with the averaging quartile rule."""
    g_sel = f"{group}, " if group else ""
    unions = " UNION ALL ".join(
        f"SELECT {g_sel}'{v}' AS variable, CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS value FROM src"
        for v in variables)

    def quart(q: int) -> str:
        return (f"CASE WHEN n = 0 THEN NULL WHEN (n * {q}) % 4 = 0 "
                f"THEN (s[(n * {q}) // 4] + s[(n * {q}) // 4 + 1]) / 2 ELSE s[(n * {q} + 3) // 4] END")

    group_by = f"{group}, variable" if group else "variable"
    return f"""
WITH src AS ({source}),
long AS ({unions}),
agg AS (
  SELECT {g_sel}variable, count(value) AS n, count(*) - count(value) AS n_miss, avg(value) AS mean,
         stddev_samp(value) AS stddev, min(value) AS min, max(value) AS max,
         list_sort(list(value) FILTER (WHERE value IS NOT NULL)) AS s
  FROM long GROUP BY {group_by})
SELECT {g_sel}variable, n, n_miss, mean, stddev, min, {quart(1)} AS p25, {quart(2)} AS median,
       {quart(3)} AS p75, max
FROM agg
"""


DESCRIBE_SQL = describe_sql(_DISTINCT_RUNS, list(CAR_MEASURES))

_MODEL_KEY = "lower(regexp_replace(trim(model), ' {2,}', ' ', 'g'))"

MODEL_DESCRIBE_SQL = ("SELECT * EXCLUDE (variable) FROM (" + describe_sql(
    f"SELECT {_MODEL_KEY} AS model_key, mpg FROM ({_DISTINCT_RUNS}) WHERE model IS NOT NULL",
    ["mpg"], "model_key") + ")").replace("model_key", "model")

TREND_BY_MODEL_SQL = f"""
WITH p AS (
  SELECT {_MODEL_KEY} AS model, mpg AS y, wt AS x FROM ({_DISTINCT_RUNS})
  WHERE model IS NOT NULL AND mpg IS NOT NULL AND NOT isnan(mpg) AND wt IS NOT NULL AND NOT isnan(wt))
SELECT model, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN
            CASE WHEN var_pop(y) = 0 THEN 1.0 ELSE power(corr(x, y), 2) END END AS r2
FROM p GROUP BY model
"""


def corr_sql(source: str, variables: list[str]) -> str:
    unions = " UNION ALL ".join(
        f"SELECT run_id, '{v}' AS name, CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS value FROM src"
        for v in variables)
    return f"""
WITH src AS ({source}), long AS ({unions}),
pairs AS (
  SELECT a.name AS x, b.name AS y, a.value AS va, b.value AS vb
  FROM long a JOIN long b ON a.run_id = b.run_id
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL),
names AS (SELECT DISTINCT name FROM long),
grid AS (SELECT a.name AS x, b.name AS y FROM names a, names b),
stats AS (
  SELECT x, y, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_samp(va) > 0 AND var_samp(vb) > 0 THEN
              CASE WHEN x = y THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(va, vb))) END END AS r
  FROM pairs GROUP BY x, y)
SELECT g.x, g.y, coalesce(s.n, 0) AS n, s.r, s.r * s.r AS r_squared
FROM grid g LEFT JOIN stats s ON g.x = s.x AND g.y = s.y
"""


CORR_MATRIX_SQL = corr_sql(_DISTINCT_RUNS, CORR_MEASURES)


def heatmap_sql(source: str, x: str, y: str, x_bins: int, y_bins: int) -> str:
    return f"""
WITH v AS (SELECT {x} AS x, {y} AS y FROM ({source})
           WHERE {x} IS NOT NULL AND NOT isnan({x}) AND {y} IS NOT NULL AND NOT isnan({y})),
b AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM v),
w AS (SELECT *, CASE WHEN xlo = xhi THEN 1 ELSE {x_bins} END AS kx, CASE WHEN ylo = yhi THEN 1 ELSE {y_bins} END AS ky,
             CASE WHEN xlo = xhi THEN 0.0 ELSE (xhi - xlo) / {x_bins} END AS wx,
             CASE WHEN ylo = yhi THEN 0.0 ELSE (yhi - ylo) / {y_bins} END AS wy FROM b),
c AS (
  SELECT CAST(CASE WHEN wx = 0 THEN 1 ELSE least(kx, floor((x - xlo) / wx) + 1) END AS INTEGER) AS x_bin,
         CAST(CASE WHEN wy = 0 THEN 1 ELSE least(ky, floor((y - ylo) / wy) + 1) END AS INTEGER) AS y_bin,
         xlo, xhi, ylo, yhi, wx, wy
  FROM v, w)
SELECT x_bin, y_bin, xlo + (x_bin - 1) * wx AS x_lo, CASE WHEN wx = 0 THEN xhi ELSE xlo + x_bin * wx END AS x_hi,
       ylo + (y_bin - 1) * wy AS y_lo, CASE WHEN wy = 0 THEN yhi ELSE ylo + y_bin * wy END AS y_hi,
       count(*) AS count
FROM c GROUP BY ALL
"""


SCRATCH_HEATMAP_SQL = heatmap_sql("SELECT * FROM car_runs", "mpg", "cyl", 20, 5)

INGEST_VALIDATE_SQL = f"""
SELECT * FROM ({_DISTINCT_RUNS})
WHERE mpg IS NOT NULL AND NOT isnan(mpg) AND wt IS NOT NULL AND NOT isnan(wt)
  AND hp IS NOT NULL AND NOT isnan(hp) AND am IS NOT NULL AND NOT isnan(am)
  AND mpg > 0 AND wt > 0 AND hp > 0 AND am IN (0, 1)
"""

DISTINCT_RUNS_SQL = _DISTINCT_RUNS

JDBC_WRITE_SQL = f"""
SELECT run_id, model, CASE WHEN isnan(mpg) THEN NULL ELSE mpg END AS mpg,
       CASE WHEN isnan(wt) THEN NULL ELSE wt END AS wt, CASE WHEN isnan(hp) THEN NULL ELSE hp END AS hp,
       CASE WHEN isnan(am) THEN NULL ELSE am END AS am, tested_at
FROM ({_DISTINCT_RUNS})
"""

MODEL_MILEAGE_SQL = f"""
SELECT {_MODEL_KEY} AS model, count(*) AS runs,
       count(*) FILTER (WHERE mpg IS NOT NULL AND NOT isnan(mpg)) AS mpg_n,
       avg(mpg) FILTER (WHERE mpg IS NOT NULL AND NOT isnan(mpg)) AS mpg_mean,
       max(tested_at) AS last_tested_at
FROM ({_DISTINCT_RUNS}) WHERE model IS NOT NULL GROUP BY 1
"""

SCAN_SQL = "SELECT * FROM car_runs"

LAB_PROFILE_SQL = ("SELECT * EXCLUDE (variable) FROM (" + describe_sql(
    f"SELECT upper(regexp_replace(trim(lab), ' {{2,}}', ' ', 'g')) AS lab_key, mpg FROM ({_DISTINCT_RUNS})",
    ["mpg"], "lab_key") + ")").replace("lab_key", "lab")
