"""Jobs over school pupils' body measurements (``pupils``).

Re-entered records are separate rows here, as they are in the raw table. The sex
group is the entered value trimmed and upper-cased, keeping only F and M.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.numeric import all_present
from tabulo.functions.text import byte_length, char_length, composed, edge_blanks, sex_group
from tabulo.operators import profile, regression, trends
from tabulo.operators.dedupe import merge_reentries
from tabulo.operators.quantiles import standings
from tabulo.plans.cars import describe_sql, heatmap_sql
from tabulo.session import ensure_checkpoint_dir
from tabulo.sources import catalog, jdbc, textfiles
from tabulo.sources.tables import PUPILS, read_table

PUPIL_MEASURES = ["age", "height", "weight"]
PROFILE_NAMESPACE = "tabulo_pupils"
SAVE_NAMESPACE = "tabulo_pupils_saved"
EXTERNAL_NAMESPACE = "tabulo_pupils_external"
REENTRY_NAMESPACE = "tabulo_pupils_merged"
FACTOR_NAMESPACE = "tabulo_pupils_factor"
JDBC_NAMESPACE = "tabulo_pupils_jdbc"
NAMES_NAMESPACE = "tabulo_pupils_names"
PUPIL_COLUMNS = [f.name for f in PUPILS.fields]


def pupils(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pupils")


def pupils_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pupils with ``sex`` normalised to ``F`` or ``M``; rows of any other value left out."""
    return pupils(spark, base_dir).withColumn("sex", sex_group("sex")).where(F.col("sex").isNotNull())


def pupil_height_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height histogram with Sturges bins and the fitted normal curve scaled to counts."""
    return profile.histogram(spark, pupils(spark, base_dir), "height")


def pupil_height_histogram_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height histogram per sex, 10 equal-width bins of the group's own range."""
    return profile.histogram_by(pupils_by_sex(spark, base_dir), "height", "sex", 10)


def pupil_height_weight_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height against weight in 10 by 10 equal-width bins, occupied cells only."""
    return profile.heatmap_bins(pupils(spark, base_dir), "height", "weight", 10, 10)


def pupil_weight_trend_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight on height per sex: ``(sex, n, slope, intercept, r2)``."""
    return trends.group_trend(pupils_by_sex(spark, base_dir), "height", "weight", "sex", "sex")


def pupil_weight_trend_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted weight-on-height lines per sex with 95% confidence bands on 100 heights."""
    return trends.trend_band(pupils_by_sex(spark, base_dir), "height", "weight", "sex", "sex", 100, 0.95)


def pupil_weight_factor_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight on height and sex (indicator against the first sorted level):
    ``(term, estimate, std_error, t_value, p_value)``."""
    model = regression.fit_ols(pupils_by_sex(spark, base_dir), "weight", ["height"], factors=("sex",))
    return model.coefficients(spark)


CM_THRESHOLD = 90.0


def pupil_height_unit_suspects(spark: SparkSession, base_dir: str, threshold: float = CM_THRESHOLD) -> DataFrame:
    """Pupils whose height exceeds ``threshold`` (no pupil is that many inches tall), which are
    most likely entered in centimetres: ``(pupil_id, height, height_in)`` with the height
    converted to inches."""
    p = pupils(spark, base_dir).where(F.col("height").isNotNull() & ~F.isnan("height")
                                      & (F.col("height") > threshold))
    return p.select("pupil_id", "height", (F.col("height") / 2.54).alias("height_in"))


def pupil_name_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name measured as stored: ``(pupil_id, bl, ul, blanks)``."""
    return pupils(spark, base_dir).select("pupil_id", byte_length("name").alias("bl"),
                                          char_length("name").alias("ul"), edge_blanks("name").alias("blanks"))


def pupils_save_managed(spark: SparkSession, base_dir: str, namespace: str = SAVE_NAMESPACE,
                        name: str = "pupils", temporary: bool = False) -> DataFrame:
    """Save all pupils as a managed table (or a session scratch table); fails if the name is taken."""
    df = pupils(spark, base_dir)
    if temporary:
        return catalog.save_managed(df, name, temporary=True)
    catalog.ensure_namespace(spark, namespace)
    return catalog.save_managed(df, f"{namespace}.{name}")


def pupils_publish_external(spark: SparkSession, base_dir: str, namespace: str = EXTERNAL_NAMESPACE,
                            name: str = "pupils_ext", path: str | None = None) -> DataFrame:
    """Write pupils as files and register them as an external table, only if no such table exists."""
    catalog.ensure_namespace(spark, namespace)
    path = path or f"{catalog.namespace_location(spark, namespace)}/external/{name}"
    catalog.publish_external(pupils(spark, base_dir), f"{namespace}.{name}", path)
    return spark.table(f"{namespace}.{name}")


REENTRIES_MERGED_SQL = """
SELECT min(pupil_id) AS pupil_id, name, sex, age, height, weight, measured_at, count(*) AS n_entries
FROM pupils GROUP BY ALL
"""


def pupil_reentries_merge(spark: SparkSession, base_dir: str, namespace: str = REENTRY_NAMESPACE) -> DataFrame:
    """Pupil records with those entered again under a new id merged into the first: all columns and ``n_entries``.
    Replaced ids go to ``<namespace>.pupils_replaced`` with the kept one."""
    merged, replaced = merge_reentries(pupils(spark, base_dir), "pupil_id")
    catalog.ensure_namespace(spark, namespace)
    catalog.save_managed(replaced, f"{namespace}.pupils_replaced", mode="overwrite")
    return merged.select(*PUPIL_COLUMNS, "n_entries")


GROWTH_SCORES_SQL = f"""
WITH merged AS ({REENTRIES_MERGED_SQL}),
used AS (
  SELECT pupil_id, upper(trim(sex)) AS sex, age, CASE WHEN height > {CM_THRESHOLD} THEN height / 2.54 ELSE height END AS height
  FROM merged WHERE upper(trim(sex)) IN ('F', 'M') AND age IS NOT NULL AND NOT isnan(age) AND height IS NOT NULL AND NOT isnan(height))
SELECT pupil_id, sex, age, height, count(*) OVER g AS n,
       100.0 * ((rank() OVER (PARTITION BY sex, age ORDER BY height)) - 1 + count(*) OVER (PARTITION BY sex, age, height) / 2) / count(*) OVER g AS percentile,
       CASE WHEN stddev_samp(height) OVER g > 0 THEN (height - avg(height) OVER g) / stddev_samp(height) OVER g END AS z
FROM used WINDOW g AS (PARTITION BY sex, age)
"""


def pupil_growth_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pupil's height among pupils of the same sex and age, to find unusual growth: ``(pupil_id, sex, age, height, n,
    percentile, z)``. Repeated entries are merged first, and heights in centimetres converted to inches."""
    merged, _ = merge_reentries(pupils(spark, base_dir), "pupil_id")
    height = F.when(F.col("height") > CM_THRESHOLD, F.col("height") / 2.54).otherwise(F.col("height"))
    used = merged.where(all_present("age", "height")).select("pupil_id", sex_group("sex").alias("sex"), "age", height.alias("height")).where("sex IS NOT NULL")
    return used.join(standings(used, ["sex", "age"], "height"), ["sex", "age", "height"]).select(
        "pupil_id", "sex", "age", "height", "n", "percentile", "z")


def pupil_names_unify(spark: SparkSession, base_dir: str, namespace: str = NAMES_NAMESPACE) -> DataFrame:
    """Pupils per given name as people read it: ``(name_key, name, n_pupils, n_spellings)``.

    Spellings that differ only in case, outer blanks or Unicode form are one name, shown in its most frequent spelling.
    Each stored spelling goes to ``<namespace>.pupil_spellings`` with its ``name_key``.
    """
    stored = pupils(spark, base_dir).groupBy("name").agg(F.count(F.lit(1)).alias("n_pupils"))
    spellings = composed(stored.withColumn("shown", F.trim("name")), "shown").withColumn("name_key", F.lower("shown"))
    catalog.ensure_namespace(spark, namespace)
    spellings = catalog.save_managed(spellings, f"{namespace}.pupil_spellings", mode="overwrite")
    shown = spellings.groupBy("name_key", "shown").agg(F.sum("n_pupils").alias("n"), F.count(F.lit(1)).alias("n_stored"))
    return shown.groupBy("name_key").agg(
        F.min(F.struct(-F.col("n"), "shown"))["shown"].alias("name"), F.sum("n").alias("n_pupils"), F.sum("n_stored").alias("n_spellings"))


def pupil_weight_factor_score(spark: SparkSession, base_dir: str, namespace: str = FACTOR_NAMESPACE) -> DataFrame:
    """Fit weight on height and sex, save the model with its factor levels, and score the raw table with the saved
    model: ``(pupil_id, weight, P_weight, residual)``. The score code is exported beside it and reads the same columns."""
    model = regression.fit_ols(pupils_by_sex(spark, base_dir), "weight", ["height"], factors=("sex",))
    catalog.ensure_namespace(spark, namespace)
    model.save(spark, f"{namespace}.pupil_weight_model")
    loaded = regression.LinearModel.load(spark, f"{namespace}.pupil_weight_model")
    textfiles.write_lines(spark, loaded.to_sql().split("\n"), f"{catalog.namespace_location(spark, namespace)}/score_code/weight")
    raw = pupils(spark, base_dir).withColumn("sex", F.upper(F.trim("sex")))
    return loaded.score(raw, residual=True).select("pupil_id", "weight", "P_weight", "residual")


def pupil_profile_publish(spark: SparkSession, base_dir: str, namespace: str = PROFILE_NAMESPACE) -> DataFrame:
    """Profile age, height and weight; publish pupils as a managed and an external table,
    describe both, and store the height histogram and the trend per sex as side tables."""
    df = pupils(spark, base_dir)
    catalog.ensure_namespace(spark, namespace)
    managed, external = f"{namespace}.pupils", f"{namespace}.pupils_ext"
    df.write.mode("overwrite").saveAsTable(managed)
    location = catalog.namespace_location(spark, namespace)
    catalog.publish_external(df, external, f"{location}/external/pupils_ext")
    descriptions = catalog.describe_table(spark, managed).unionByName(catalog.describe_table(spark, external))
    descriptions.write.mode("overwrite").saveAsTable(f"{namespace}.pupils_tables")
    profile.histogram(spark, df, "height").write.mode("overwrite").saveAsTable(f"{namespace}.pupils_height_hist")
    trends.group_trend(pupils_by_sex(spark, base_dir), "height", "weight", "sex", "sex") \
          .write.mode("overwrite").saveAsTable(f"{namespace}.pupils_trend")
    return profile.describe(df, PUPIL_MEASURES)


def pupil_jdbc_copy(spark: SparkSession, base_dir: str, namespace: str = JDBC_NAMESPACE,
                    url: str | None = None) -> DataFrame:
    """Copy pupils into a JDBC table, read it back with a 10,000-row fetch size and store it as a
    managed table; the earlier copy is dropped first."""
    url = url or jdbc.derby_memory_url("tabulo_pupils_copy")
    catalog.ensure_namespace(spark, namespace)
    target = f"{namespace}.pupils_copy"
    catalog.drop_tables(spark, [target])
    dbtable = "PUPILS_COPY"
    jdbc.write_jdbc(pupils(spark, base_dir), url, dbtable, mode="overwrite")
    back = jdbc.read_jdbc(spark, url, dbtable, fetch_size=10_000, partition_column="pupil_id",
                          num_partitions=spark.sparkContext.defaultParallelism)
    back = back.select(*[F.col(c.upper()).alias(c) for c in PUPIL_COLUMNS])
    back.write.saveAsTable(target)
    copied = spark.table(target)
    if copied.count() != pupils(spark, base_dir).count():
        raise RuntimeError(f"{target} does not hold every pupil")
    return copied


def read_pupils_jdbc(spark: SparkSession, url: str, table: str, ranges: int = 7) -> DataFrame:
    """Read a pupils table over JDBC in ``ranges`` parallel ranges of pupil_id, fetch size 10,000."""
    back = jdbc.read_jdbc(spark, url, table, fetch_size=10_000, partition_column="pupil_id",
                          num_partitions=ranges)
    return back.select(*[F.col(c.upper()).alias(c) for c in PUPIL_COLUMNS])


def pupil_trend_bootstrap_band(spark: SparkSession, base_dir: str, replicates: int = 100,
                               points: int = 100, seed: int = 42) -> DataFrame:
    """Poisson-bootstrap 95% bands of the weight-on-height line per sex on an even grid of
    heights: ``(sex, point, x, fit, lower, upper, replicates)``.

    Replicate weights come from a hash of (seed, replicate, pupil_id); each replicate's
    line is a partial aggregate, and the band is the 2.5% and 97.5% percentile of the
    replicate fits at each grid point (replicates × groups × points rows).
    """
    data = pupils_by_sex(spark, base_dir).where(all_present("height", "weight")).select(
        "pupil_id", "sex", F.col("height").alias("x"), F.col("weight").alias("y"))
    # Replicate -1 is the sample itself: it gives the fitted line and the height range, so
    # the pupils are read once. The per-replicate lines are few and feed two branches,
    # so they are checkpointed.
    reps = trends.replicate(data, "pupil_id", replicates, seed, with_original=True)
    ensure_checkpoint_dir(spark)
    lines = trends.weighted_line(reps, ["sex", "_b"], "x", "y").checkpoint()
    base = lines.where(F.col("_b") < 0).select("sex", F.col("x_min").alias("lo"), F.col("x_max").alias("hi"),
                                              F.col("slope").alias("_fs"), F.col("intercept").alias("_fi"))
    grid = base.select("sex", "lo", "hi", "_fs", "_fi",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")) \
               .withColumn("x", F.col("lo") + F.col("point").cast("double") * (F.col("hi") - F.col("lo")) / (points - 1))
    boot = lines.where(F.col("_b") >= 0).select("sex", "slope", "intercept")
    curves = grid.join(boot, "sex").withColumn("yb", F.col("intercept") + F.col("slope") * F.col("x"))
    band = curves.groupBy("sex", "point", "x", "_fs", "_fi").agg(
        F.percentile("yb", 0.025).alias("lower"), F.percentile("yb", 0.975).alias("upper"),
        F.count("yb").alias("replicates"))
    return band.select("sex", F.col("point").cast("int"), "x", (F.col("_fi") + F.col("_fs") * F.col("x")).alias("fit"),
                       "lower", "upper", "replicates")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what some jobs return, over the raw tables as views.

_SEX = "CASE WHEN upper(trim(sex)) IN ('F', 'M') THEN upper(trim(sex)) END"

PROFILE_SQL = describe_sql("SELECT * FROM pupils", PUPIL_MEASURES)

HEIGHT_WEIGHT_HEATMAP_SQL = heatmap_sql("SELECT * FROM pupils", "height", "weight", 10, 10)

TREND_BY_SEX_SQL = f"""
WITH p AS (SELECT {_SEX} AS sex, height AS x, weight AS y FROM pupils
           WHERE height IS NOT NULL AND NOT isnan(height) AND weight IS NOT NULL AND NOT isnan(weight))
SELECT sex, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN
            CASE WHEN var_pop(y) = 0 THEN 1.0 ELSE power(corr(x, y), 2) END END AS r2
FROM p WHERE sex IS NOT NULL GROUP BY sex
"""

HEIGHT_HISTOGRAM_SQL = """
WITH v AS (SELECT height AS v FROM pupils WHERE height IS NOT NULL AND NOT isnan(height)),
s AS (SELECT count(*) AS m, min(v) AS lo, max(v) AS hi, avg(v) AS mean, stddev_samp(v) AS sd FROM v),
k AS (SELECT *, CASE WHEN lo = hi THEN 1 ELSE CAST(ceil(log2(m)) AS INTEGER) + 1 END AS k FROM s),
w AS (SELECT *, CASE WHEN lo = hi THEN 0.0 ELSE (hi - lo) / k END AS w FROM k),
b AS (SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(k, floor((v - lo) / w) + 1) END AS INTEGER) AS bin
      FROM v, w),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS blo,
             CASE WHEN w = 0 THEN hi ELSE lo + i * w END AS bhi, m, w, mean, sd
      FROM w, range(1, (SELECT k FROM w) + 1) t(i))
SELECT g.bin, blo AS lo, bhi AS hi, (blo + bhi) / 2 AS mid, coalesce(cnt, 0) AS count,
       100.0 * coalesce(cnt, 0) / m AS percent,
       CASE WHEN sd > 0 THEN m * w * exp(-0.5 * power(((blo + bhi) / 2 - mean) / sd, 2)) / (sd * sqrt(2 * pi())) END
         AS normal_count
FROM g LEFT JOIN c ON g.bin = c.bin
"""

HEIGHT_HISTOGRAM_BY_SEX_SQL = f"""
WITH v AS (SELECT {_SEX} AS sex, height AS v FROM pupils WHERE height IS NOT NULL AND NOT isnan(height)),
s AS (SELECT sex, count(*) AS m, min(v) AS lo, max(v) AS hi FROM v WHERE sex IS NOT NULL GROUP BY sex),
w AS (SELECT *, CASE WHEN lo = hi THEN 1 ELSE 10 END AS k,
             CASE WHEN lo = hi THEN 0.0 ELSE (hi - lo) / 10 END AS w FROM s),
b AS (SELECT v.sex, CAST(CASE WHEN w = 0 THEN 1 ELSE least(k, floor((v - lo) / w) + 1) END AS INTEGER) AS bin
      FROM v JOIN w ON v.sex = w.sex),
c AS (SELECT sex, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT sex, CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS blo,
             CASE WHEN w = 0 THEN hi ELSE lo + i * w END AS bhi, m FROM w, range(1, 11) t(i) WHERE i <= k)
SELECT g.sex, g.bin, blo AS lo, bhi AS hi, coalesce(cnt, 0) AS count, 100.0 * coalesce(cnt, 0) / m AS percent
FROM g LEFT JOIN c ON g.sex = c.sex AND g.bin = c.bin
"""

NAME_MEASURES_SQL = """
SELECT pupil_id, CAST(strlen(name) AS INTEGER) AS bl, CAST(length(name) AS INTEGER) AS ul,
       CAST((length(name) - length(ltrim(name, ' '))) + (length(name) - length(rtrim(name, ' '))) AS INTEGER) AS blanks
FROM pupils
"""

ALL_PUPILS_SQL = "SELECT * FROM pupils"

HEIGHT_UNIT_SUSPECTS_SQL = f"""
SELECT pupil_id, height, height / 2.54 AS height_in FROM pupils
WHERE height IS NOT NULL AND NOT isnan(height) AND height > {CM_THRESHOLD}
"""

ALL_PUPILS_NAN_AS_NULL_SQL = """
SELECT pupil_id, name, sex, CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
       CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
       CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight, measured_at
FROM pupils
"""
