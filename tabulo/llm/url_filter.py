"""Allow or block URLs: rules first, gradient-boosted trees on lexical features for the rest.

Everything here is Spark SQL functions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.expressions import ascii_lower, let
from tabulo.llm.stages import stored

FIT_ROWS = 20_000
TREES, DEPTH = 15, 4

FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "host_labels",
            "suffix_blocked", "suffix_share", "domain_blocked", "domain_share")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, for paths with a given start: ``example.com/en/``."""

    verdict: str
    place: str

    def fits(self) -> Column:
        host, slash, path = self.place.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)


RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
         Rule("block", "net/es/"), Rule("block", "net/fr/"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Judge the ``url`` of every row: adds ``host``, ``path``, ``rule``, ``verdict`` and ``p_block``.

    The longest rule that fits decides (``rule`` names it). URLs that a rule decides are the labelled
    examples: trees are fitted on about ``fit_rows`` distinct ones, picked by hash, and judge the URLs
    that no rule fits (``p_block`` is their probability to be blocked, NULL where a rule decided). Other columns
    are kept as they are, whatever their names; columns named like a result are replaced.

    Features are length, path depth, digit ratio, character entropy, counts of parameters, hyphens and
    host labels, and how often the host's last label and last two labels are blocked and occur. For an
    example these shares come from the other half of the examples, so the fit can't learn its own labels from them.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    both host and path are empty for NULL and for URLs without ``://``. If no rule decides any URL, or all
    decide alike, that verdict (or ``allow``) holds for the rest. Repeated rows are judged alike.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "p_block")
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    parsed = pages.withColumns({"host": ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)),
                                "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})
    longest = sorted(rules, key=lambda r: -len(r.place))
    ruled = parsed.withColumns({"rule": F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(), r.place) for r in longest])})
    by_rule = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("rule") == r.place, r.verdict) for r in longest])
    ruled = ruled.withColumn("verdict", by_rule)
    examples = stored(_sample(ruled.where("verdict IS NOT NULL").select("url", "host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
                              .distinct(), fit_rows), "labelled-urls")
    labels = [r[0] for r in examples.select("label").distinct().collect()]
    if len(labels) < 2:
        only = "block" if labels == [1.0] else "allow"
        return ruled.withColumns({"verdict": F.coalesce("verdict", F.lit(only)), "p_block": F.lit(None).cast("double")})
    half = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))
    first, second = (_featured(examples.where(half == side), _suffix_shares(examples.where(half != side))) for side in (0, 1))
    assemble = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="f_all")
    fit_on = stored(first.unionByName(second).select("label", *[f"f_{name}" for name in FEATURES]), "url-features")
    trees = GBTClassifier(labelCol="label", featuresCol="f_all", maxIter=TREES, maxDepth=DEPTH, seed=1,
                          predictionCol="f_class").fit(assemble.transform(fit_on)).setRawPredictionCol("f_raw").setProbabilityCol("f_probability")
    # The row travels in one column, so that no feature can take the place of a column with its name.
    open_rows = ruled.where("verdict IS NULL").select(F.struct(*[F.col(f"`{c}`") for c in ruled.columns]).alias("row"), "url", "host", "path")
    judged = trees.transform(assemble.transform(_featured(open_rows, _suffix_shares(examples))))
    p_block = vector_to_array("f_probability")[1]
    judged = judged.select("row.*", p_block.alias("p_block")).withColumn("verdict", F.when(F.col("p_block") >= 0.5, "block").otherwise("allow"))
    columns = [*[f"`{c}`" for c in ruled.columns], "p_block"]
    return ruled.where("verdict IS NOT NULL").withColumn("p_block", F.lit(None).cast("double")).select(columns).unionByName(judged.select(columns))


def _sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows, the same in every run; all of them if there are no more."""
    share = size / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000)


def _last(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def _suffix_shares(examples: DataFrame) -> list[DataFrame]:
    return [stored(_shares(examples, key, name), f"{name}-shares") for key, name in ((_last(1), "suffix"), (_last(2), "domain"))]


def _shares(examples: DataFrame, key: Column, name: str) -> DataFrame:
    """Per suffix: the share of blocked examples, drawn towards one half, and the suffix's own share (log)."""
    return examples.groupBy(key.alias(f"f_{name}")).agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias(f"f_{name}_blocked"), F.log1p(F.count("*")).alias(f"f_{name}_share"))


def _featured(rows: DataFrame, suffixes: list[DataFrame]) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    entropy = let(F.lower(url), lambda u: F.aggregate(
        F.array_distinct(F.split(u, "")), F.lit(0.0), lambda total, c: let(
            F.when(c == "", 0.0).otherwise((F.length(u) - F.length(F.replace(u, c, F.lit("")))) / size),
            lambda share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0))))
    rows = rows.withColumns({
        "f_length": size, "f_depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "f_digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size, "f_entropy": entropy,
        "f_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "f_hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "f_host_labels": F.size(F.split("host", "[.]")).cast("double"), "f_suffix": _last(1), "f_domain": _last(2)})
    for shares, name in zip(suffixes, ("suffix", "domain"), strict=True):
        rows = rows.join(shares, f"f_{name}", "left").fillna({f"f_{name}_blocked": 0.5, f"f_{name}_share": 0.0})
    return rows


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "p_block")
