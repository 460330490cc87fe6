"""Find and mask secrets: known forms by pattern, unknown ones by a battery of randomness tests.

Everything here is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.expressions import LOWER, UPPER, blocks_of, let, running
from tabulo.llm.stages import stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

DISCOVERY_RATE = 0.05
LEAST_P = 0.01

_DIGITS = "0123456789"
_ALPHABETS = {"hex": _DIGITS + "abcdef", "upper hex": _DIGITS + "ABCDEF", "base32": UPPER + "234567",
              "base64": UPPER + LOWER + _DIGITS + "+/"}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in the whole text of ``docs(doc_id, text)``.

    Returns one row per document: ``doc_id``, ``base`` and ``spans`` (arrays of start, kind_no, end, kind;
    code points, end exclusive, sorted) and ``text_key`` (the text's MD5, to join on).

    ``base`` holds the known forms: values assigned to names such as ``password``, access keys, long hex
    digests. ``spans`` adds other tokens of 20 or more characters that look random. Each distinct token is
    tested once: its encoding (hex, base32 or base64) is inferred from its characters; chi-squared
    uniformity over that alphabet, runs above and below its middle and serial correlation give one p-value
    for "these characters are random". Per encoding and length class, Benjamini-Hochberg picks the tokens
    that are not random, so that at most 5% of those dismissed are; what it leaves, with a p-value of at
    least 0.01, is a secret. The control uses counts of p-values over all tokens, never a sorted list.

    NULL and empty texts have no secrets. Decimal numbers never count as random. Repeated rows are
    judged alike, each on its own. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select(
        "doc_id", F.md5(text).alias("text_key"),
        F.array_sort(F.concat(_spans(text, ASSIGN, 0, 6), _spans(text, ACCESS, 1), _spans(text, HEX, 2))).alias("base"),
        _tokens(text).alias("tokens")), "secret-candidates")
    tokens = found.select("text_key", F.explode("tokens").alias("at")).distinct()
    random = _random_tokens(tokens.select("at.token").distinct())
    known = found.select("text_key", F.explode("base").alias("s")).select("text_key", "s.start", "s.end", F.lit(True).alias("known")).distinct()
    places = tokens.select("text_key", "at.*").join(random, "token").select("text_key", "start", "end", F.lit(False).alias("known"))
    added = stored(_apart(places.unionByName(known)).groupBy("text_key").agg(
        F.collect_list(F.struct("start", F.lit(3).alias("kind_no"), "end", F.lit(KINDS[3]).alias("kind"))).alias("added")), "random-tokens")
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return found.join(added, "text_key", "left").select("doc_id", "base", spans.alias("spans"), "text_key")


def _apart(places: DataFrame) -> DataFrame:
    """The places of each text that are not ``known`` and overlap no known one; sorted passes over the text's places, no pairs."""
    text = Window.partitionBy("text_key")
    known_end = F.max(F.when(F.col("known"), F.col("end"))).over(text.orderBy("start"))
    known_start = F.min(F.when(F.col("known"), F.col("start"))).over(text.orderBy(F.desc("start")))
    return places.select("*", known_end.alias("known_end"), known_start.alias("known_start")).where(
        "NOT known AND coalesce(known_end <= start, true) AND coalesce(known_start >= end, true)")


def mask(text: Column, spans: Column, label: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``label``; overlapping spans become one. ``spans`` are sorted by start."""
    def cut(block: Column) -> Column:
        first, last = F.get(block, F.lit(0)).since, F.element_at(block, -1).start
        return let(F.substring(text, first + 1, last - first), lambda piece: F.transform(
            block, lambda s: F.substring(piece, s.since - first + 1, s.start - s.since)))

    def masked(since: Column) -> Column:
        gaps = F.filter(F.zip_with(spans, since, lambda s, at: F.struct(at.alias("since"), s.start.alias("start"))), lambda s: s.since <= s.start)
        end = F.greatest(F.array_max(F.transform(spans, lambda s: s.end)), F.lit(0))
        # Blocks of gaps are cut out first, so that no gap is searched for from the text's start.
        pieces = F.flatten(F.transform(blocks_of(gaps), cut))
        return F.array_join(F.concat(pieces, F.array(F.substring(text, end + 1, F.length(text)))), label)
    return F.when(F.size(spans) == 0, text).otherwise(let(running(F.transform(spans, lambda s: s.end), lambda a, b: F.greatest(a, b)), masked))


def _located(text: Column, pattern: str, value_group: int) -> Column:
    """Matches of ``pattern`` as an array of (start, end, value)."""
    whole = F.lit(rf"(?s)(.*?)({pattern}|\z)")
    parts = F.arrays_zip(*[F.regexp_extract_all(text, whole, F.lit(group)).alias(name)
                           for group, name in ((1, "gap"), (2, "match"), (value_group, "value"))])

    def placed(found: Column) -> Column:
        before = running(F.transform(found, lambda p: F.length(p["gap"]) + F.length(p["match"])), lambda a, b: a + b)
        places = F.zip_with(found, before, lambda p, at: F.struct(
            (at + F.length(p["gap"])).alias("start"), (at + F.length(p["gap"]) + F.length(p["match"])).alias("end"), p["value"].alias("value")))
        return F.filter(places, lambda m: m.start < m.end)
    return let(parts, placed)


def _spans(text: Column, pattern: str, kind: int, least_value: int = 0) -> Column:
    """Spans of one kind; only texts with a match at all are searched for places."""
    located = F.filter(_located(text, pattern, 3 if least_value else 2), lambda m: F.length(m.value) >= least_value)
    spans = F.transform(located, lambda m: F.struct(m.start.alias("start"), F.lit(kind).alias("kind_no"), m.end.alias("end"),
                                                    F.lit(KINDS[kind]).alias("kind")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string>>"))


def _tokens(text: Column) -> Column:
    found = F.transform(_located(text, TOKEN, 2), lambda m: F.struct(m.start.alias("start"), m.end.alias("end"), m.value.alias("token")))
    return F.when(text.rlike(TOKEN), found).otherwise(F.array().cast("array<struct<start:int,end:int,token:string>>"))


def _random_tokens(tokens: DataFrame) -> DataFrame:
    """The tokens that pass as random characters of their encoding."""
    symbols = F.rtrim(F.translate("token", "-_", "+/"), F.lit("="))
    encoding = F.when(F.col("symbols").rlike("^[0-9]*$"), None).when(F.col("symbols").rlike("^[0-9a-f]+$"), "hex").when(
        F.col("symbols").rlike("^[0-9A-F]+$"), "upper hex").when(F.col("symbols").rlike("^[A-Z2-7]+$"), "base32").otherwise("base64")
    tested = tokens.withColumn("symbols", symbols).withColumn("encoding", encoding).where("encoding IS NOT NULL AND length(symbols) > 2")
    p = None
    for name, alphabet in _ALPHABETS.items():
        own = F.col("encoding") == name
        p = p.when(own, _p_value(F.col("symbols"), alphabet)) if p is not None else F.when(own, _p_value(F.col("symbols"), alphabet))
    tested = stored(tested.select("token", "encoding", F.floor(F.log2(F.length("symbols"))).alias("size_class"), p.alias("p"))
                    .withColumn("bin", F.floor(-4 * F.log2(F.greatest("p", F.lit(1e-60))))), "tested-tokens")
    counts = tested.groupBy("encoding", "size_class", "bin").count()
    by_class = Window.partitionBy("encoding", "size_class")
    below = F.sum("count").over(by_class.orderBy(F.desc("bin")))
    total = F.sum("count").over(by_class)
    dismissed = stored(counts.select("encoding", "size_class", "bin", below.alias("below"), total.alias("total"))
                       .where(F.pow(F.lit(2.0), -F.col("bin") / 4) * F.col("total") <= DISCOVERY_RATE * F.col("below"))
                       .groupBy("encoding", "size_class").agg(F.min("bin").alias("from_bin")), "dismissed-bins")
    return tested.join(dismissed, ["encoding", "size_class"], "left").where(
        (F.col("p") >= LEAST_P) & (F.col("from_bin").isNull() | (F.col("bin") < F.col("from_bin")))).select("token")


def _p_value(symbols: Column, alphabet: str) -> Column:
    """The smallest p-value of three tests that ``symbols`` are drawn evenly and independently, times three."""
    k, n = len(alphabet), F.length(symbols)
    counts = F.transform(F.split(F.lit(alphabet), ""), lambda s: F.when(s == "", 0.0).otherwise(
        F.pow((n - F.length(F.replace(symbols, s, F.lit("")))).cast("double"), F.lit(2.0))))
    chi = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b) * k / n - n
    freedom = 2 / (9 * (k - 1))
    uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - (1 - freedom)) / freedom ** 0.5
    halves = F.translate(symbols, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    runs = (F.regexp_count(halves, F.lit("0+|1+")) - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    codes = F.transform(F.split(symbols, ""), lambda s: F.instr(F.lit(alphabet), s) - (k + 1) / 2)
    products = let(codes, lambda c: F.zip_with(F.slice(c, 1, n - 1), F.slice(c, 2, n - 1), lambda a, b: a * b))
    serial = F.aggregate(products, F.lit(0.0), lambda a, b: a + b) / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 3 * F.least(_tail(uniform), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial))))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation good to 0.0002."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the known forms, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[count(kind) for kind in KINDS[:3]], F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
