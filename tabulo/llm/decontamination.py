"""Find benchmark passages in documents by winnowed fingerprints, in Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.expressions import ascii_lower, indexes, let, split_words
from tabulo.llm.stages import growing, stored

WINDOW_WORDS = 10
GRAM_WORDS = 5

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of ``docs(doc_id, text)`` that lie in a 10-word window of ``benchmark(item_id, text)``.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared
    window), ``n_items`` (items with such windows), ``items_sha256`` (of their ids, sorted as
    strings and joined by commas), ``contaminated`` (``n_hit > 0``), ``item_ids`` and ``text_key``
    (the text's MD5, to join on). Words are runs of digits, letters and non-ASCII characters, A-Z as a-z.

    * Of every 6 consecutive 5-word hashes the smallest is kept, so any 10 shared words share a
      kept hash. Only kept hashes of documents are joined with those of the items.
    * Hashes are taken of upper-cased text, which costs less than changing A-Z alone and can only add
      matches; the comparison of windows that follows is exact.
    * Documents with a match are read again: each match is extended to the 10-word windows around
      it, and these are compared with the items' windows word by word.
    * An item of fewer than 10 words is one window; documents then add hashes of that length.

    The benchmark is joined, never collected; Spark broadcasts it only while it is small. NULL and
    blank texts have no words and match nothing. Items without an id count in ``n_hit`` only.
    Repeated rows are judged alike, each on its own. Other columns are ignored.
    """
    words, folded = (split_words(t, _SEPARATORS) for t in (ascii_lower("text"), F.upper("text")))
    items = stored(benchmark.select("item_id", words.alias("words"), folded.alias("folded")).where("size(words) > 0"), "items")
    short = [r[0] for r in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW_WORDS).distinct().collect()]
    wanted = stored(items.select(F.explode(_fingerprints(F.col("folded"), short)).alias("print")).distinct(), "item-prints")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))
    prints = stored(docs.select("doc_id", "text_key", let(folded, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _fingerprints(w, short).alias("prints"))).alias("found"))
        .select("doc_id", "text_key", "found.*"), "document-prints")
    matched = stored(prints.select("text_key", F.explode("prints").alias("print")).join(wanted, "print")
                     .groupBy("text_key").agg(F.collect_set("print").alias("matches")), "matches")
    windows = docs.join(growing(matched), "text_key").select("text_key", F.explode(let(words, lambda w: _around(
        w, folded, F.col("matches"), short))).alias("at"))
    item_windows = stored(items.select("item_id", F.explode(_item_windows(F.col("words"))).alias("window")).distinct(), "item-windows")
    spans = windows.select("text_key", "at.*").join(item_windows, "window").groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hits = stored(spans.select("text_key", "item_ids", _covered(F.col("spans")).alias("n_hit")), "hits")
    none = F.array().cast("array<string>")
    return prints.drop("prints").join(hits, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("item_ids", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("item_ids", none), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), F.coalesce("item_ids", none).alias("item_ids"), "text_key")


def _grams(words: Column, size: int) -> Column:
    """A hash of every run of ``size`` words; runs of other lengths hash differently."""
    return let(F.transform(words, lambda w: F.hash(w)), lambda codes: F.transform(
        indexes(0, F.size(codes) - size), lambda i: F.hash(F.lit(size), *[F.get(codes, i + k) for k in range(size)])))


def _fingerprints(words: Column, short: list[int]) -> Column:
    """The smallest hash in every window of grams, and all hashes of the short lengths asked for."""
    span = WINDOW_WORDS - GRAM_WORDS
    kept = let(_grams(words, GRAM_WORDS), lambda grams: F.transform(
        indexes(0, F.size(grams) - span - 1), lambda i: F.least(*[F.get(grams, i + k) for k in range(span + 1)])))
    return F.array_distinct(F.concat(kept, *[_grams(words, size) for size in short]))


def _around(words: Column, folded: Column, matches: Column, short: list[int]) -> Column:
    """The windows (first word, end, text) of a document that hold a matching gram."""
    def places(size: int) -> Column:
        return let(_grams(folded, size), lambda grams: F.filter(
            indexes(0, F.size(grams) - 1), lambda i: F.array_contains(matches, F.get(grams, i))))

    def windows(starts: Column, size: int) -> Column:
        return F.transform(starts, lambda s: F.struct(s.alias("start"), (s + size).alias("end"), _joined(words, s, size).alias("window")))
    starts = F.array_distinct(F.flatten(F.transform(places(GRAM_WORDS), lambda i: indexes(
        F.greatest(i - (WINDOW_WORDS - GRAM_WORDS), F.lit(0)), F.least(i, F.size(words) - WINDOW_WORDS)))))
    return F.concat(windows(starts, WINDOW_WORDS), *[windows(places(size), size) for size in short])


def _item_windows(words: Column) -> Column:
    return F.when(F.size(words) < WINDOW_WORDS, F.array(F.array_join(words, " "))).otherwise(
        F.transform(indexes(0, F.size(words) - WINDOW_WORDS), lambda i: _joined(words, i, WINDOW_WORDS)))


def _joined(words: Column, start: Column, size: int) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def _covered(spans: Column) -> Column:
    """How many words sorted spans cover together."""
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda seen, s: F.struct(
        (seen.n + F.greatest(s.end - F.greatest(s.start, seen.upto), F.lit(0))).alias("n"),
        F.greatest(s.end, seen.upto).alias("upto")), lambda seen: seen.n)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
