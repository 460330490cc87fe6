"""Toxicity by a chain of linear classifiers on the words that tell labelled documents apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulo.llm.stages import stored
from tabulo.llm.textarrays import PUNCTUATION, TextSlice, find_words, span_hashes, text_slices
from tabulo.session import ship_package

FIT_ROWS = 20_000
FEATURES = 300
FOLDS = 5
STEMS = (5, 7)
LEAST_DOCS = 2
BARS = (3.0, 4.0, 5.0, 6.0, 9.0, float("inf"))


@dataclass(frozen=True)
class ToxicityChain:
    """Linear models for ``categories`` in order; model ``i`` also sees the probabilities of those before it."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """Probability of each category for rows of feature indicators; NaN if no labelled document taught the chain."""
        if not self.weights:
            return np.full((len(present), len(self.categories)), np.nan)
        columns = present
        for weights in self.weights:
            columns = np.column_stack([columns, _predict(columns, weights)])
        return columns[:, present.shape[1]:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], fit_rows: int = FIT_ROWS) -> ToxicityChain:
    """Fit a chain on ``docs(doc_id, text)`` labelled 0 or 1 per category in ``labels(doc_id, ...)``.

    About ``fit_rows`` labelled documents are used, picked by hash of their id. Features are words and the
    first 5 and 7 bytes of words (so that endings don't matter) that 2 labelled documents or more hold. Those stay whose
    share of a category's documents is far enough from what chance would give, at most the 300 furthest. How far is
    enough depends on the labels: a low bar lets in words that a few documents share by accident, a high one shuts out
    rare toxic words. So of several bars, in standard deviations, the one is taken whose words, picked without a fifth of the
    documents, best predict that fifth (log loss over 5 folds). Each later model is trained with probabilities
    that earlier models gave to documents they had not seen (the same folds), as it will get them in use.

    Rows with a NULL label or id are left out, NULL texts are empty. Without labelled rows every probability is NULL.
    """
    ship_package(docs.sparkSession)
    known = labels.select("doc_id", *[F.col(c).cast("double") for c in categories]).dropna().dropDuplicates(["doc_id"])
    share = int(1_000_000 * min(1.0, fit_rows / max(1, known.count())))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    sample = stored(docs.select("doc_id", "text").join(known, "doc_id").select("text", *categories, fold), "toxicity-sample")
    if sample.isEmpty():
        return ToxicityChain(categories, np.zeros(0, dtype=np.int64), ())
    best = _best_features(sample, categories)
    candidates = np.unique(np.concatenate([codes for codes, _ in best]))
    rows = sample.mapInArrow(_indicators(candidates, categories), "present array<int>, fold bigint, labels array<double>").collect()
    present = np.zeros((len(rows), len(candidates)), dtype=bool)
    for i, row in enumerate(rows):
        present[i, row["present"]] = True
    truth = np.array([r["labels"] for r in rows]).reshape(len(rows), len(categories))
    fold, weights = np.array([r["fold"] for r in rows]), []
    codes, scores = best[FOLDS]
    features = np.sort(codes[scores >= _best_bar(present, truth, fold, [(np.searchsorted(candidates, c), s) for c, s in best[:FOLDS]])])
    columns = present[:, np.searchsorted(candidates, features)].astype(float)
    for i in range(len(categories)):
        weights.append(_fit(columns, truth[:, i]))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS if i < len(categories) - 1 else 0):
            unseen[fold == k] = _predict(columns[fold == k], _fit(columns[fold != k], truth[fold != k, i]))
        columns = np.column_stack([columns, unseen])
    return ToxicityChain(categories, features, tuple(weights))


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add ``p_<category>`` for every category to ``docs``, judged on whole texts; such columns in ``docs`` are replaced."""
    ship_package(docs.sparkSession)
    names = [f"p_{c}" for c in chain.categories]
    docs = docs.drop(*names)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, T.DoubleType()) for name in names)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                owner, place = _present(texts, chain.features)
                present = np.zeros((len(texts), len(chain.features)))
                present[owner, place] = 1
                rows = batch.slice(texts.first, len(texts))
                found = [pa.array(p, from_pandas=True) for p in chain.probabilities(present).T]
                yield pa.RecordBatch.from_arrays([*rows.columns, *found], [*rows.schema.names, *names])
    return docs.mapInArrow(score, schema)


def _best_features(sample: DataFrame, categories: tuple[str, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The furthest features and their scores, furthest first: without the documents of each fold in turn, then over all."""
    marks = ["docs", *(f"c{i}" for i in range(len(categories)))]
    totals = np.zeros((FOLDS + 1, len(marks)))
    for row in sample.groupBy("fold").agg(F.count("*"), *[F.sum(c) for c in categories]).collect():
        totals[row[0]] = row[1:]
    counts = sample.mapInArrow(_feature_counts(categories), f"feature bigint, fold bigint, {', '.join(f'{m} double' for m in marks)}")
    counts = counts.repartition("feature").groupBy("feature").agg(
        *[F.sum(F.when(F.col("fold") != k, F.col(m)).otherwise(0.0)).alias(f"{m}_{k}") for k in range(FOLDS + 1) for m in marks])
    scores = []
    for k in range(FOLDS + 1):
        docs, *positives = totals.sum(axis=0) - totals[k]
        far = [_score(F.col(f"c{i}_{k}"), F.col(f"docs_{k}"), float(positive / max(1, docs))) for i, positive in enumerate(positives)]
        scores.append(F.when(F.col(f"docs_{k}") >= LEAST_DOCS, F.greatest(*far, F.lit(0.0))).otherwise(0.0).alias(f"score_{k}"))
    scored = stored(counts.select("feature", *scores).where(F.greatest(*[f"score_{k}" for k in range(FOLDS + 1)]) >= BARS[0]), "toxicity-words")
    tops = [scored.select(F.lit(k).alias("part"), "feature", F.col(f"score_{k}").alias("score")).where(F.col("score") >= BARS[0])
            .orderBy(F.desc("score"), "feature").limit(FEATURES) for k in range(FOLDS + 1)]
    found = reduce(DataFrame.unionByName, tops).collect()
    return [(np.array([r["feature"] for r in found if r["part"] == k], dtype=np.int64), np.array([r["score"] for r in found if r["part"] == k]))
            for k in range(FOLDS + 1)]


def _best_bar(present: np.ndarray, truth: np.ndarray, fold: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """The bar whose features, picked and weighed without a fold, predict that fold best."""
    losses = np.zeros(len(BARS))
    for k, (places, scores) in enumerate(best):
        unseen, known = fold == k, {}
        for at, bar in enumerate(BARS):
            used = np.sort(places[scores >= bar])
            if len(used) not in known:
                columns = present[:, used].astype(float)
                known[len(used)] = sum(_loss(labels[unseen], _predict(columns[unseen], _fit(columns[~unseen], labels[~unseen]))) for labels in truth.T)
            losses[at] += known[len(used)]
    return BARS[int(losses.argmin())]


def _loss(truth: np.ndarray, p: np.ndarray) -> float:
    return -float(np.log(np.where(truth > 0.5, p, 1 - p)).sum())


def _score(positive: Column, docs: Column, share: float) -> Column:
    """Standard deviations between a feature's positive documents and the number that ``share`` predicts."""
    return F.abs(positive - docs * share) / F.sqrt(F.greatest(docs, F.lit(1.0)) * max(share * (1 - share), 1e-12))


def _codes(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and word starts, and the text of each."""
    words = find_words(texts, PUNCTUATION)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    codes, owners = [span_hashes(texts, words.starts, words.ends)], [owner]
    for size in STEMS:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        codes.append(span_hashes(texts, starts, starts + size) ^ np.uint64(size))
        owners.append(owner[longer])
    return np.concatenate(codes).view(np.int64), np.concatenate(owners)


def _present(texts: TextSlice, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``features`` occur in which text, as (text, feature) pairs."""
    codes, owner = _codes(texts)
    if not len(features):
        return owner[:0], owner[:0]
    place = np.minimum(np.searchsorted(features, codes), len(features) - 1)
    hit = features[place] == codes
    return owner[hit], place[hit]


def _feature_counts(categories: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per slice, feature and fold: how many documents have it, in all and per category."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                codes, owner = _codes(texts)
                order = np.lexsort((owner, codes))
                codes, owner = codes[order], owner[order]
                fresh = np.ones(len(codes), dtype=bool)
                fresh[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
                codes, owner = codes[fresh], owner[fresh]
                folds, *labels = (batch.column(c).to_numpy()[texts.first:texts.first + len(texts)] for c in ("fold", *categories))
                for fold in np.unique(folds):
                    mine = folds[owner] == fold
                    feature, at = np.unique(codes[mine], return_inverse=True)
                    sums = [np.bincount(at, weights=mark[owner[mine]], minlength=len(feature)) for mark in (np.ones(len(texts)), *labels)]
                    yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(np.full(len(feature), fold)), *map(pa.array, sums)],
                                                     ["feature", "fold", "docs", *(f"c{i}" for i in range(len(categories)))])
    return count


def _indicators(features: np.ndarray, categories: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                pairs = np.unique(np.stack(_present(texts, features), axis=1), axis=0).reshape(-1, 2)
                ends = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
                rows = batch.slice(texts.first, len(texts))
                labels = np.stack([rows.column(c).to_numpy() for c in categories], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, pairs[:, 1].astype(np.int32)), rows.column("fold"),
                     pa.ListArray.from_arrays(np.arange(0, labels.size + 1, len(categories), dtype=np.int32), labels.ravel())], ["present", "fold", "labels"])
    return encode


def _predict(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(columns @ weights[1:] + weights[0], -30, 30)))


def _fit(columns: np.ndarray, truth: np.ndarray, penalty: float = 0.1, steps: int = 12) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton steps; the first weight is the intercept."""
    columns = np.column_stack([np.ones(len(columns)), columns])
    weights, ridge = np.zeros(columns.shape[1]), np.full(columns.shape[1], penalty)
    ridge[0] = 1e-3
    for _ in range(steps):
        p = _predict(columns[:, 1:], weights)
        slope = columns.T @ (truth - p) - ridge * weights
        step = np.linalg.solve((columns * (p * (1 - p) + 1e-6)[:, None]).T @ columns + np.diag(ridge), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from a chain over the labelled ones: poor quality, then toxic. Without labels none is toxic."""
    docs, chain = toxicity_chain(spark, base_dir)
    return score_toxicity(docs.select("doc_id", "text"), chain).select(
        "doc_id", "p_poor", "p_toxic", F.coalesce(F.col("p_toxic") >= 0.5, F.lit(False)).alias("toxic"))


def toxicity_chain(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ToxicityChain]:
    """The documents of a folder and the chain fitted on its labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return docs, fit_toxicity(docs, labels, ("poor", "toxic"))
