"""Exact, repeatable train/test splits.

Rows are ranked by ``md5('<seed>:<key>')`` (ties by key) and the first
``floor(fraction * n)`` are the sample. The rank is a pure function of the key, so
the split does not depend on partitioning or row order.

A global sort would funnel every key through one ordering. Instead the hash's
two leading hex digits form 256 buckets: one aggregate counts keys per bucket (256
small rows reach the Spark driver), whole buckets below the cut are in, and the boundary
bucket alone is split again by its next two digits, and so on, until it is small
enough to order directly to find the exact last key. Each level is one pass; a
billion keys need about four. The result is a threshold
``(hash, key)``; the sample and its complement are then plain filters against it,
with no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = 2
_SMALL_BUCKET = 50_000


def rank_hash(key: str | Column, seed: int | str = 42) -> Column:
    """Lower-case hex MD5 of ``'<seed>:'`` followed by the key in decimal."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


@dataclass(frozen=True)
class SplitCut:
    """The last sampled ``(hash, key)``; ``None`` when the sample is empty."""

    n: int
    k: int
    last_hash: str | None
    last_key: object | None

    def in_sample(self, key: str = "run_id", seed: int | str = 42) -> Column:
        if self.k == 0:
            return F.lit(False)
        h = rank_hash(key, seed)
        return (h < F.lit(self.last_hash)) | ((h == F.lit(self.last_hash)) & (F.col(key) <= F.lit(self.last_key)))


def find_cut(df: DataFrame, key: str = "run_id", fraction: float = 0.7, seed: int | str = 42,
             unique: bool = False) -> SplitCut:
    """Locate the exact cut of a ``fraction`` sample of the distinct keys of ``df``.

    ``unique=True`` states that ``df`` already holds each key once, which saves the
    distinct aggregate (and its shuffle).
    """
    keys = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    keys = keys if unique else keys.distinct()
    hashed = keys.select("_k", rank_hash("_k", seed).alias("_h"))
    prefix_len, prefix = _DIGITS, ""
    counts = _bucket_counts(hashed, prefix, prefix_len)
    n = sum(c for _, c in counts)
    k = int(math.floor(fraction * n))
    if k == 0:
        return SplitCut(n, 0, None, None)
    need = k
    while True:
        before = 0
        for bucket, c in counts:
            if before + c >= need:
                break
            before += c
        need -= before
        inside = hashed.where(F.substring("_h", 1, prefix_len) == bucket)
        if c <= _SMALL_BUCKET or prefix_len >= 32:
            row = inside.orderBy("_h", "_k").offset(need - 1).limit(1).collect()[0]
            return SplitCut(n, k, row["_h"], row["_k"])
        prefix = bucket
        prefix_len = min(32, prefix_len + _DIGITS)
        counts = _bucket_counts(inside, prefix, prefix_len)


def _bucket_counts(hashed: DataFrame, prefix: str, prefix_len: int) -> list[tuple[str, int]]:
    rows = (hashed.groupBy(F.substring("_h", 1, prefix_len).alias("b"))
                  .count().collect())
    return sorted((r["b"], r["count"]) for r in rows)


def train_test_split(df: DataFrame, key: str = "run_id", fraction: float = 0.7,
                     seed: int | str = 42) -> tuple[DataFrame, DataFrame]:
    """The exact sample of ``df`` and its complement (``df`` must have one row per key)."""
    cut = find_cut(df, key, fraction, seed)
    inside = cut.in_sample(key, seed)
    return df.where(inside), df.where(~inside)


def sample_exact(df: DataFrame, key: str = "run_id", fraction: float = 0.7,
                 seed: int | str = 42) -> DataFrame:
    """Exactly ``floor(fraction * n)`` rows of ``df``, chosen by the seeded key hash."""
    return train_test_split(df, key, fraction, seed)[0]


def complement(df: DataFrame, key: str = "run_id", fraction: float = 0.7,
               seed: int | str = 42) -> DataFrame:
    """The rows of ``df`` not in ``sample_exact`` with the same arguments."""
    return train_test_split(df, key, fraction, seed)[1]
