"""Keep a glyph map up to date: collect new entries from captured files, vote on them, and compare maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_captures(files: DataFrame, path: str = "path", at: str = "modified_at", file_id: str = "file_id") -> DataFrame:
    """Of files captured more than once, the latest: largest ``at``, then largest ``file_id``.

    The choice needs ids only; the texts are then read for the chosen files.
    """
    latest = files.groupBy(path).agg(F.max(F.struct(at, file_id)).alias("_last")).select(F.col(f"_last.{file_id}").alias(file_id))
    return files.join(latest, file_id, "left_semi")


def voted_map(pairs: DataFrame) -> DataFrame:
    """One glyph per (kind, ascii) from ``pairs(file_id, line_no, kind, ascii, utf8)``: ``(kind, ascii, utf8, n_files)``.

    Each file has one vote per key, its first line's. Ties go to the smallest glyph by code point.
    """
    votes = pairs.groupBy("kind", "ascii", "file_id").agg(F.min(F.struct("line_no", "utf8"))["utf8"].alias("utf8"))
    counts = votes.groupBy("kind", "ascii", "utf8").agg(F.count(F.lit(1)).alias("n_files"))
    best = counts.groupBy("kind", "ascii").agg(F.min(F.struct((-F.col("n_files")).alias("votes"), "utf8")).alias("_best"))
    return best.select("kind", "ascii", F.col("_best.utf8").alias("utf8"), (-F.col("_best.votes")).alias("n_files"))


def compare_maps(new: DataFrame, loaded: DataFrame) -> DataFrame:
    """How ``new(kind, ascii, utf8, n_files)`` differs from ``loaded(kind, ascii, utf8)``, a row per key of either.

    ``(kind, ascii, new_utf8, n_files, loaded_utf8, status)``; status is ``added``, ``removed``, ``same`` or ``changed``.
    """
    left = new.select("kind", "ascii", F.col("utf8").alias("new_utf8"), "n_files")
    right = loaded.select("kind", "ascii", F.col("utf8").alias("loaded_utf8"), F.lit(True).alias("_loaded"))
    status = (F.when(F.col("_loaded").isNull(), "added").when(F.col("n_files").isNull(), "removed")
              .when(F.col("new_utf8") == F.col("loaded_utf8"), "same").otherwise("changed"))
    return left.join(right, ["kind", "ascii"], "full").select(
        "kind", "ascii", "new_utf8", F.coalesce("n_files", F.lit(0)).alias("n_files"), "loaded_utf8", status.alias("status"))
