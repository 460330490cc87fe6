"""Keep each keyed record once.

Copies of one record share the key and all values, so any copy can stand for the
record. Rows are dealt out by key first and aggregated after that. Keeping text columns
needs a sort, and repeated keys are few: aggregating before the shuffle as well would sort,
and spill, the whole table once more to save next to nothing. A key holds at most its few
copies, so no task receives a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, key: str = "run_id") -> DataFrame:
    """One row per distinct ``key``."""
    return df.repartition(F.col(key)).dropDuplicates([key])


def merge_reentries(df: DataFrame, key: str, count_col: str = "n_entries") -> tuple[DataFrame, DataFrame]:
    """Merge records that were entered again under a new ``key``: the merged records and the replaced keys.

    Rows that agree in every other column are one record; NULL equals NULL and NaN equals NaN. The smallest key stays.
    Returns ``(key, other columns, count_col)`` and ``(key, kept_<key>)``, a row per key that was replaced.
    """
    others = [c for c in df.columns if c != key]
    entries = df.select(key, F.struct(*others).alias("_record"))
    merged = entries.groupBy("_record").agg(F.min(key).alias(key), F.count(F.lit(1)).alias(count_col))
    repeated = merged.where(F.col(count_col) > 1).select("_record", F.col(key).alias(f"kept_{key}"))
    replaced = entries.join(repeated, "_record").where(F.col(key) != F.col(f"kept_{key}")).select(key, f"kept_{key}")
    return merged.select(key, *[F.col("_record")[c].alias(c) for c in others], count_col), replaced


def with_copy_count(df: DataFrame, key: str = "run_id", count_col: str = "copies") -> DataFrame:
    """One row per distinct ``key`` with all columns and the number of rows that carried it."""
    others = [c for c in df.columns if c != key]
    return (df.repartition(F.col(key)).groupBy(key)
              .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias(count_col))
              .select(key, *others, count_col))
