"""Run validation with quarantine, and idempotent merges of new batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.numeric import present
from tabulo.operators.dedupe import distinct_by

def run_checks() -> list[tuple[str, Column]]:
    """Checks of a usable mileage run, in order; the reason names the first that fails."""
    return [
        ("mpg_missing", ~present("mpg")),
        ("wt_missing", ~present("wt")),
        ("hp_missing", ~present("hp")),
        ("am_missing", ~present("am")),
        ("mpg_not_positive", F.col("mpg") <= 0),
        ("wt_not_positive", F.col("wt") <= 0),
        ("hp_not_positive", F.col("hp") <= 0),
        ("am_not_binary", ~F.col("am").isin(0.0, 1.0)),
    ]


def first_failed(checks: list[tuple[str, Column]] | None = None) -> Column:
    """Name of the first failing check, NULL when all pass."""
    expr = None
    for name, failed in checks or run_checks():
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def flag_runs(runs: DataFrame, checks: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``reason`` (first failed check or NULL)."""
    return runs.withColumn("reason", first_failed(checks))


def new_rows(batch: DataFrame, target: DataFrame, key: str = "run_id") -> DataFrame:
    """Rows of ``batch`` (one per key) whose key is not yet in ``target``."""
    return distinct_by(batch, key).join(target.select(key), key, "left_anti")


def merge_new(spark: SparkSession, batch: DataFrame, table: str, key: str = "run_id") -> int:
    """Insert the runs of ``batch`` not yet in ``table``; present runs are left as they are.

    Re-merging a batch (after a stop, say) inserts nothing. The table is bucketed by
    ``key``, so the anti-join reads it without a shuffle. Returns the rows inserted.
    """
    target = spark.table(table)
    fresh = new_rows(batch.select(*target.columns), target, key)
    fresh = fresh.select(*target.columns)
    before = target.count()
    fresh.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).count() - before
