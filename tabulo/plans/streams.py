"""Streaming jobs run to completion over the files present now (``availableNow``).

On a cluster the same queries run continuously; here each job processes what has
arrived, commits, and returns the sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulo.plans.scripts import DISPLAY_PATTERN
from tabulo.session import fresh_dir
from tabulo.streaming import runs, scripts


def car_runs_stream_dedupe(spark: SparkSession, base_dir: str, work: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream car runs, append each distinct run once to a table, resuming from a checkpoint."""
    work = work or fresh_dir(spark, "streams", "car_runs_dedupe")
    q = runs.stream_dedupe(runs.read_runs_stream(spark, base_dir, max_files_per_trigger=max_files_per_trigger),
                           f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return runs.read_sink(spark, f"{work}/table")


def model_mileage_stream(spark: SparkSession, base_dir: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-model run counts and mean mileage kept as streaming state."""
    work = work or fresh_dir(spark, "streams", "model_mileage")
    q = runs.model_mileage_state(runs.read_runs_stream(spark, base_dir, max_files_per_trigger=max_files_per_trigger),
                                 f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return runs.current_model_mileage(spark, f"{work}/state")


def script_grep_stream(spark: SparkSession, base_dir: str, work: str | None = None,
                       pattern: str = DISPLAY_PATTERN, max_files_per_trigger: int | None = None) -> DataFrame:
    """Matching lines of newly captured scripts, each appended once."""
    work = work or fresh_dir(spark, "streams", "script_grep")
    q = scripts.stream_grep(scripts.read_scripts_stream(spark, base_dir, max_files_per_trigger=max_files_per_trigger),
                            pattern, f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return scripts.read_matches(spark, f"{work}/table")
