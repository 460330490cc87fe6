"""Streams over car runs.

``stream_dedupe`` keeps each run once in an append-only Parquet table: the
streaming deduplication keeps one key per run in the state store (no lateness rule,
so late runs are never dropped), and the file sink together with the checkpoint
commits every micro-batch exactly once, so a restart neither repeats nor loses a run.

``model_mileage_state`` keeps per-model counts over distinct runs. Each micro-batch
writes its updated models to a change log, replacing that batch's output if the
batch is replayed after a stop, and periodically a compacted snapshot; the current
result is the latest row per model from the newest snapshot and the log after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.numeric import clean
from tabulo.functions.text import normalised_key
from tabulo.sources.tables import CAR_RUNS


def read_runs_stream(spark: SparkSession, source_dir: str, pattern: str = "car_runs*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Car run files appearing in ``source_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(CAR_RUNS).option("basePath", source_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def stream_dedupe(stream: DataFrame, sink_path: str, checkpoint: str, once: bool = True):
    """Start the deduplicating append stream; returns the streaming query."""
    writer = (stream.dropDuplicates(["run_id"]).writeStream.format("parquet")
                    .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(sink_path)


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """Rows committed to a file sink (its log decides which files count)."""
    return spark.read.schema(CAR_RUNS).parquet(sink_path)


STATE_COLUMNS = ["model", "runs", "mpg_n", "mpg_sum", "last_tested_at"]
STATE_SCHEMA = "model string, runs bigint, mpg_n bigint, mpg_sum double, last_tested_at timestamp, batch_id bigint"


def model_mileage_state(stream: DataFrame, state_dir: str, checkpoint: str, once: bool = True,
                        snapshot_every: int = 20):
    """Start the per-model stream over distinct runs; returns the streaming query.

    Each micro-batch writes the models it changed to ``<state_dir>/changelog/batch_id=<id>``
    (replacing that folder if the batch is replayed after a stop). Every ``snapshot_every``
    batches the handler also writes the whole current state to
    ``<state_dir>/snapshot/upto=<id>``, so readers never scan more than that many batches
    of change log.
    """
    keyed = (stream.dropDuplicates(["run_id"])
                   .withColumn("model", normalised_key("model")).where(F.col("model").isNotNull())
                   .withColumn("_mpg", clean("mpg")))
    state = keyed.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"), F.count("_mpg").alias("mpg_n"),
        F.sum("_mpg").alias("mpg_sum"), F.max("tested_at").alias("last_tested_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*STATE_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").parquet(f"{state_dir}/changelog/batch_id={batch_id}"))
        if (batch_id + 1) % snapshot_every == 0:
            latest = _latest_state(batch.sparkSession, state_dir, upto=batch_id)
            latest.write.mode("overwrite").parquet(f"{state_dir}/snapshot/upto={batch_id}")

    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                   .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _complete_folders(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Ids of the complete (committed) ``<prefix><id>`` folders under ``parent``."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len(prefix):]))
    return ids


def _latest_state(spark: SparkSession, state_dir: str, upto: int | None = None) -> DataFrame:
    """The latest row per model among the newest snapshot and the change log after it."""
    snaps = [i for i in _complete_folders(spark, f"{state_dir}/snapshot", "upto=") if upto is None or i <= upto]
    since = max(snaps) if snaps else None
    parts = []
    if since is not None:
        parts.append(spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/snapshot/upto={since}"))
    batches = [i for i in _complete_folders(spark, f"{state_dir}/changelog", "batch_id=")
               if (since is None or i > since) and (upto is None or i <= upto)]
    if batches:
        log = spark.read.option("basePath", f"{state_dir}/changelog").parquet(
            *[f"{state_dir}/changelog/batch_id={i}" for i in batches])
        parts.append(log.select(*STATE_COLUMNS, F.col("batch_id").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy("model").agg(
        F.max_by(F.struct(*STATE_COLUMNS[1:], "batch_id"), "batch_id").alias("s"))
    return latest.select("model", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]],
                         F.col("s.batch_id").alias("batch_id"))


def current_model_mileage(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest state of every model: ``(model, runs, mpg_n, mpg_mean, last_tested_at)``."""
    s = _latest_state(spark, state_dir)
    return s.select("model", "runs", "mpg_n",
                    F.try_divide(F.col("mpg_sum"), F.when(F.col("mpg_n") > 0, F.col("mpg_n").cast("double")))
                     .alias("mpg_mean"), "last_tested_at")
