"""Pattern search over script files as they are captured.

The search is stateless (line split, then filter), so the file sink and checkpoint
alone give exactly-once output: each matching line is appended once, and a restart
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabulo.operators.lines import grep_lines, number_lines
from tabulo.sources.tables import SCRIPT_FILES

MATCH_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
                             T.StructField("line", T.StringType())])


def read_scripts_stream(spark: SparkSession, source_dir: str, pattern: str = "script_files*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCRIPT_FILES).option("basePath", source_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def stream_grep(stream: DataFrame, pattern: str, sink_path: str, checkpoint: str, once: bool = True):
    matches = grep_lines(number_lines(stream, "file_id", "text"), pattern)
    writer = (matches.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                     .outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(sink_path)


def read_matches(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema(MATCH_SCHEMA).parquet(sink_path)
