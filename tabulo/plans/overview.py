"""First looks at newly delivered tables, without naming their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.operators.profile import describe, text_profile
from tabulo.sources.tables import SCHEMAS, read_table

MEASUREMENT_TABLES = ("car_runs", "pupils", "quantities")


def tables_numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact statistics of every numeric column of the measurement tables, over all rows: ``(table_name, variable, n,
    n_miss, mean, stddev, min, p25, median, p75, max)``."""
    parts = [describe(read_table(spark, base_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in MEASUREMENT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def tables_text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text column of the raw tables in bytes and characters, to size the columns of another system before copying:
    ``(table_name, variable, n, n_miss, n_distinct, n_empty, n_end_blank, n_non_ascii, max_bytes, max_chars)``."""
    parts = [text_profile(read_table(spark, base_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


TEXT_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column.name}' AS variable, count({column.name}) AS n, count(*) - count({column.name}) AS n_miss,
       count(DISTINCT {column.name}) AS n_distinct, count(*) FILTER ({column.name} = '') AS n_empty,
       count(*) FILTER (suffix({column.name}, ' ')) AS n_end_blank, count(*) FILTER (strlen({column.name}) <> length({column.name})) AS n_non_ascii,
       CAST(max(strlen({column.name})) AS BIGINT) AS max_bytes, CAST(max(length({column.name})) AS BIGINT) AS max_chars
FROM {table}""" for table, schema in SCHEMAS.items() for column in schema if column.dataType.simpleString() == "string")
