"""Declared schemas of the raw tables and readers that apply them.

Reading with a declared schema (instead of trusting what the files say) fixes the
column order and types for every job and lets the Parquet reader prune columns and
push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CAR_MEASURES = ("mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb")

CAR_RUNS = _schema(
    ("run_id", _L), ("model", _S), ("lab", _S),
    *[(m, _D) for m in CAR_MEASURES],
    ("tested_at", _TS), ("loaded_at", _TS), ("notes", _S),
)

PUPILS = _schema(
    ("pupil_id", _L), ("name", _S), ("sex", _S), ("age", _D), ("height", _D), ("weight", _D),
    ("measured_at", _TS),
)

QUANTITIES = _schema(("qty_id", _L), ("item", _S), ("numer", _L), ("denom", _L), ("unit", _S))

SCRIPT_FILES = _schema(("file_id", _L), ("path", _S), ("text", _S), ("modified_at", _TS))

GLYPH_MAP = _schema(("row_no", _L), ("ascii", _S), ("utf8", _S), ("kind", _S))

SCHEMAS: dict[str, T.StructType] = {
    "car_runs": CAR_RUNS,
    "pupils": PUPILS,
    "quantities": QUANTITIES,
    "script_files": SCRIPT_FILES,
    "glyph_map": GLYPH_MAP,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet file holding table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table from ``base_dir`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole table registered in the catalog."""
    return spark.table(name)
