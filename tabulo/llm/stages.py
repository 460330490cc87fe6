"""Writing intermediate tables where every executor can read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabulo.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage (a lost executor costs a reread, not a recomputation) and lets
    Spark plan later joins from the table's real size.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def growing(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the corpus: joins shuffle it, at every size, and never broadcast it."""
    return df.hint("merge")
