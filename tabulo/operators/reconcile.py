"""Compare a copy of a table with the original, row by row and column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.session import ensure_checkpoint_dir, fresh_dir
from tabulo.sources.catalog import delete_path


def reconcile(original: DataFrame, copy: DataFrame, key: str, differences_table: str, one_sided_table: str) -> DataFrame:
    """Match both tables by ``key`` and count, per column, what the copy kept: ``(column, n_same, n_changed, n_lost, n_gained)``.

    Values are compared exactly; NULL equals NULL and NaN equals NaN. ``n_lost`` counts values that are NULL in the copy,
    ``n_gained`` the reverse. For ``key`` itself ``n_lost`` and ``n_gained`` count the keys that only one table has.

    Every difference is saved in ``differences_table(key, column, original, copied)``, with both values as text, and the
    keys of one table only in ``one_sided_table(key, side)``. Keys must be unique and filled. The tables are joined once;
    only keys and differences are stored.
    """
    spark = original.sparkSession
    columns = [c for c in original.columns if c != key]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*columns).alias(name))

    def difference(column: str) -> Column:
        old, new = F.col(f"_old.{column}"), F.col(f"_new.{column}")
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(column).alias("column"), old.cast("string").alias("original"), new.cast("string").alias("copied")))
    side = F.when(F.col("_new").isNull(), "original").when(F.col("_old").isNull(), "copy")
    found = F.when(side.isNull(), F.array_compact(F.array(*map(difference, columns))))
    path = fresh_dir(spark, "scratch", "reconciled")
    ensure_checkpoint_dir(spark)
    try:
        packed(original, "_old").join(packed(copy, "_new"), key, "full").select(key, side.alias("side"), found.alias("found")).write.parquet(path)
        compared = spark.read.parquet(path)
        compared.where("side IS NOT NULL").select(key, "side").write.mode("overwrite").saveAsTable(one_sided_table)
        differences = compared.select(key, F.inline("found"))
        differences.write.mode("overwrite").saveAsTable(differences_table)

        sides = dict(compared.groupBy("side").count().collect())
        matched = sides.get(None, 0)
        changed = differences.groupBy("column").agg(
            F.count(F.when(F.col("original").isNotNull() & F.col("copied").isNotNull(), 1)).alias("n_changed"),
            F.count(F.when(F.col("copied").isNull(), 1)).alias("n_lost"), F.count(F.when(F.col("original").isNull(), 1)).alias("n_gained")).collect()
        by_column = {r["column"]: (r["n_changed"], r["n_lost"], r["n_gained"]) for r in changed}
        rows = [(key, matched, 0, sides.get("original", 0), sides.get("copy", 0))]
        for column in columns:
            apart = by_column.get(column, (0, 0, 0))
            rows.append((column, matched - sum(apart), *apart))
        return spark.createDataFrame(rows, "column string, n_same long, n_changed long, n_lost long, n_gained long")
    finally:
        delete_path(spark, path)
