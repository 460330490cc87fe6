"""Jobs that manage the namespace into which copies of pupils and car runs are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulo.plans import cars, pupils
from tabulo.sources import catalog

DEMO_NAMESPACE = "tabulo_demo"


def demo_namespace_ensure(spark: SparkSession, base_dir: str, namespace: str = DEMO_NAMESPACE,
                          location: str | None = None) -> DataFrame:
    """Create the jobs' namespace unless it exists: ``(namespace, existed)``."""
    return catalog.ensure_namespace(spark, namespace, location)


def publish_copies(spark: SparkSession, base_dir: str, namespace: str = DEMO_NAMESPACE) -> None:
    """Publish the managed and external pupils copies and the three car run tables, each only
    when absent."""
    catalog.ensure_namespace(spark, namespace)
    if not catalog.table_exists(spark, f"{namespace}.pupils"):
        pupils.pupils_save_managed(spark, base_dir, namespace, "pupils")
    pupils.pupils_publish_external(spark, base_dir, namespace, "pupils_ext")
    cars.car_split_publish_once(spark, base_dir, namespace)


def demo_tables_list(spark: SparkSession, base_dir: str, namespace: str = DEMO_NAMESPACE,
                     table: str | None = None) -> DataFrame:
    """Tables registered in the namespace now: ``(namespace, table_name, is_temporary)``."""
    return catalog.list_tables(spark, namespace, table)


def demo_table_describe(spark: SparkSession, base_dir: str, name: str = f"{DEMO_NAMESPACE}.pupils") -> DataFrame:
    """Columns, types, table type, provider and location of a published table."""
    return catalog.describe_table(spark, name)


def demo_tables_drop(spark: SparkSession, base_dir: str, names: list[str], purge: bool = False) -> DataFrame:
    """Drop the named tables that exist: ``(table_name, dropped, files_left)``."""
    return catalog.drop_tables(spark, names, purge)


def demo_namespace_reset(spark: SparkSession, base_dir: str, namespace: str = DEMO_NAMESPACE) -> DataFrame:
    """Drop every table of the namespace, its external files, then the namespace itself."""
    return catalog.reset_namespace(spark, namespace)
