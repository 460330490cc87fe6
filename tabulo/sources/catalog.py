"""Publishing tables through the Spark catalog: namespaces, managed, scratch and external tables.

Existence is always read from the catalog at the moment of the call, never from an
earlier listing, so two jobs publishing into one namespace see each other's work.
Files are handled through the Hadoop ``FileSystem`` of the path, so the same code
works on local disks and on cluster storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.session import fresh_dir, work_root


# ------------------------------------------------------------- file system
def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def files_under(spark: SparkSession, path: str) -> bool:
    """True when at least one file lies at or under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    return bool(it.hasNext())


def _owned(spark: SparkSession, path: str) -> bool:
    root = work_root(spark).replace("file:", "").rstrip("/") + "/tabulo/"
    return path.replace("file:", "").startswith(root)


def _require_owned(spark: SparkSession, path: str) -> None:
    """Refuse a location elsewhere; called before anything is dropped."""
    if not _owned(spark, path):
        raise PermissionError(f"refusing to delete {path}: not created under the job work root")


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete a table location that this library created under its work root.

    Locations elsewhere are never deleted: they were not made by these jobs.
    """
    _require_owned(spark, path)
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True)) if fs.exists(p) else False


# ---------------------------------------------------------------- namespaces
def namespace_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create namespace ``name`` unless it exists, at a location no earlier namespace used.

    Returns ``(namespace, existed)``; an existing namespace and its tables are left as they are.
    """
    existed = namespace_exists(spark, name)
    if not existed:
        loc = location or fresh_dir(spark, "namespaces", f"{name}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)} LOCATION '{_str(loc)}'")
    return spark.createDataFrame([(name, existed)], "namespace string, existed boolean")


def namespace_location(spark: SparkSession, name: str) -> str:
    return spark.catalog.getDatabase(name).locationUri


def list_tables(spark: SparkSession, namespace: str, table: str | None = None) -> DataFrame:
    """Tables registered in ``namespace`` now: ``(namespace, table_name, is_temporary)``."""
    if not namespace_exists(spark, namespace):
        rows = []
    else:
        rows = [(namespace, t.name, False) for t in spark.catalog.listTables(namespace)
                if not t.isTemporary and (table is None or t.name == table.lower())]
    return spark.createDataFrame(rows, "namespace string, table_name string, is_temporary boolean")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _table_info(spark: SparkSession, name: str) -> dict:
    info = {}
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_qualified(name)}").collect():
        key = (r["col_name"] or "").strip()
        if key in ("Type", "Provider", "Location") and key not in info:
            info[key] = r["data_type"]
    return info


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """``(position, column, type, nullable, table_type, provider, location)`` of a catalog table."""
    info = _table_info(spark, name)
    ttype = (info.get("Type") or spark.catalog.getTable(name).tableType or "").upper()
    rows = []
    for i, c in enumerate(spark.catalog.listColumns(name), start=1):
        rows.append((i, c.name, c.dataType.lower(), bool(c.nullable), ttype,
                     info.get("Provider"), info.get("Location")))
    return spark.createDataFrame(
        rows, "position int, column string, type string, nullable boolean, table_type string, "
              "provider string, location string")


# -------------------------------------------------------------------- sinks
def save_managed(df: DataFrame, name: str, temporary: bool = False, mode: str = "error") -> DataFrame:
    """Save ``df`` as managed table ``name`` (or as a scratch view of this session).

    Mode ``error`` fails, leaving the existing table unchanged, when the name is taken; ``overwrite`` replaces it.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError(f"mode must be error or overwrite, not {mode}")
    spark = df.sparkSession
    if temporary:
        (df.createOrReplaceTempView if mode == "overwrite" else df.createTempView)(name)
        return spark.table(name)
    df.write.mode(mode).saveAsTable(name)
    return spark.table(name)


class OccupiedPathError(RuntimeError):
    """Files lie at a path that no table is registered for, e.g. left by a stopped run."""


def publish_external(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` and register it as external table ``name`` unless ``name`` exists.

    Returns True when this call wrote the table. An existing table is left untouched even
    if its data differ. Files at ``path`` without a registered table (a run stopped between
    writing and registering) are reported as an error rather than overwritten.
    """
    spark = df.sparkSession
    if table_exists(spark, name):
        return False
    if files_under(spark, path):
        raise OccupiedPathError(f"{path} holds files but no table {name} is registered")
    df.write.format(fmt).mode("errorifexists").save(path)
    spark.sql(f"CREATE TABLE {_qualified(name)} USING {fmt} LOCATION '{_str(path)}'")
    return True


def drop_tables(spark: SparkSession, names: list[str], purge: bool = False) -> DataFrame:
    """Drop each named table that exists: ``(table_name, dropped, files_left)``.

    A managed table's files go with it; an external table's files stay unless ``purge``,
    which deletes only the location the catalog recorded for that table.
    """
    rows = []
    for name in names:
        if not table_exists(spark, name):
            rows.append((name, False, False))
            continue
        info = _table_info(spark, name)
        external = (info.get("Type") or "").upper() == "EXTERNAL"
        location = info.get("Location")
        if external and purge and location:
            _require_owned(spark, location)
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(name)}")
        if external and purge and location:
            delete_path(spark, location)
        left = bool(location) and files_under(spark, location)
        rows.append((name, True, left))
    return spark.createDataFrame(rows, "table_name string, dropped boolean, files_left boolean")


def reset_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Drop every table of ``namespace``, delete its external tables' recorded locations, then
    drop the namespace (without cascade): ``(table_name, table_type, files_removed)``."""
    rows = []
    if namespace_exists(spark, namespace):
        for t in spark.catalog.listTables(namespace):
            info = {} if t.isTemporary else _table_info(spark, f"{namespace}.{t.name}")
            if (info.get("Type") or "").upper() == "EXTERNAL" and info.get("Location"):
                _require_owned(spark, info["Location"])
        for t in spark.catalog.listTables(namespace):
            if t.isTemporary:
                continue
            name = f"{namespace}.{t.name}"
            info = _table_info(spark, name)
            ttype = (info.get("Type") or t.tableType or "").upper()
            location = info.get("Location")
            spark.sql(f"DROP TABLE IF EXISTS {_qualified(name)}")
            if ttype == "EXTERNAL" and location:
                delete_path(spark, location)
            rows.append((t.name, ttype, not (location and files_under(spark, location))))
        spark.sql(f"DROP DATABASE {_ident(namespace)}")
    return spark.createDataFrame(rows, "table_name string, table_type string, files_removed boolean")


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _qualified(name: str) -> str:
    return ".".join(_ident(p) for p in name.split("."))


def _str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")

