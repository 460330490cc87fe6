"""Where jobs keep their files, read from the session's settings."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    """Shared folder for the files and tables that jobs write.

    Uses the cluster's ``spark.checkpoint.dir`` (a folder every executor can reach).
    Only when the session names none, as in a local test session, a folder of our own
    is created and also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    own = tempfile.mkdtemp(prefix="tabulo-")
    _log.warning("spark.checkpoint.dir is unset; using %s for job files", own)
    spark.sparkContext.setCheckpointDir(own)
    return own


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the work root, named by ``parts``."""
    return "/".join([work_root(spark), "tabulo", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the work root that no earlier run has used."""
    *head, last = parts
    return job_dir(spark, *head, f"{last}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the work root if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/tabulo/checkpoints")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Pandas functions defined here are pickled by reference, so executors must be able
    to import ``tabulo``. The package is zipped in memory, written to the shared work
    folder and added with ``addPyFile``, which makes every executor fetch it.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = fresh_dir(spark, "pyfiles", "tabulo") + "/tabulo.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(path.toString())
    _SHIPPED.add(app)
