"""Where jobs keep the tables they write.

Jobs write staged inputs, merged trips, reports and serving-store versions
into a shared folder.  On a cluster that folder is the one the session names
in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``), so every
executor sees it and a lost executor loses nothing.  Only a local-mode
session without that setting gets a private temporary folder.

Completeness of a written table is decided by Hadoop's ``_SUCCESS`` marker,
which the file committer writes last.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary folder only
    for a local-mode session that names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) \
        or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for the tables they write")
    root = tempfile.mkdtemp(prefix="faresight-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/faresight/{job}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
