"""Scans of the stored tables and of the job workspace.

Tables are Parquet, one folder entry per table name. Every job takes the folder as an
argument; nothing here names a particular dataset location.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellscope import __version__


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full scan of one stored table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


@contextmanager
def reading_at_most(spark: SparkSession, task_bytes: int) -> Iterator[None]:
    """Tasks of jobs that run within the block each read at most so many bytes of files, or one row group."""
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, task_bytes)
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables beneath it, so they stay visible to every
    executor and survive executor loss. On a cluster the setting must be present. Only a
    single-machine session (master ``local``) that lacks it gets a fresh scratch folder,
    since there every task sees the same disk.
    """
    sc = spark.sparkContext
    # The configured folder itself (not the per-application sub-folder Spark adds), so
    # tables such as the model registry outlive one application.
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


WORKSPACE_TAG = "spark.cellscope.workspace"


def workspace(spark: SparkSession, source_folder: str, *parts: str) -> str:
    """Folder for the tables a job derives from ``source_folder``.

    Outputs of different source folders never mix: the folder name carries a digest of
    the source path, and the package version. Setting ``spark.cellscope.workspace`` on
    the session isolates a run: its tables, models and logs go to a separate folder.
    """
    # A URI means the same everywhere; only plain paths depend on the current directory.
    place = source_folder.rstrip("/") if urlsplit(source_folder).scheme else os.path.abspath(source_folder)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    # An optional run tag keeps one run's derived tables (registry included) apart.
    tag = spark.conf.get(WORKSPACE_TAG, "") or ""
    base = "/".join(p for p in [checkpoint_root(spark), "cellscope", __version__, tag, digest] if p)
    return "/".join([base, *parts]) if parts else base


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Parquet rows at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing now, so a missing folder is reported here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
