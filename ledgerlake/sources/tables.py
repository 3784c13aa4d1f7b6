"""Reading bronze tables.

A table is one Parquet dataset (a file or a folder of files) named after the
table under a base folder.  Reads stay lazy: Catalyst prunes columns and
pushes filters into the Parquet scan of each query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import ensure_utc


def table_path(base_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """``<base>/<name>.parquet`` when it exists, else ``<base>/<name>``."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if spark is not None:
        return path if path_exists(spark, path) else f"{base_dir.rstrip('/')}/{name}"
    if os.path.exists(path) or "://" in base_dir:
        return path
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under ``base_dir``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name, spark))


class BankTables:
    """Lazy accessor for the bronze tables of one data set folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = ensure_utc(spark)
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jpath)
