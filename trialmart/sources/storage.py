"""Small file-system helpers that work on any Hadoop-compatible store (local, HDFS, S3).

They go through the session's Hadoop configuration rather than Python's ``os``, so the
same code runs on a laptop and on a cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(location)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, location: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, location)
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    fs, hadoop_path = _fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(hadoop_path)
                  if s.isFile() and str(s.getPath().getName()).endswith(suffix)
                  and not str(s.getPath().getName()).startswith(("_", ".")))


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty when it does not exist)."""
    fs, hadoop_path = _fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hadoop_path) if s.isDirectory())


def set_file_time(spark: SparkSession, file: str, millis: int) -> None:
    """Set when a file was last modified, on stores that allow it; streams take older files first."""
    fs, hadoop_path = _fs_and_path(spark, file)
    fs.setTimes(hadoop_path, millis, -1)


def remove_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder with all it holds; only for folders that the caller made in the same run."""
    fs, hadoop_path = _fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
