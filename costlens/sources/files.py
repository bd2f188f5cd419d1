"""Facts about stored files, asked of whatever file system the session knows."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, where, system.getFileStatus(where) if system.exists(where) else None


def exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path)[2] is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)[2]
    return status is not None and status.isDirectory()


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Time of change, total bytes and number of files; another one means other content."""
    system, where, status = _status(spark, path)
    if status is None:
        return 0, 0, 0
    total = system.getContentSummary(where)
    return status.getModificationTime(), total.getLength(), total.getFileCount()
