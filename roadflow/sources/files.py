"""Names of stored files and folders, on any file system Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path and the path on it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, at = hadoop_path(spark, path)
    return files.exists(at)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none if it is absent."""
    files, at = hadoop_path(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(at)) if files.exists(at) else []
