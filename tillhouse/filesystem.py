"""Hadoop FileSystem helpers for metadata and small files on local disk, HDFS or object stores."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. `new_path` must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def create_file(
    spark: SparkSession, path: str, text: str = "", replace: bool = False
) -> None:
    """Write a small UTF-8 file. Fail if it already exists, unless `replace` is set."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, replace)) as stream:
        stream.write(bytearray(text, "utf-8"))


def publish_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file to a temporary path and rename it, so readers never see a partial write."""
    create_file(spark, f"{path}.draft", text, replace=True)
    rename(spark, f"{path}.draft", path)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")
