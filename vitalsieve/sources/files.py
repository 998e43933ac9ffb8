"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class PathStats(NamedTuple):
    """File count and total size under a path."""

    files: int
    size_in_bytes: int


def get_path_stats(spark: SparkSession, path: str) -> PathStats:
    """Return the number and total size of the files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is nothing at {path}")
    summary = fs.getContentSummary(hadoop_path)
    return PathStats(summary.getFileCount(), summary.getLength())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` directories directly under ``path``, if it exists."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating missing parents. ``target`` must not exist."""
    fs, source_path, target_path = _resolve_hadoop_paths(spark, source, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_paths(spark: SparkSession, *paths: str) -> tuple:
    """Return the first path's Hadoop ``FileSystem``, followed by each path as a Hadoop ``Path``."""
    hadoop_paths = [
        getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path) for path in paths
    ]
    return (
        hadoop_paths[0].getFileSystem(spark._jsc.hadoopConfiguration()),
        *hadoop_paths,
    )
