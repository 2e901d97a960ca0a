"""Folder listings and completion markers on any Hadoop file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip files whose names start with an underscore.
COMPLETION_MARKER = "_COMPLETE"


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the folder exists and is empty."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and not filesystem.listStatusIterator(hadoop_path).hasNext()
    )


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which may be relative to the working directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_within_folder(uri: str, folder_uri: str) -> bool:
    """Return whether ``uri`` is at or under ``folder_uri``, both from :func:`to_absolute_uri`."""
    return f"{uri}/".startswith(f"{folder_uri.rstrip('/')}/")


def create_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def numbered_folder_path(parent: str, prefix: str, number: int) -> str:
    """Return the path of a numbered subfolder, zero-padded so that names sort in numeric order."""
    return f"{parent}/{prefix}-{number:010d}"


def list_folder_numbers(
    spark: SparkSession, parent: str, prefix: str, joint: str = "-"
) -> list[int]:
    """List the numbers of the subfolders named by :func:`numbered_folder_path`, newest first."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, parent)
    if not filesystem.exists(hadoop_path):
        return []
    entries = filesystem.listStatus(hadoop_path)
    name_parts = (entry.getPath().getName().rpartition(joint) for entry in entries)
    numbers = (
        int(suffix)
        for name_prefix, _, suffix in name_parts
        if name_prefix == prefix and suffix.isdigit()
    )
    return sorted(numbers, reverse=True)


def list_partition_values(spark: SparkSession, table: str, column: str) -> list[int]:
    """List the values of an integer partition column from the table's partition folders."""
    return list_folder_numbers(spark, table, column, joint="=")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker. Creating one empty file is atomic, even on object stores."""
    filesystem, marker_path = _resolve_hadoop_path(
        spark, f"{folder}/{COMPLETION_MARKER}"
    )
    filesystem.create(marker_path).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMPLETION_MARKER}")


def iter_complete_folder_numbers(
    spark: SparkSession, parent: str, prefix: str
) -> Iterator[int]:
    """Yield the numbers of the complete subfolders, newest first, checking markers lazily."""
    for number in list_folder_numbers(spark, parent, prefix):
        if is_complete(spark, numbered_folder_path(parent, prefix, number)):
            yield number


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
