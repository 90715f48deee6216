"""File utilities for any Hadoop-compatible file system."""

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_marker_file(spark: SparkSession, folder: str, key: str, value: str) -> None:
    """Store a key-value pair in the name of an empty marker file that readers ignore."""
    fs, marker_path = _resolve_hadoop_path(
        spark, f"{folder}/_{key}-{quote(value, safe='')}"
    )
    fs.createNewFile(marker_path)


def marks(spark: SparkSession, folder: str, key: str) -> list[str]:
    """Return the values of all marker files for `key`."""
    names = [name for name in list_folder(spark, folder) if name.startswith(f"_{key}-")]
    return [unquote(name.removeprefix(f"_{key}-")) for name in names]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use on folders the caller created in this process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
