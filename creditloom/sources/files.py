"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(base_dir: str, *parts: str) -> str:
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. Creation is atomic because the file is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory is rewritten or changes size.

    Object stores have no directory modification time, so the success marker's is used instead.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return "absent"
    summary = fs.getContentSummary(hadoop_path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        _, hadoop_path = _get_fs_and_path(spark, join_path(path, SUCCESS_MARKER))
    has_mtime = fs.exists(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime() if has_mtime else None
    return (
        f"{summary.getFileCount()} files, {summary.getLength()} bytes, written {mtime}"
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if exists(spark, path) or not fs.rename(
        temp_path, _get_fs_and_path(spark, path)[1]
    ):
        raise FileExistsError(f"another writer has created {path}")
