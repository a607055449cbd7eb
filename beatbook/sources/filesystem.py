"""Hadoop FileSystem helpers that work on any storage Spark can read."""

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as a JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`. Return None if the file is missing or unreadable (e.g. mid-write)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
    except (Py4JJavaError, ValueError):
        return None


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``. The new folder is deleted when the JVM exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder``, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def commit(spark: SparkSession, folder: str) -> None:
    """Write the commit marker that flags ``folder`` as fully written."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(marker_path).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the marker written by :func:`commit`."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{COMMIT_MARKER}")
    return fs.exists(marker_path)
