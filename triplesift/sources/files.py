"""File utilities for any Hadoop-compatible file system.

Outputs are never overwritten. A completed folder is skipped, and a partially written one is moved
to a hidden sibling path, so a restart cannot lose data.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted entry names in ``folder``, excluding those Spark treats as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> bool:
    """Call ``write(folder)`` unless the folder is already complete. Return whether it ran."""
    if exists(spark, folder):
        if is_write_complete(spark, folder):
            return False
        move(spark, folder, _hidden_sibling_path(folder, "unfinished"))
    write(folder)
    if not is_write_complete(spark, folder):
        # Some clusters configure the output committer to skip the _SUCCESS marker.
        write_text_atomic(spark, f"{folder}/{SUCCESS_MARKER}", "")
    return True


def write_text_atomic(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write a small file atomically by writing a temporary file and renaming it."""
    temp_path = _hidden_sibling_path(path, "draft")
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def as_uri(path: str) -> str:
    """Convert a plain path to a local ``file://`` URI. Existing URIs are returned unchanged."""
    return path if urlsplit(path).scheme else f"file://{os.path.abspath(path)}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hidden_sibling_path(path: str, label: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{label}-{uuid.uuid4().hex}"
