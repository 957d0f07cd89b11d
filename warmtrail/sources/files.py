"""File operations on any Hadoop-compatible file system, using the Hadoop FileSystem API."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals ``directory`` or is nested under it."""
    candidate, prefix = (
        qualify_path(spark, p).rstrip("/") + "/" for p in (path, directory)
    )
    return candidate.startswith(prefix)


def require_outside(spark: SparkSession, output_path: str, *input_paths: str) -> None:
    """Raise FileExistsError if ``output_path`` equals or is nested under any of ``input_paths``."""
    for input_path in input_paths:
        if is_subpath(spark, output_path, input_path):
            raise FileExistsError(
                f"{output_path} is part of {input_path}, which is being read"
            )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark ignores. Empty for a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    # Concatenate in the JVM, since fetching each name separately takes several Py4J round trips.
    child_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(child_paths).mkString("\0")
    names = map(posixpath.basename, listing.split("\0"))
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``<column>=<value>`` partitions under ``path``, if it exists."""
    names = list_names(spark, path)
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within one file system. Raise FileExistsError if ``target`` exists."""
    _raise_if_exists(spark, target)
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _to_hadoop_path(spark, target)):
        raise OSError(f"could not rename {source} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def staged_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

    Readers never see partial output. If the block fails, its staging directory is deleted. A killed
    process leaves the directory behind, but Spark's readers ignore it and it does not block reruns.

    Raises:
        FileExistsError: ``target`` exists. Existing data is never overwritten.
    """
    _raise_if_exists(spark, target)
    staging = posixpath.join(
        posixpath.dirname(target.rstrip("/")), f".staging-{uuid.uuid4().hex}"
    )
    fs, staging_hadoop_path = _resolve_path(spark, staging)
    try:
        yield staging
        _raise_if_exists(spark, target)
        if not fs.rename(staging_hadoop_path, _to_hadoop_path(spark, target)):
            raise OSError(f"could not rename {staging} to {target}")
    except Exception:
        fs.delete(staging_hadoop_path, True)
        raise


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
