"""Directory listing and small-file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_directory_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of a directory, or of a file's parent directory, below the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth() - (not is_directory(spark, path))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of all files under a path without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return a fingerprint that changes when a file at or under a path is added, deleted, moved or modified."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if (status := fs.getFileStatus(hadoop_path)).isFile():
        return [status.getLen(), status.getModificationTime()]
    return list(
        list_files(spark, path)
        .agg(F.count("*"), F.zeroifnull(F.bit_xor(F.xxhash64("*"))))
        .first()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its URI from :func:`get_qualified_path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return get_qualified_path(spark, path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move files from ``source`` to ``target`` one at a time, so that a retry completes an interrupted move."""
    fs, _ = _resolve_hadoop_path(spark, source)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for name in list_names(spark, source):
        if not fs.rename(path_class(source, name), path_class(target, name)):
            raise OSError(f"Cannot move {source}/{name} to {target}")


def create_temp_directory(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent`` that is deleted when the context exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
