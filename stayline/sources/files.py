"""Helpers for folder listings and small text files on any Hadoop-compatible file system."""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    name: str
    is_folder: bool


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List the folder's direct children, sorted by name."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        raise FileNotFoundError(folder)
    return sorted(
        Entry(status.getPath().getName(), status.isDirectory())
        for status in fs.listStatus(fs_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a UTF-8 file, or None if the file is empty."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        return getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine()
    finally:
        stream.close()


def publish_line(spark: SparkSession, path: str, line: str) -> None:
    """Atomically create a one-line file. The path must not already exist."""
    fs, target_path = hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(line.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")
