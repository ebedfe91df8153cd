"""Folders on the storage that Spark itself reads, whatever form a path takes.

A path without a scheme belongs to the cluster's default file system, not to the disk
of the machine that starts the job, so these helpers ask Spark's file system.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = hadoop.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _located(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a missing path is an error."""
    files, place = _located(spark, path)
    if not files.exists(place):
        raise FileNotFoundError(path)
    return files.getFileStatus(place).isDirectory()


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks open it on a disk that all machines share; None on other storage."""
    files, place = _located(spark, path)
    return place.toUri().getPath() if files.getUri().getScheme() == "file" else None


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a folder if needed, and return its path."""
    files, place = _located(spark, path)
    files.mkdirs(place)
    return path


def names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none if there is no folder."""
    files, place = _located(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(place)) if files.exists(place) else []


def text_of(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is none."""
    files, place = _located(spark, path)
    if not files.exists(place):
        return None
    stream = files.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file; an error if it exists."""
    files, place = _located(spark, path)
    stream = files.create(place, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; false when that is not possible."""
    files, place = _located(spark, source)
    return files.rename(place, _located(spark, target)[1])
