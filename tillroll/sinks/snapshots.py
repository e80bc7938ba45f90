"""Committed versions of a table kept as numbered folders.

A job writes a version into ``<root>/<prefix>=<n>``; Spark's output committer
moves the files in and drops a ``_SUCCESS`` marker only when the job commits.
A version counts only once that marker exists, so a run stopped midway leaves
nothing visible and the next run simply writes that number again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _candidates(spark: SparkSession, root: str, prefix: str):
    """(file system, base path, version numbers present, newest first)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return fs, base, []
    numbers = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            number = name.split("=", 1)[1]
            if number.isdigit():
                numbers.append(int(number))
    return fs, base, sorted(numbers, reverse=True)


def _committed(spark: SparkSession, fs, base, prefix: str, number: int) -> bool:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(base, f"{prefix}={number}")
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))


def committed_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the committed ``<prefix>=<n>`` folders under ``root``, ascending."""
    fs, base, numbers = _candidates(spark, root, prefix)
    return sorted(n for n in numbers if _committed(spark, fs, base, prefix, n))


def latest_version(spark: SparkSession, root: str, prefix: str, below: int | None = None) -> int | None:
    """The newest committed version (below ``below`` if given). Only the
    newest folders are checked for their marker, so the cost does not grow
    with the number of versions kept."""
    fs, base, numbers = _candidates(spark, root, prefix)
    for number in numbers:
        if below is not None and number >= below:
            continue
        if _committed(spark, fs, base, prefix, number):
            return number
    return None


def version_path(root: str, prefix: str, number: int) -> str:
    return f"{root.rstrip('/')}/{prefix}={number}"
