"""Format names, save modes, CSV options and path checks shared by readers and writers."""

from __future__ import annotations

from pyspark.sql import SparkSession

FORMATS = ("csv", "parquet")
SAVE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")

# RFC 4180 quoting, and spaces around values are data: Spark's CSV writer
# trims values and escapes quotes with a backslash unless told otherwise.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def check_format(fmt: str) -> str:
    """Lower-cased format name; anything but csv or parquet is rejected."""
    name = (fmt or "").lower()
    if name not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; use one of {FORMATS}")
    return name


def check_mode(mode: str) -> str:
    name = (mode or "").lower()
    if name not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    return name


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store);
    a glob pattern exists when it matches at least one path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?[{"):
        matches = fs.globStatus(hadoop_path)
        return matches is not None and len(matches) > 0
    return bool(fs.exists(hadoop_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a working folder the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
