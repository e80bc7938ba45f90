"""Written intermediate tables."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_area


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage so that a lost executor costs only the tasks it ran,
    saves repeating costly steps, and gives Spark the true size for its join
    choice. Hadoop deletes the folder when the application ends.
    """
    spark = df.sparkSession
    path = work_area(spark, label)
    delete_at_exit(spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20)
FILTER_BITS = 1 << 26


def perhaps_among(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``perhaps``: false where no row of ``keys`` has the same ``columns``.

    The keys' hashes mark the bits of a map of 8 MB at most, which goes to all tasks, so
    that only rows that may have a partner need to move for a join. With very many keys
    more rows are let through, but none with a partner is missed.
    """
    bit = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    marks = keys.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")
    )
    rows = rows.withColumns({"_bucket": F.bitmap_bucket_number(bit), "_bit": F.bitmap_bit_position(bit)})
    byte = F.conv(F.hex(F.expr("substring(_bits, int(_bit div 8) + 1, 1)")), 16, 10).cast("int")
    marked = F.expr("(shiftright(_byte, int(_bit % 8)) & 1) = 1")
    return (
        rows.join(F.broadcast(marks), "_bucket", "left")
        .withColumn("_byte", byte)
        .withColumn("perhaps", F.coalesce(marked, F.lit(False)))
        .drop("_bucket", "_bit", "_bits", "_byte")
    )


def delete_at_exit(spark, path: str) -> None:
    """Create a folder of this run and have Hadoop delete it when the run ends."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path.getParent())
    fs.deleteOnExit(hadoop_path)


@lru_cache(maxsize=1)
def _packed_code() -> str:
    root = Path(__file__).parents[2]
    target = Path(tempfile.mkdtemp(prefix="tillroll-code-"), "tillroll")
    return shutil.make_archive(str(target), "zip", root, "tillroll")


def send_code(spark: SparkSession) -> None:
    """Let executors import this package where it is not installed on them, and have
    them hand texts over in batches of a few MB. Spark's own limit is a number of rows,
    which takes much memory where texts are long; a limit set at the start is kept."""
    if not spark.sparkContext.getConf().contains(BATCH_BYTES[0]):
        spark.conf.set(*BATCH_BYTES)
    archive = _packed_code()
    if not any(x.endswith(Path(archive).name) for x in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(archive)


def sampled(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of ``rows`` whose doc_id has the smallest hash, for fitting a
    model; the same however the table is split. Rows of one id come together."""
    ids = rows.where("doc_id is not null").select("doc_id").distinct()
    few = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    return rows.join(F.broadcast(few), "doc_id", "left_semi")
