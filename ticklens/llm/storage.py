"""Intermediate tables and raw files in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.session import fresh_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder below ``spark.checkpoint.dir``; a local session without one gets its own."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.master.startswith("local["):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ticklens-"))
    return fresh_folder(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps don't repeat its work."""
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_raw(df: DataFrame, column: str, folder: str, separator: str, compression: str = "none") -> None:
    """Each row's bytes as they are, then ``separator``; one file per partition, in its order.

    Spark's text writer puts the bytes down unchanged, on any file system and with its commit
    protocol, so files of lost tasks never count.
    """
    options = {"lineSep": separator, "compression": compression, "maxRecordsPerFile": 4096}
    df.select(F.col(column).cast("string")).write.options(**options).text(folder)


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of the files that ``write_raw`` left, one row per file."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")


def spread_sample(df: DataFrame, groups: list[str], key: str, per_group: int, in_all: int | None = None) -> DataFrame:
    """At most ``per_group`` rows from each group, spread evenly by a hash of ``key``.

    With ``in_all``, many groups share that number of rows, but each has one at least.

    The rows of a group fall into ``per_group`` cells and the least hash of each cell is taken,
    so the choice doesn't depend on partitions, and no group is gathered or sorted.
    """
    mark = F.xxhash64(F.lit("sample"), key)
    if in_all:
        per_group = max(1, min(per_group, in_all // max(1, df.select(*groups).distinct().count())))
    cells = df.groupBy(*groups, F.pmod(mark, F.lit(per_group))).agg(F.min(mark).alias("mark"))
    marks = [row.mark for row in cells.select("mark").collect()]
    return df.where(mark.isin(marks)).withColumn("_mark", mark).dropDuplicates(["_mark"]).drop("_mark")
