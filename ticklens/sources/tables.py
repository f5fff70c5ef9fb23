"""Declared schemas and readers for the logs, captures and stored documents.

Every reader applies a declared schema, so a file with an unexpected layout fails at the
scan instead of silently changing types, and Parquet scans prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A message log as stored: offset in the log, broker append time, key text, JSON value text.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("log_time", T.TimestampType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("msg_value", T.StringType(), True),
    ]
)

# One row per request of the price poller.
CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("latency_ms", T.IntegerType(), True),
    ]
)

# Stored score documents, one collection per horizon.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("collection", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("window", T.StringType(), True),
        T.StructField("zscore_price", T.DoubleType(), True),
    ]
)

# Decoded record shapes carried in message values. A variant field keeps whether the wire held text or a number.
TICK_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.VariantType(), True),
        T.StructField("price", T.VariantType(), True),
        T.StructField("event_time", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
    ]
)

MOVING_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("window", T.StringType(), True),
        T.StructField("avg_price", T.DoubleType(), True),
        T.StructField("std_price", T.DoubleType(), True),
        T.StructField("warning", T.StringType(), True),
    ]
)
MOVING_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("windows", T.ArrayType(MOVING_ENTRY_SCHEMA), True),
    ]
)

ZSCORE_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("window", T.StringType(), True),
        T.StructField("zscore_price", T.DoubleType(), True),
    ]
)
ZSCORE_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("zscores", T.ArrayType(ZSCORE_ENTRY_SCHEMA), True),
    ]
)

QUOTE_BODY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.VariantType(), True),
        T.StructField("price", T.StringType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows when the scan yields fewer splits than the cluster has cores.

    Parsing JSON is the costly step of every job; a log stored in a few large row groups would
    otherwise be parsed by a few tasks. Inputs with many splits are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A message log stored as Parquet with the (msg_offset, log_time, msg_key, msg_value) layout."""
    return spread(spark.read.schema(LOG_SCHEMA).parquet(path))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.schema(CAPTURE_SCHEMA).parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
