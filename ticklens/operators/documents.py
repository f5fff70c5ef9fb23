"""Stored score documents: merging new loads in, and removing replayed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY = ("collection", "symbol", "timestamp", "window")
COPY_KEY = ("collection", "symbol", "timestamp", "window", "zscore_price")


def compact_documents(stored: DataFrame) -> DataFrame:
    """One row per set of copies (equal in collection, symbol, timestamp, window and score,
    NULL equal to NULL): the earliest inserted document (smallest doc_id) and the set size.
    """
    return stored.groupBy(*COPY_KEY).agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).cast("long").alias("copies")
    ).select("doc_id", "collection", "timestamp", "symbol", "window", "zscore_price", "copies")


def upsert_documents(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Merge loaded documents into the stored ones, one row per identity, newest load winning.

    ``loaded`` carries log_time, msg_offset and pos to order loads. An identity with any loaded
    document takes the score of the newest (source 'loaded'); otherwise the stored document
    with the smallest doc_id (source 'stored'). Rows with NULL symbol or timestamp never
    match and are left out. A single aggregation over the union does the merge.
    """
    keep = F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
    new = loaded.where(keep).select(
        *IDENTITY,
        "zscore_price",
        F.struct("log_time", "msg_offset", "pos").alias("load_order"),
        F.lit(None).cast("string").alias("doc_id"),
    )
    old = stored.where(keep).select(
        *IDENTITY,
        "zscore_price",
        F.lit(None).cast("struct<log_time:timestamp,msg_offset:bigint,pos:int>").alias("load_order"),
        "doc_id",
    )
    return (
        new.unionByName(old)
        .groupBy(*IDENTITY)
        .agg(
            F.count("load_order").alias("_loads"),
            F.max_by("zscore_price", "load_order").alias("_loaded"),
            F.min_by("zscore_price", "doc_id").alias("_stored"),
        )
        .select(
            *IDENTITY,
            F.when(F.col("_loads") > 0, F.col("_loaded")).otherwise(F.col("_stored")).alias("zscore_price"),
            F.when(F.col("_loads") > 0, F.lit("loaded")).otherwise(F.lit("stored")).alias("source"),
        )
    )
