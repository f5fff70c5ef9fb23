"""Runs of scores that stay beyond a threshold on one side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_scores(documents: DataFrame, window: str = "1h") -> DataFrame:
    """(symbol, timestamp, score) of one horizon; of several documents for a time the one loaded last counts."""
    rows = documents.where((F.col("window") == window) & F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    latest = F.max_by("zscore_price", F.struct("log_time", "msg_offset", "pos"))
    return rows.groupBy("symbol", "timestamp").agg(latest.alias("score"))


def _numbered(runs: DataFrame, within: Window, starts: Column) -> DataFrame:
    return runs.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn("run", F.sum("starts").over(within))


def _put_together(runs: DataFrame, *keys: str) -> DataFrame:
    aggs = (F.min("run_start"), F.max("run_end"), F.sum("boundaries"), F.max("highest"), F.min("lowest"))
    names = ("run_start", "run_end", "boundaries", "highest", "lowest")
    return runs.groupBy("symbol", *keys, "run", "side").agg(*[a.alias(n) for a, n in zip(aggs, names, strict=True)])


def regime_runs(scores: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The longest runs of consecutive scores of a symbol that are all >= ``threshold``, or all <= its negative.

    Times without a score, NULL or NaN, are passed over. Runs are found within each day first. Then the first and the
    last run of every day, at most two rows a day, are joined across days; runs inside a day stay where they are, so no
    task holds the history of a symbol.
    """
    score = F.col("score")
    side = F.when(score >= threshold, 1).when(score <= -threshold, -1).otherwise(0)
    rows = scores.where(score.isNotNull() & ~F.isnan(score)).select(
        "symbol",
        F.floor(F.unix_seconds("timestamp") / F.lit(86_400)).alias("day"),
        side.alias("side"),
        F.col("timestamp").alias("run_start"),
        F.col("timestamp").alias("run_end"),
        F.lit(1).cast("long").alias("boundaries"),
        score.alias("highest"),
        score.alias("lowest"),
    )
    in_day = Window.partitionBy("symbol", "day").orderBy("run_start")
    daily = _put_together(_numbered(rows, in_day, F.lag("side").over(in_day) != F.col("side")), "day")
    first, last = F.lag("side").over(in_day).isNull(), F.lead("side").over(in_day).isNull()
    daily = daily.drop("run").withColumns({"first": first, "last": last})
    # Runs at the edge of a day share one partition a symbol; the others stay with their day.
    daily = daily.withColumn("part", F.when(~F.col("first") & ~F.col("last"), F.col("day")))
    across = Window.partitionBy("symbol", "part").orderBy("run_start")
    goes_on = F.col("first") & (F.lag("side").over(across) == F.col("side"))
    whole = _put_together(_numbered(daily, across, ~F.coalesce(goes_on, F.lit(False))), "part").where("side != 0")
    up = F.col("side") > 0
    return whole.select(
        "symbol",
        "run_start",
        "run_end",
        F.when(up, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        "boundaries",
        F.when(up, F.col("highest")).otherwise(F.col("lowest")).alias("peak_zscore"),
    )
