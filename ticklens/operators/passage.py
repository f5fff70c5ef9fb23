"""First passage: seconds until a symbol first trades strictly higher (or lower) within 20 s.

For a tick of symbol ``s`` at ``t`` with price ``p``, the higher time is the earliest event
time in ``(t, t + 20 s]`` of a tick of ``s`` priced above ``p``; 20.0 when there is none, and
``higher_found`` tells the two meanings of 20.0 apart. Lower is the mirror.

Plan, chosen for scale:

1. Ticks are dealt out by symbol and time bucket (default 5 minutes) in one shuffle; those in
   the first 20 s of a bucket also go to the previous one as look-ahead.
2. Ticks of one instant become a *stamp* with their highest and lowest price, and stamps of one
   second a row with the same. So a row holds what a symbol trades in a second.
3. Each second sees the 20 that follow it. A tick searches the stamps left in its own second,
   then the extremes of the seconds ahead, then the stamps of the one second that holds the hit.
   No pairs are emitted and nothing is joined back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.times import iso_millis, micros
from ticklens.settings import MICROS_PER_SECOND, PASSAGE_SECONDS

DEFAULT_BUCKET_SECONDS = 300


def first_passage(
    ticks: DataFrame,
    horizon_seconds: int = PASSAGE_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """msg_offset, symbol, event_time, price, higher_window, higher_found, lower_window, lower_found."""
    if bucket_seconds <= horizon_seconds:
        raise ValueError("the bucket must be longer than the look-ahead")
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    t = F.col("t")
    bucket = F.floor(t / F.lit(bucket_us))
    in_head = F.pmod(t, F.lit(bucket_us)) < horizon_seconds * MICROS_PER_SECOND
    dealt = (
        ticks.select("symbol", micros("event_time").alias("t"), "msg_offset", "price")
        .select("*", F.explode(F.when(in_head, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))).alias("bucket"))
        .repartition("symbol", "bucket")
    )
    return search_buckets(dealt, horizon_seconds, bucket_seconds)


def search_buckets(dealt: DataFrame, horizon_seconds: int, bucket_seconds: int) -> DataFrame:
    """First passage of ticks (symbol, t in microseconds, msg_offset, price) dealt to time buckets.

    ``bucket`` counts spans of ``bucket_seconds`` since the epoch. Beside its own ticks, for which
    rows are returned, a bucket holds those of the look-ahead after it.
    """
    horizon_us = horizon_seconds * MICROS_PER_SECOND
    t = F.col("t")
    price_range = [F.max("price").alias("mx"), F.min("price").alias("mn")]
    stamps = dealt.groupBy("symbol", "bucket", "t").agg(*price_range, F.collect_list(F.struct("msg_offset", "price")).alias("ticks"))
    second = F.floor(t / F.lit(MICROS_PER_SECOND))
    ahead = Window.partitionBy("symbol", "bucket").orderBy("second").rangeBetween(1, horizon_seconds)
    seconds = (
        stamps.groupBy("symbol", "bucket", second.alias("second"))
        .agg(F.max("mx").alias("mx"), F.min("mn").alias("mn"), F.sort_array(F.collect_list(F.struct("t", "mx", "mn", "ticks"))).alias("own"))
        .withColumn("stamps", F.transform("own", lambda s: F.struct(s["t"].alias("t"), s["mx"].alias("mx"), s["mn"].alias("mn"))))
        .withColumn("ahead", F.collect_list(F.struct("mx", "mn", "stamps")).over(ahead))
        .where(F.floor(F.col("second") / F.lit(bucket_seconds)) == F.col("bucket"))
    )

    def first(stamp: Column, beyond: Callable[[Column], Column]) -> Column:
        """When a price beyond a tick's is first seen after ``stamp``; NULL if not within the look-ahead."""
        near = F.get(F.filter("stamps", lambda s: (s["t"] > stamp["t"]) & beyond(s)), F.lit(0))["t"]
        far = F.get(F.filter(F.get(F.filter("ahead", beyond), F.lit(0))["stamps"], beyond), F.lit(0))["t"]
        hit = F.coalesce(near, far)
        return F.when(hit <= stamp["t"] + F.lit(horizon_us), hit)

    def searched(stamp: Column) -> Column:
        return F.transform(
            stamp["ticks"],
            lambda tick: F.struct(
                tick["msg_offset"].alias("msg_offset"),
                stamp["t"].alias("t"),
                tick["price"].alias("price"),
                first(stamp, lambda s: s["mx"] > tick["price"]).alias("hi_t"),
                first(stamp, lambda s: s["mn"] < tick["price"]).alias("lo_t"),
            ),
        )

    def waited(hit: str) -> Column:
        return F.coalesce((F.col(hit) - t) / F.lit(float(MICROS_PER_SECOND)), F.lit(float(horizon_seconds)))

    return seconds.select("symbol", F.inline_outer(F.flatten(F.transform("own", searched)))).select(
        "msg_offset",
        "symbol",
        F.timestamp_micros("t").alias("event_time"),
        "price",
        waited("hi_t").alias("higher_window"),
        F.col("hi_t").isNotNull().alias("higher_found"),
        waited("lo_t").alias("lower_window"),
        F.col("lo_t").isNotNull().alias("lower_found"),
    )


def passage_rows(passage: DataFrame) -> DataFrame:
    """The published form: msg_offset, symbol, timestamp text and both windows with found flags."""
    return passage.select(
        "msg_offset",
        "symbol",
        iso_millis("event_time").alias("timestamp"),
        "higher_window",
        "higher_found",
        "lower_window",
        "lower_found",
    )


def passage_summary(passage: DataFrame) -> DataFrame:
    """Per symbol: ticks, hits up and down, and mean seconds to a hit (NULL without hits)."""
    return passage.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("ticks"),
        F.count(F.when(F.col("higher_found"), True)).cast("long").alias("higher_hits"),
        F.count(F.when(F.col("lower_found"), True)).cast("long").alias("lower_hits"),
        F.avg(F.when(F.col("higher_found"), F.col("higher_window"))).alias("mean_higher_s"),
        F.avg(F.when(F.col("lower_found"), F.col("lower_window"))).alias("mean_lower_s"),
    )


def encode_passage(passage: DataFrame, *keep: str) -> tuple[DataFrame, DataFrame]:
    """Messages for the higher and lower logs, keyed by symbol: {timestamp, <side>_window}, after the columns ``keep``."""

    def messages(side: str) -> DataFrame:
        value = F.to_json(F.struct(iso_millis("event_time").alias("timestamp"), f"{side}_window"))
        return passage.select(*keep, F.col("symbol").alias("msg_key"), value.alias("msg_value"))

    return messages("higher"), messages("lower")
