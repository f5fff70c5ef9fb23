"""Open, high, low and close prices of consecutive periods."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.functions.times import grid_index, grid_time, micros
from ticklens.settings import HORIZONS


def price_candles(ticks: DataFrame, periods: Sequence[tuple[str, int]] = HORIZONS) -> DataFrame:
    """One row per symbol, period length and period that holds a tick; periods start at UTC multiples of their length.

    Ticks are summed up once, into candles of the shortest period, which the longer ones are put together from; each
    length must therefore be a multiple of the shortest. The open price is that of the first tick by event time, then
    by offset, and the close price that of the last.
    """
    shortest = min(seconds for _, seconds in periods)
    if any(seconds % shortest for _, seconds in periods):
        raise ValueError("every period must be a multiple of the shortest one")
    # Time and offset as one number: unlike a pair of them, it lets Spark aggregate by hash, without a sort.
    order = (micros("event_time").cast("decimal(17,0)") * F.lit(Decimal(2**64)) + F.col("msg_offset").cast("decimal(19,0)")).alias("at")
    small = ticks.select("symbol", "price", grid_index("event_time", shortest).alias("slot"), order).groupBy("symbol", "slot")
    small = small.agg(
        F.count("price").alias("ticks"),
        F.min_by("price", "at").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "at").alias("close"),
    )
    lengths = F.array(*[F.struct(F.lit(label).alias("window"), F.lit(seconds // shortest).alias("slots")) for label, seconds in periods])
    copies = small.select("*", F.inline(lengths)).withColumn("first", F.col("slot") - F.pmod("slot", "slots"))
    return (
        copies.groupBy("symbol", "window", "first")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.min_by("open", "slot").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "slot").alias("close"),
        )
        .select("symbol", "window", grid_time(F.col("first"), shortest).alias("period_start"), "ticks", "open", "high", "low", "close")
    )
