"""Whether z-scores foretell the next move of a price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.functions.times import floor_time
from ticklens.operators.moving import aligned_frames
from ticklens.operators.passage import first_passage
from ticklens.operators.scoring import zscore
from ticklens.settings import HORIZONS, SLIDE_SECONDS

OUTER_BAND = 3


def scored_on_all_horizons(rows: DataFrame, ticks: DataFrame) -> DataFrame:
    """``rows`` (symbol, event_time, price and more) with ``window`` and ``z``: one row for each horizon that has a score.

    Every row is scored against the moving statistics of ``ticks`` at its latest 10 s boundary.
    """
    boundary = floor_time("event_time", SLIDE_SECONDS * 1000)
    return (
        rows.withColumn("window_end", boundary)
        .join(aligned_frames(ticks), ["symbol", "window_end"])
        .select(*rows.columns, F.inline_outer("windows"))
        .withColumn("z", zscore(F.col("price"), F.col("avg_price"), F.col("std_price")))
        .where(F.col("z").isNotNull())
        .select(*rows.columns, "window", "z")
    )


def scored_side_by_side(rows: DataFrame, ticks: DataFrame) -> DataFrame:
    """``rows`` with ``scores``: the same scores as an array in the order of HORIZONS, NULL where there is none."""
    found = [F.get("windows", F.lit(i)) for i in range(len(HORIZONS))]
    scores = F.array(*[zscore(F.col("price"), w["avg_price"], w["std_price"]) for w in found])
    boundary = floor_time("event_time", SLIDE_SECONDS * 1000)
    return rows.withColumn("window_end", boundary).join(aligned_frames(ticks), ["symbol", "window_end"]).select(*rows.columns, scores.alias("scores"))


def signal_outcomes(ticks: DataFrame, outer_band: int = OUTER_BAND) -> DataFrame:
    """Per symbol, horizon and band of z-scores: scored ticks, and how many saw a higher or a lower price first.

    Every tick is scored against the moving statistics at its latest 10 s boundary. A band is the score cut to a whole
    number toward zero; the outermost ones hold all scores beyond. Ticks that saw neither within 20 s, or both at
    one time, count in ``ticks`` alone.

    The rows of the first-passage search keep symbol, time and price, so they meet the statistics in one join on symbol
    and boundary, and no tick is looked up by its offset.
    """
    higher = F.col("higher_found") & (~F.col("lower_found") | (F.col("higher_window") < F.col("lower_window")))
    lower = F.col("lower_found") & (~F.col("higher_found") | (F.col("lower_window") < F.col("higher_window")))
    moves = first_passage(ticks).select("symbol", "event_time", "price", higher.alias("higher"), lower.alias("lower"))
    band = F.greatest(F.lit(-outer_band), F.least(F.lit(outer_band), F.col("z"))).cast("int").alias("band")
    return scored_on_all_horizons(moves, ticks).groupBy("symbol", "window", band).agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if("higher").alias("higher_first"), F.count_if("lower").alias("lower_first")
    )
