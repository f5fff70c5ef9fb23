"""Trades against extreme z-scores: what selling high and buying low scores would have gained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.times import micros
from ticklens.settings import HORIZONS, MICROS_PER_SECOND

#: A score this close to a level counts as having reached it.
TOLERANCE = 1e-6
BLOCK_SECONDS = 3600


def _run_numbers(rows: DataFrame, within: Window, starts: Column) -> DataFrame:
    return rows.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn("run", F.sum("starts").over(within))


def _side(z: Column) -> Column:
    return F.when(z > TOLERANCE, 1).when(z < -TOLERANCE, -1).otherwise(0)


def _block(block_seconds: int) -> Column:
    return F.floor(micros("event_time") / F.lit(block_seconds * MICROS_PER_SECOND))


def turning_scores(scored: DataFrame, threshold: float = 3.0, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Those scores that trades depend on, a row each: symbol, window, msg_offset, event_time, price, z.

    ``scored`` has the scores of a tick side by side (``scores``, in the order of HORIZONS). A score matters if it is extreme or
    if the tick before, within a block of time, wasn't on the same side of 0. So ticks are sorted once for all
    horizons, and few rows are left to find the trades in.
    """
    in_block = Window.partitionBy("symbol", _block(block_seconds)).orderBy("event_time", "msg_offset")

    def turning(i: int, label: str) -> Column:
        z, before = F.get("scores", F.lit(i)), F.get("before", F.lit(i))
        matters = (F.abs(z) >= threshold - TOLERANCE) | before.isNull() | (_side(z) != _side(before))
        return F.when(z.isNotNull() & matters, F.struct(F.lit(label).alias("window"), z.alias("z")))

    found = F.array_compact(F.array(*[turning(i, label) for i, (label, _) in enumerate(HORIZONS)]))
    rows = scored.withColumn("before", F.lag("scores").over(in_block))
    return rows.select("symbol", "msg_offset", "event_time", "price", F.inline(found))


def score_trades(scores: DataFrame, threshold: float = 3.0, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """The trades of each symbol and horizon, from scored ticks: symbol, window, msg_offset, event_time, price, z.

    A score of ``threshold`` or more opens a short trade, which the next score of 0 or less closes; long trades
    mirror that. One trade is open at a time, and the tick that closes it may open the next. So a trade belongs to a run
    of scores on one side of 0: the first extreme score opens it, and the first tick after the run closes it. A
    trade that is never closed has no exit and no gain.

    Runs are found within blocks of time first. Then the first and the last run of every block are joined across
    blocks, so no task holds the history of a symbol.
    """
    z = F.col("z")
    tick = F.struct("event_time", "msg_offset", "price")
    rows = scores.select(
        "symbol",
        "window",
        _block(block_seconds).alias("block"),
        _side(z).alias("side"),
        tick.alias("tick"),
        F.when(F.abs(z) >= threshold - TOLERANCE, tick).alias("extreme"),
    )
    in_block = Window.partitionBy("symbol", "window", "block").orderBy("tick")
    numbered = _run_numbers(rows, in_block, F.lag("side").over(in_block) != F.col("side"))
    runs = numbered.groupBy("symbol", "window", "block", "run", "side").agg(F.min("tick").alias("tick"), F.min("extreme").alias("entry"))
    runs = runs.drop("run").withColumns({"first": F.lag("side").over(in_block).isNull(), "after": F.lead("tick").over(in_block)})
    # Runs at the edge of a block share one partition for each symbol and horizon; the others stay with their block.
    runs = runs.withColumn("part", F.when(~F.col("first") & F.col("after").isNotNull(), F.col("block")))
    across = Window.partitionBy("symbol", "window", "part").orderBy("tick")
    goes_on = F.col("first") & (F.lag("side").over(across) == F.col("side"))
    runs = _run_numbers(runs.withColumn("after", F.coalesce("after", F.lead("tick").over(across))), across, ~F.coalesce(goes_on, F.lit(False)))
    # The piece that starts last tells what follows the whole run; nothing follows where it has no next tick.
    whole = runs.groupBy("symbol", "window", "part", "run", "side").agg(F.min("entry").alias("entry"), F.max(F.struct("tick", "after"))["after"].alias("exit"))
    gain = (F.col("exit.price") / F.col("entry.price") - 1) * -F.col("side")
    return whole.where((F.col("side") != 0) & F.col("entry").isNotNull()).select(
        "symbol",
        "window",
        F.when(F.col("side") > 0, F.lit("short")).otherwise(F.lit("long")).alias("side"),
        F.col("entry.msg_offset").alias("entry_offset"),
        F.col("entry.event_time").alias("entry_time"),
        F.col("entry.price").alias("entry_price"),
        F.col("exit.event_time").alias("exit_time"),
        F.col("exit.price").alias("exit_price"),
        gain.alias("gain"),
    )
