"""Data-quality and coverage reports over the tick pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.times import grid_index, grid_time, micros
from ticklens.settings import HORIZON_LABELS, MICROS_PER_SECOND, SLIDE_SECONDS

DEFAULT_LATENESS_SECONDS = 10
DEFAULT_ORDER_BLOCK_SECONDS = 1
SECONDS_PER_DAY = 86_400


def late_arrivals(
    ticks: DataFrame,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    block_seconds: int = DEFAULT_ORDER_BLOCK_SECONDS,
    group_blocks: int = 3600,
) -> DataFrame:
    """Valid ticks that reached the log more than ``lateness_seconds`` behind the event-time frontier.

    The frontier of a tick is the greatest event time among valid ticks before it in log
    order (log_time, then msg_offset), across all symbols. It is a running maximum over the
    whole log, computed without a global sort, in three levels: each block of log time
    (default one second) takes its running maximum on its own; each group of blocks (default
    an hour) takes a prefix over its block maxima; one small pass over the group maxima (one
    row per hour of log) takes the prefix across groups. Both prefixes are joined back.
    """
    block_us = block_seconds * MICROS_PER_SECOND
    lt = micros("log_time")
    t = ticks.select(
        "msg_offset", "symbol", "event_time", "log_time",
        # Never NULL: the joins below then add no filter, and all branches share one read of the ticks.
        F.coalesce(((lt - F.pmod(lt, F.lit(block_us))) / F.lit(block_us)).cast("long"), F.lit(-1).cast("long")).alias("block"),
    )
    in_block = Window.partitionBy("block").orderBy("log_time", "msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = t.withColumn("local_front", F.max("event_time").over(in_block))
    group = (F.col("block") - F.pmod(F.col("block"), F.lit(group_blocks))) / F.lit(group_blocks)
    block_max = t.groupBy("block").agg(F.max("event_time").alias("block_max")).withColumn("grp", group.cast("long"))
    in_group = Window.partitionBy("grp").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_prior = block_max.select("block", "grp", F.max("block_max").over(in_group).alias("prior_in_group"))
    group_max = block_max.groupBy("grp").agg(F.max("block_max").alias("group_max"))
    before = Window.orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    group_prior = group_max.select("grp", F.max("group_max").over(before).alias("prior_groups"))
    prior = block_prior.join(group_prior, "grp", "left").select(
        "block", F.greatest("prior_in_group", "prior_groups").alias("prior_front")
    )
    frontier = F.greatest(F.col("local_front"), F.col("prior_front"))
    lateness = (micros(frontier) - micros("event_time")) / F.lit(float(MICROS_PER_SECOND))
    return (
        local.join(prior, "block", "left")
        .withColumn("lateness_s", lateness)
        .where(F.col("lateness_s") > lateness_seconds)
        .select("msg_offset", "symbol", "event_time", "log_time", "lateness_s")
    )


def duplicate_stamps(ticks: DataFrame) -> DataFrame:
    """(symbol, event_time) held by two or more valid ticks, with their count and price spread."""
    return (
        ticks.groupBy("symbol", "event_time")
        .agg(
            F.count(F.lit(1)).cast("long").alias("ticks"),
            F.countDistinct("price").cast("long").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("ticks") >= 2)
    )


def zscore_alerts(documents: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Loaded documents whose |z| reaches ``threshold``, with the direction of the move."""
    return documents.where(
        F.col("zscore_price").isNotNull() & (F.abs(F.col("zscore_price")) >= F.lit(float(threshold)))
    ).select(
        "msg_offset",
        "pos",
        "symbol",
        "timestamp",
        "window",
        "zscore_price",
        F.when(F.col("zscore_price") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def zscore_coverage(ticks: DataFrame, records: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Per symbol: valid ticks, those on a slide boundary, those matching a record, and the share.

    Ticks are counted per symbol and whole second, all others of a symbol together (no record
    time can equal theirs), so the join with the record keys sees counts, not ticks.
    """
    us = micros("event_time")
    on_grid = F.pmod(us, F.lit(slide_seconds * MICROS_PER_SECOND)) == 0
    whole = F.pmod(us, F.lit(MICROS_PER_SECOND)) == 0
    counts = ticks.groupBy("symbol", F.when(whole, F.col("event_time")).alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(on_grid, True)).alias("n_on_grid")
    )
    keys = (
        records.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
        .select("symbol", F.col("timestamp").alias("at"))
        .distinct()
        .withColumn("recorded", F.lit(True))
    )
    return (
        counts.join(keys, ["symbol", "at"], "left")
        .groupBy("symbol")
        .agg(
            F.sum("n").alias("ticks"),
            F.sum("n_on_grid").alias("on_boundary"),
            F.coalesce(F.sum(F.when(F.col("recorded"), F.col("n"))), F.lit(0).cast("long")).alias("scored"),
        )
        .withColumn("share_scored", F.col("scored") / F.col("ticks"))
    )


def record_gaps(record_times: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Runs of missing slide boundaries between consecutive records of a symbol.

    ``record_times`` has symbol and window_end. Records are ordered within each day; then the
    last one of a day, if there is no later one in it, looks up the first of the next day that has any.
    """
    per_day = SECONDS_PER_DAY // slide_seconds
    day = F.floor(F.col("idx") / F.lit(per_day))
    in_day = Window.partitionBy("symbol", "day")
    # Last records of days share one partition a symbol; the others stay with their day.
    across = Window.partitionBy("symbol", F.when(F.col("next_idx").isNotNull(), F.col("day"))).orderBy("idx")
    return (
        record_times.select("symbol", grid_index("window_end", slide_seconds).alias("idx"))
        .withColumn("day", day)
        .withColumn("next_idx", F.lead("idx").over(in_day.orderBy("idx")))
        .withColumn("day_first", F.min("idx").over(in_day))
        .where(F.col("next_idx").isNull() | (F.col("next_idx") - F.col("idx") > 1))
        .withColumn("next_idx", F.coalesce("next_idx", F.lead("day_first").over(across)))
        .where(F.col("next_idx") - F.col("idx") > 1)
        .select(
            "symbol",
            grid_time(F.col("idx") + 1, slide_seconds).alias("gap_start"),
            grid_time(F.col("next_idx") - 1, slide_seconds).alias("gap_end"),
            (F.col("next_idx") - F.col("idx") - 1).cast("long").alias("missing"),
        )
    )


def _close(a: Column, b: Column, rel: float) -> Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(near, F.lit(False))


def reconcile_moving(computed: DataFrame, logged: DataFrame, rel_tolerance: float = 1e-9) -> DataFrame:
    """Compare recomputed aligned statistics with logged entries per (symbol, window_end, window).

    status: 'missing' (nothing logged), 'extra' (nothing computed), 'match' (a logged entry
    agrees on mean and deviation within ``rel_tolerance``), else 'differs'.
    """
    c = computed.select(
        "symbol", "window_end", "window",
        F.col("avg_price").alias("c_avg"), F.col("std_price").alias("c_std"), F.lit(True).alias("c_here"),
    )
    lg = logged.where(
        F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & F.col("window").isin(*HORIZON_LABELS)
    ).select(
        "symbol",
        F.col("timestamp").alias("window_end"),
        "window",
        F.col("avg_price").alias("l_avg"),
        F.col("std_price").alias("l_std"),
        F.lit(True).alias("l_here"),
    )
    joined = c.join(lg, ["symbol", "window_end", "window"], "full_outer")
    agrees = F.col("c_here") & F.col("l_here") & _close(F.col("c_avg"), F.col("l_avg"), rel_tolerance) & _close(
        F.col("c_std"), F.col("l_std"), rel_tolerance
    )
    return (
        joined.groupBy("symbol", "window_end", "window")
        .agg(
            F.count(F.col("l_here")).cast("long").alias("n_logged"),
            F.max(F.coalesce(F.col("c_here"), F.lit(False))).alias("computed"),
            F.max(F.coalesce(agrees, F.lit(False))).alias("agrees"),
        )
        .select(
            "symbol",
            "window_end",
            "window",
            "n_logged",
            F.when(F.col("n_logged") == 0, F.lit("missing"))
            .when(~F.col("computed"), F.lit("extra"))
            .when(F.col("agrees"), F.lit("match"))
            .otherwise(F.lit("differs"))
            .alias("status"),
        )
    )
