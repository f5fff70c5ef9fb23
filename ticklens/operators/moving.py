"""Moving mean and sample deviation over sliding horizons, every 10 s per symbol.

For symbol ``s``, window end ``E`` (a UTC multiple of 10 s) and horizon ``W``, the window holds
the ticks of ``s`` with ``E - W <= event_time < E``.

Plan, chosen for scale:

1. Ticks are summarised into 10 s panes per symbol (count, sum, M2, min, max). The map-side
   partial aggregate collapses a hot symbol's ticks before the shuffle, so what follows is
   bounded by time, not by tick volume.
2. Panes are grouped by symbol and a time block (default one day) with the last hour of the
   previous block copied in as context, so no window partition grows with history.
3. Each pane emits the window ends that follow it up to the next pane (at most the longest
   output horizon), so the grid of ends is generated once, without a self-join.
4. Running totals of pane moments are kept in time order. A window is the difference between the
   totals before its end and before its start, so every horizon costs the same. The totals are
   split so that their differences lose nothing (see ``_totals``).
5. Where the moments of a window cancel (a spread tiny next to the distance from the block's least price),
   its panes are merged instead. Only the neighbourhood of such windows collects panes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.stats import finished, merged_panes, pane_summary_aggs, part
from ticklens.functions.times import grid_index, grid_time, iso_seconds
from ticklens.functions.values import once
from ticklens.settings import HORIZONS, SLIDE_SECONDS, UNDEFINED_SENTINEL, WARNING_PREFIX

DEFAULT_BLOCK_PANES = 8640  # one day of 10 s panes per window partition
PANE_VALUES = ("n", "s", "m2", "mn", "mx")

# A window's M2 is taken from moments only where at least this part of them is left after cancelling.
LEAST_LEFT = 1e-5


def pane_summaries(ticks: DataFrame, pane_seconds: int = SLIDE_SECONDS, boundary_ticks: bool = False) -> DataFrame:
    """symbol, pane index and the pane summary (n, s, m2, mn, mx) of valid ticks.

    With ``boundary_ticks`` each pane also lists (msg_offset, price) of the ticks stamped
    exactly at its start: the ticks scored against the record ending there.
    """
    aggs = pane_summary_aggs(F.col("price"))
    if boundary_ticks:
        at_start = F.pmod(F.unix_micros("event_time"), F.lit(pane_seconds * 1_000_000)) == 0
        aggs.append(F.collect_list(F.when(at_start, F.struct("msg_offset", "price"))).alias("boundary_ticks"))
    return ticks.groupBy("symbol", grid_index("event_time", pane_seconds).alias("pane")).agg(*aggs)


def _panes_in(horizon_seconds: int, pane_seconds: int) -> int:
    if horizon_seconds % pane_seconds:
        raise ValueError(f"horizon {horizon_seconds}s is not a multiple of the {pane_seconds}s slide")
    return horizon_seconds // pane_seconds


def horizon_frames(
    ticks: DataFrame,
    horizons: Sequence[tuple[str, int]] = HORIZONS,
    emit_seconds: int | None = None,
    pane_seconds: int = SLIDE_SECONDS,
    block_panes: int = DEFAULT_BLOCK_PANES,
    with_boundary_ticks: bool = False,
) -> DataFrame:
    """:func:`pane_frames` of ticks."""
    panes = pane_summaries(ticks, pane_seconds, boundary_ticks=with_boundary_ticks)
    return pane_frames(panes, horizons, emit_seconds, pane_seconds, block_panes, with_boundary_ticks)


def pane_frames(
    panes: DataFrame,
    horizons: Sequence[tuple[str, int]] = HORIZONS,
    emit_seconds: int | None = None,
    pane_seconds: int = SLIDE_SECONDS,
    block_panes: int = DEFAULT_BLOCK_PANES,
    with_boundary_ticks: bool = False,
) -> DataFrame:
    """One row per (symbol, window end) that may hold a tick, with the statistics of each horizon.

    ``panes`` has the columns of :func:`pane_summaries`, one row per symbol and pane.

    ``emit_seconds`` bounds how far after a pane ends are generated and kept: the shortest
    horizon for aligned records, the longest for every non-empty window. Every row returned
    has a tick within ``emit_seconds`` before its end. Columns: symbol, window_end and ``windows``, an
    array in horizon order of window (the label), n, avg_price and std_price.
    """
    carry = ["boundary_ticks"] if with_boundary_ticks else []
    ends = ends_after(panes, horizons, emit_seconds, pane_seconds, block_panes, carry)
    return finished_frames(window_parts(ends, horizons, pane_seconds), pane_seconds, [F.col(c).alias("ticks_at_end") for c in carry])


def frames_at(panes: DataFrame, ends: DataFrame, horizons: Sequence[tuple[str, int]] = HORIZONS, pane_seconds: int = SLIDE_SECONDS, block_panes: int = DEFAULT_BLOCK_PANES) -> DataFrame:
    """``ends`` (symbol, window_end and more) with ``windows`` from ``panes``; no other end is computed."""
    more = [c for c in ends.columns if c not in ("symbol", "window_end")]
    longest = max(_panes_in(w, pane_seconds) for _, w in horizons)
    idx = grid_index("window_end", pane_seconds)
    wanted = ends.select("symbol", idx.alias("idx"), _block(idx, block_panes).alias("block"), F.lit(True).alias("wanted"), *more)
    known = panes.select("symbol", F.col("pane").alias("idx"), F.explode(_blocks(F.col("pane"), longest, block_panes)).alias("block"), F.lit(False).alias("wanted"), _summary().alias("summary"))
    rows = known.unionByName(wanted, allowMissingColumns=True)
    return finished_frames(window_parts(rows, horizons, pane_seconds), pane_seconds, more)


def finished_frames(parts: DataFrame, pane_seconds: int = SLIDE_SECONDS, more: Sequence[Column | str] = ()) -> DataFrame:
    """symbol, window_end and ``windows`` of ends with part statistics (see :func:`window_parts`)."""
    windows = F.transform("parts", lambda p: finished(p["window"], p["part"])).alias("windows")
    return parts.select("symbol", grid_time(F.col("idx"), pane_seconds).alias("window_end"), windows, *more)


def _block(pane: Column, block_panes: int) -> Column:
    return F.floor(pane / F.lit(block_panes)).cast("long")


def _blocks(pane: Column, longest: int, block_panes: int) -> Column:
    """A pane's block, and the next one too if the pane belongs to the last hour before it."""
    if block_panes <= longest:
        raise ValueError("a block must be longer than the longest horizon")
    block = _block(pane, block_panes)
    return F.when(F.pmod(pane, F.lit(block_panes)) >= block_panes - longest, F.array(block, block + 1)).otherwise(F.array(block))


def _summary() -> Column:
    """What a pane holds, NULL if it holds no tick that counts."""
    return F.when(F.col("n") > 0, F.struct(F.col("pane").alias("idx"), *PANE_VALUES))


def ends_after(panes: DataFrame, horizons: Sequence[tuple[str, int]], emit_seconds: int | None, pane_seconds: int = SLIDE_SECONDS, block_panes: int = DEFAULT_BLOCK_PANES, carry: Sequence[str] = ()) -> DataFrame:
    """The panes of each symbol and block in one table with the window ends that follow them.

    Columns: symbol, block, idx, ``summary`` of the pane that starts there, if any, ``wanted`` (the row is a
    window end of this block with a pane within ``emit_seconds`` before it), and ``carry`` of that pane.
    """
    longest = max(_panes_in(w, pane_seconds) for _, w in horizons)
    emit = _panes_in(emit_seconds, pane_seconds) if emit_seconds else longest
    ordered = Window.partitionBy("symbol", "block").orderBy("pane")
    last_end = F.least(F.col("pane") + emit, F.coalesce(F.col("next_pane") - 1, F.col("pane") + emit))
    own = _block(F.col("idx"), block_panes) == F.col("block")
    first = F.col("offset") == 0
    return (
        panes.select("symbol", "pane", _summary().alias("summary"), *carry, F.explode(_blocks(F.col("pane"), longest, block_panes)).alias("block"))
        .withColumns({"next_pane": F.lead("pane").over(ordered), "before": F.lag("pane").over(ordered)})
        .select("symbol", "block", "summary", "before", *carry, F.posexplode(F.sequence(F.col("pane"), last_end)).alias("offset", "idx"))
        # Rows outside the block's own range feed later windows (carried panes) or belong to the
        # next block (ends past its start), which generates them itself.
        .where(first | own)
        .select("symbol", "block", "idx", F.when(first, F.col("summary")).alias("summary"), (own & (~first | F.coalesce(F.col("idx") - F.col("before") <= emit, F.lit(False)))).alias("wanted"), *[F.when(first, F.col(c)).alias(c) for c in carry])
    )


def _totals(rows: DataFrame) -> DataFrame:
    """``rows`` with ``total``: at each pane, the moments of all panes of its block so far.

    Moments are taken about the block's least price ``least``. Each is split into a part on a grid so coarse
    that its totals are exact, and a rest so small that its rounding doesn't matter; differences
    of totals are then as exact as sums over the window alone. ``alike`` counts the latest ticks of one price.
    """
    block = Window.partitionBy("symbol", "block")
    ordered = block.orderBy("idx")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    n, low, high = F.col("summary.n"), F.col("summary.mn"), F.col("summary.mx")
    rows = rows.withColumns({"least": F.min(low).over(block), "reach": F.max(high).over(block) - F.min(low).over(block), "ticks": F.sum(n).over(block), "within": F.sum("summary.m2").over(block)})
    apart = F.col("summary.s") - n * F.col("least")
    moments = {
        "r1": (apart, F.col("ticks") * F.col("reach")),
        "r2": (apart * apart / n, F.col("ticks") * F.col("reach") * F.col("reach")),
        "q": (F.col("summary.m2"), F.col("within")),
    }
    split = {}
    for name, (value, bound) in moments.items():
        coarse = (value + bound * 4) - bound * 4
        split |= {f"{name}_coarse": F.sum(coarse).over(so_far), f"{name}_rest": F.sum(value - coarse).over(so_far)}
    previous = F.last(F.when(n.isNotNull(), F.struct(low.alias("low"), high.alias("high"))), True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns(split | {"n": F.sum(n).over(so_far), "previous": previous})
    goes_on = (low == high) & (F.col("previous.low") == low) & (F.col("previous.high") == low)
    start = F.when(n.isNotNull() & ~F.coalesce(goes_on, F.lit(False)), F.col("n") - F.when(low == high, n).otherwise(0))
    alike = (F.col("n") - F.last(start, True).over(so_far)).alias("alike")
    total = F.when(n.isNotNull(), F.struct("n", *split, alike, high.alias("price")))
    return rows.withColumn("total", total).drop("reach", "ticks", "within", "previous", "n", *split)


def window_parts(rows: DataFrame, horizons: Sequence[tuple[str, int]], pane_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """The wanted ends of ``rows`` (see :func:`ends_after`) with ``parts``: the part statistics of each horizon.

    An entry has window (the label), panes (its length) and part (see ``functions.stats``), NULL without a tick.
    """
    given = [c for c in rows.columns if c not in ("summary", "wanted")]
    ordered = Window.partitionBy("symbol", "block").orderBy("idx")
    before = lambda panes: F.last("total", True).over(ordered.rangeBetween(Window.unboundedPreceding, -panes - 1))
    spans = [(label, _panes_in(seconds, pane_seconds)) for label, seconds in horizons]
    rows = _totals(rows).withColumns({"end": before(0)} | {f"before {label}": before(k) for label, k in spans})
    starts = F.array(*[F.struct(F.lit(label).alias("window"), F.lit(k).alias("panes"), F.col(f"`before {label}`").alias("start")) for label, k in spans])

    def moments(s: Column) -> Column:
        less = lambda name: F.col("end")[name] - F.coalesce(s["start"][name], F.lit(0))
        return F.struct(s["window"].alias("window"), s["panes"].alias("panes"), F.nullif(less("n"), F.lit(0)).alias("n"), *[(less(f"{m}_coarse") + less(f"{m}_rest")).alias(m) for m in ("r1", "r2", "q")])

    def statistics(m: Column) -> Column:
        same = m["n"] <= F.col("end.alike")
        m2 = m["q"] + m["r2"] - m["r1"] * m["r1"] / m["n"]
        found = part(m["n"], F.when(same, F.col("end.price")).otherwise(F.col("least") + m["r1"] / m["n"]), m2, same)
        sure = same | (m2 >= m["r2"] * LEAST_LEFT)
        return F.struct(m["window"].alias("window"), m["panes"].alias("panes"), F.when(m["n"].isNotNull(), found).alias("part"), F.coalesce(sure, F.lit(True)).alias("sure"))

    parts = F.transform(F.transform(starts, moments), statistics)
    return _merged_where_unsure(rows.select(*given, "summary", "wanted", F.when(F.col("wanted"), parts).alias("parts")), max(k for _, k in spans)).select(*given, "parts")


def _merged_where_unsure(rows: DataFrame, longest: int) -> DataFrame:
    """The wanted ends, with the parts whose moments cancel merged from their panes.

    Rows further from any such end than the longest horizon are partitions of their own there, so they collect nothing.
    """
    unsure = F.when(F.exists("parts", lambda p: ~p["sure"]), F.col("idx"))
    later = Window.partitionBy("symbol", "block").orderBy(F.desc("idx")).rangeBetween(Window.unboundedPreceding, 0)
    alone = F.when(F.coalesce(F.col("next_unsure") - F.col("idx") > longest, F.lit(True)), F.col("idx"))
    near = Window.partitionBy("symbol", "block", "alone").orderBy("idx").rangeBetween(-longest, -1)
    rows = rows.withColumn("next_unsure", F.last(unsure, True).over(later)).withColumn("alone", alone)
    rows = rows.withColumn("near", F.collect_list("summary").over(near)).where("wanted")

    def merged(p: Column) -> Column:
        panes = F.filter("near", lambda pane: pane["idx"] >= F.col("idx") - p["panes"])
        return F.struct(p["window"].alias("window"), p["panes"].alias("panes"), F.when(p["sure"], p["part"]).otherwise(once(panes, merged_panes)).alias("part"))

    return rows.withColumn("parts", F.transform("parts", merged))


def moving_stats_30s(ticks: DataFrame) -> DataFrame:
    """symbol, window_end, n, avg_price, std_price of the 30 s horizon where it holds a tick."""
    frames = horizon_frames(ticks, horizons=HORIZONS[:1], emit_seconds=HORIZONS[0][1])
    return _long_form(frames).drop("window")


def _long_form(frames: DataFrame) -> DataFrame:
    # inline_outer: the array is never empty, and unlike inline it gets no inferred size filter,
    # which the optimizer would push below the merges and so evaluate them twice.
    return frames.select("symbol", "window_end", F.inline_outer("windows"))


def moving_stats_all_horizons(ticks: DataFrame, horizons: Sequence[tuple[str, int]] = HORIZONS) -> DataFrame:
    """Long form (symbol, window_end, window, n, avg_price, std_price) of every non-empty window."""
    return _long_form(horizon_frames(ticks, horizons=horizons)).where(F.col("n") > 0)


def aligned_frames(
    ticks: DataFrame, horizons: Sequence[tuple[str, int]] = HORIZONS, with_boundary_ticks: bool = False
) -> DataFrame:
    """Frames only at ends whose shortest horizon holds a tick (then every longer one does).

    With ``with_boundary_ticks`` each frame also carries ``ticks_at_end``: (msg_offset, price)
    of the ticks stamped exactly at its end, NULL when no tick falls in the pane there.
    """
    _, shortest = min(horizons, key=lambda h: h[1])
    return horizon_frames(ticks, horizons=horizons, emit_seconds=shortest, with_boundary_ticks=with_boundary_ticks)


def moving_stats_aligned(ticks: DataFrame, horizons: Sequence[tuple[str, int]] = HORIZONS) -> DataFrame:
    """Long form of the aligned ends: exactly one row per horizon, NULL deviation for one tick."""
    return _long_form(aligned_frames(ticks, horizons))


def wire_entry(entry: Column) -> Column:
    """One published horizon entry: -1.0 and a warning where a statistic is undefined."""
    missing = entry["avg_price"].isNull() | entry["std_price"].isNull()
    return F.struct(
        entry["window"].alias("window"),
        F.coalesce(entry["avg_price"], F.lit(UNDEFINED_SENTINEL)).alias("avg_price"),
        F.coalesce(entry["std_price"], F.lit(UNDEFINED_SENTINEL)).alias("std_price"),
        F.when(missing, F.concat(F.lit(WARNING_PREFIX), entry["window"])).alias("warning"),
    )


def moving_records(ticks: DataFrame, horizons: Sequence[tuple[str, int]] = HORIZONS) -> DataFrame:
    """Aligned moving records as published: symbol, timestamp text, windows in horizon order.

    An undefined statistic is written as -1.0 with a warning naming the horizon.
    """
    return records_of(aligned_frames(ticks, horizons))


def records_of(frames: DataFrame) -> DataFrame:
    """Aligned frames in the published form."""
    return frames.select("symbol", iso_seconds("window_end").alias("timestamp"), F.transform("windows", wire_entry).alias("windows"))


def in_time_range(ticks: DataFrame, start=None, end=None) -> DataFrame:
    """Ticks needed to backfill window ends in [start, end): the hour before start onward."""
    longest = max(w for _, w in HORIZONS)
    out = ticks
    if start is not None:
        out = out.where(F.col("event_time") >= F.lit(start).cast("timestamp") - F.expr(f"INTERVAL {longest} SECONDS"))
    if end is not None:
        out = out.where(F.col("event_time") < F.lit(end).cast("timestamp"))
    return out
