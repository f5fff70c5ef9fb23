"""Trades against scores equal a tick-by-tick replay, whatever blocks the history is cut into. All scores are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ticklens.operators.trades import TOLERANCE, score_trades, turning_scores
from ticklens.settings import HORIZONS

T0 = dt.datetime(2025, 6, 16, 12, 0, 0)
COLUMNS = "symbol string, window string, msg_offset long, event_time timestamp, price double, z double"


def _replay(ticks: list[tuple]) -> set[tuple]:
    """One trade at a time: (side, offset of the opening tick, time and price of the closing one)."""
    trades, opened = set(), None
    for _, _, offset, time, price, z in sorted(ticks, key=lambda t: (t[3], t[2])):
        if opened and (z <= TOLERANCE if opened[0] == "short" else z >= -TOLERANCE):
            trades.add((*opened, time, price))
            opened = None
        if not opened and abs(z) >= 3 - TOLERANCE:
            opened = ("short" if z > 0 else "long", offset)
    return trades | ({(*opened, None, None)} if opened else set())


@pytest.mark.parametrize("block_seconds", [7, 3600])
def test_trades_equal_a_replay(spark, block_seconds):
    rng = random.Random(11)
    levels = [-4.0, -3.0, -1.0, -1e-7, 0.0, 1e-7, 0.5, 2.0, 3.0 - 1e-7, 5.0]
    ticks, expected = [], set()
    for key in [(s, w) for s in ("AAA", "BBB", "CCC") for w in ("30s", "1h")]:
        # Scores wander, so that runs are long enough to span several blocks; some ticks share a time.
        place, own = 5, []
        for i in range(150):
            place = min(len(levels) - 1, max(0, place + rng.choice([-2, -1, 0, 0, 1, 2])))
            own.append((*key, i, T0 + dt.timedelta(seconds=i // 2 * rng.choice([1, 1, 2])), float(rng.randint(1, 9)), levels[place]))
        ticks += own
        expected |= {(*key, *trade) for trade in _replay(own)}
    rows = score_trades(spark.createDataFrame(ticks, COLUMNS), block_seconds=block_seconds).collect()
    assert {(r.symbol, r.window, r.side, r.entry_offset, r.exit_time, r.exit_price) for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        profit = None if r.exit_price is None else (r.exit_price / r.entry_price - 1) * (-1 if r.side == "short" else 1)
        assert r.gain == (profit if profit is None else pytest.approx(profit))


@pytest.mark.parametrize("block_seconds", [7, 3600])
def test_turning_scores_make_the_same_trades(spark, block_seconds):
    rng = random.Random(5)
    ticks = []
    for symbol in ("AAA", "BBB"):
        scores = [0.0] * len(HORIZONS)
        for i in range(300):
            scores = [z + rng.choice([-1.5, -0.5, 0.0, 0.0, 0.5, 1.5]) - z / 8 for z in scores]
            shown = [None if rng.random() < 0.1 else 0.0 if rng.random() < 0.1 else z for z in scores]
            ticks.append((symbol, i, T0 + dt.timedelta(seconds=i // 2), float(rng.randint(1, 9)), shown))
    scored = spark.createDataFrame(ticks, "symbol string, msg_offset long, event_time timestamp, price double, scores array<double>")
    turning = turning_scores(scored, block_seconds=block_seconds)
    rows = [(s, label, i, time, price, z) for s, i, time, price, shown in ticks for (label, _), z in zip(HORIZONS, shown, strict=True) if z is not None]
    every = score_trades(spark.createDataFrame(rows, COLUMNS), block_seconds=block_seconds)
    found = score_trades(turning, block_seconds=block_seconds)
    assert turning.count() < len(rows) * 0.8
    assert sorted(map(str, found.collect())) == sorted(map(str, every.collect())) and not every.isEmpty()


def test_no_scores_no_trades(spark):
    assert score_trades(spark.createDataFrame([], COLUMNS)).count() == 0
