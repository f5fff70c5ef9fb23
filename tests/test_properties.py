"""Properties checked against brute force on small random ticks.

Made-up ticks of two symbols over a few minutes, with repeated stamps, runs of equal prices
and gaps, are scored by the Spark plans and by direct Python loops over the definitions.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from ticklens.operators import moving, passage
from ticklens.settings import HORIZONS

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _ticks(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    price = {"AAA": 100.0, "BBB": 0.5}
    for i in range(n):
        sym = "AAA" if rnd.random() < 0.7 else "BBB"
        t = rnd.randrange(0, 4000) * 0.1 if rnd.random() < 0.9 else rnd.randrange(0, 40) * 10.0
        if rnd.random() < 0.6:
            price[sym] = round(price[sym] * (1 + rnd.gauss(0, 0.001)), 4)
        rows.append((i, sym, price[sym], T0 + dt.timedelta(seconds=round(t, 1))))
    return rows


def _brute_moving(rows):
    out = {}
    by_sym = {}
    for _, sym, price, ts in rows:
        by_sym.setdefault(sym, []).append((ts, price))
    for sym, items in by_sym.items():
        ends = set()
        for ts, _ in items:
            secs = (ts - T0).total_seconds()
            first = (math.floor(secs / 10) + 1) * 10
            for k in range(0, 360):
                ends.add(first + 10 * k)
        for end in ends:
            e = T0 + dt.timedelta(seconds=end)
            for label, w in HORIZONS:
                ps = [p for ts, p in items if e - dt.timedelta(seconds=w) <= ts < e]
                if ps:
                    std = None if len(ps) == 1 else (0.0 if min(ps) == max(ps) else statistics.stdev(ps))
                    out[(sym, e, label)] = (len(ps), statistics.fmean(ps), std)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("seed", [1, 2])
def test_all_horizons_equal_brute_force(spark, seed):
    rows = _ticks(seed)
    df = spark.createDataFrame(rows, "msg_offset long, symbol string, price double, event_time timestamp")
    got = {(r["symbol"], r["window_end"], r["window"]): (r["n"], r["avg_price"], r["std_price"])
           for r in moving.moving_stats_all_horizons(df).collect()}
    want = _brute_moving(rows)
    assert set(got) == set(want)
    for key, (n, avg, std) in want.items():
        gn, gavg, gstd = got[key]
        assert gn == n and _close(gavg, avg) and _close(gstd, std), (key, got[key], want[key])


@pytest.mark.parametrize("seed", [3])
def test_small_blocks_give_the_same_frames(spark, seed):
    rows = _ticks(seed)
    df = spark.createDataFrame(rows, "msg_offset long, symbol string, price double, event_time timestamp")
    day = moving.horizon_frames(df).collect()
    blocks = moving.horizon_frames(df, block_panes=400).collect()
    def key(r):
        return (r["symbol"], r["window_end"])

    a = sorted(day, key=key)
    b = sorted(blocks, key=key)
    assert [key(r) for r in a] == [key(r) for r in b]
    for x, y in zip(a, b):
        for v, w in zip(x["windows"], y["windows"], strict=True):
            assert (v["window"], v["n"]) == (w["window"], w["n"])
            assert _close(v["avg_price"], w["avg_price"]) and _close(v["std_price"], w["std_price"])


def test_tiny_spreads_far_from_the_least_price_stay_exact(spark):
    """One low price, then a long flat run with single ticks a cent off: moments about the low price would cancel."""
    prices = [1.0] + [68400.1] * 150 + [68400.11] + [68400.1] * 80 + [68400.12, 5.0] + [68400.1] * 60
    rows = [(k, "AAA", price, T0 + dt.timedelta(seconds=7 * k)) for k, price in enumerate(prices)]
    df = spark.createDataFrame(rows, "msg_offset long, symbol string, price double, event_time timestamp")
    want = _brute_moving(rows)
    got = moving.moving_stats_all_horizons(df).collect()
    assert len(got) == len(want)
    for r in got:
        n, avg, std = want[r["symbol"], r["window_end"], r["window"]]
        assert r["n"] == n and _close(r["avg_price"], avg) and (r["std_price"] == std or math.isclose(r["std_price"], std, rel_tol=1e-7)), (r, std)


def _brute_passage(rows, horizon=20.0):
    out = {}
    for off, sym, price, ts in rows:
        hi = lo = None
        for _, s2, p2, t2 in rows:
            dt_s = (t2 - ts).total_seconds()
            if s2 == sym and 0 < dt_s <= horizon:
                if p2 > price and (hi is None or dt_s < hi):
                    hi = dt_s
                if p2 < price and (lo is None or dt_s < lo):
                    lo = dt_s
        out[off] = (hi if hi is not None else horizon, lo if lo is not None else horizon)
    return out


@pytest.mark.parametrize("seed", [4])
def test_first_passage_equals_brute_force(spark, seed):
    rows = _ticks(seed, n=200)
    df = spark.createDataFrame(rows, "msg_offset long, symbol string, price double, event_time timestamp")
    got = {r["msg_offset"]: (r["higher_window"], r["lower_window"]) for r in passage.first_passage(df, bucket_seconds=60).collect()}
    want = _brute_passage(rows)
    assert set(got) == set(want)
    for k, (hi, lo) in want.items():
        assert _close(got[k][0], hi) and _close(got[k][1], lo), (k, got[k], want[k])
