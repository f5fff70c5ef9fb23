"""The report of late ticks, scores as a stream, replayed rejects and queries that stop together. All ticks are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from ticklens.operators.records import decode_moving
from ticklens.operators.ticks import valid_ticks
from ticklens.plans import jobs as batch_jobs
from ticklens.settings import HORIZONS
from ticklens.sources.tables import LOG_SCHEMA

T0 = dt.datetime(2025, 6, 16, 12, 0, 0)
ONCE = {"availableNow": True}


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _text(seconds: float) -> str:
    return _at(seconds).isoformat(timespec="milliseconds") + "Z"


def _tick(offset: int, logged: float, seconds: float, price: float = 100.0, symbol: str = "AAA") -> tuple:
    value = json.dumps({"symbol": symbol, "price": price, "event_time": _text(seconds)})
    return offset, _at(logged), None, value


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _late_log() -> list[tuple[int, float, float]]:
    """(offset, log second, event second) with lags from none to over an hour, and a quiet stretch of the log."""
    rng = random.Random(3)
    logged = sorted([*(rng.uniform(0, 120) for _ in range(60)), *(rng.uniform(4000, 4100) for _ in range(60))])
    return [(i, at, round(at - rng.choice([0, 0, 1, 15, 40, 400, 3700]), 1)) for i, at in enumerate(logged)]


def _left_out(log: list[tuple[int, float, float]], lateness: int) -> dict:
    """Tick by tick and window by window: (ticks, late, lost, left out) by batch and horizon."""
    found = {}
    for _, logged, event in log:
        batch = logged // 10 * 10
        front = max((e for _, at, e in log if at < batch - 10), default=None)
        for label, seconds in HORIZONS:
            first = event // 10 * 10 + 10
            ends = [first + 10 * i for i in range(seconds // 10)]
            missed = sum(front is not None and end <= front - lateness for end in ends)
            now = found.get((batch, label), (0, 0, 0, 0))
            found[batch, label] = tuple(a + b for a, b in zip(now, (1, missed > 0, missed == len(ends), missed), strict=True))
    return found


def _figures(report) -> dict:
    rows = report.collect()
    found = {((r.batch_start - T0).total_seconds(), r.window): (r.ticks, r.late_ticks, r.lost_ticks, r.left_out) for r in rows}
    assert len(found) == len(rows)
    return found


def test_replayed_rejects_are_published_once_and_the_rest_stays(spark, tmp_path):
    def message(offset, key, **fields):
        return offset, _at(offset), key, json.dumps(fields)

    rows = [
        message(1, "AAA", price=5.0, event_time=_text(1)),
        message(2, None, symbol="BBB", price=" 6.50", event_time=_text(2)[:-1]),
        message(3, "", symbol=None, price=7.0, event_time=_text(3)),
        message(4, "CCC", symbol="CCC", price="NaN", event_time=_text(4)),
        message(5, "DDD", symbol=12, price=7.0, event_time=_text(5)),
        message(6, "EEE", symbol="EEE", price=8.0, event_time=_text(6)),
        (7, _at(7), "FFF", '{"price": 1.0, "event_time": "'),
    ]
    tables, log, quarantine = (str(tmp_path / x) for x in ("tables", "log", "quarantine"))
    spark.createDataFrame(rows + rows[:1], LOG_SCHEMA).write.parquet(f"{tables}/tick_messages.parquet")
    for run in ("first", "second"):
        batch_jobs.run_replay(spark, tables, log, quarantine, run)
    published = valid_ticks(spark.read.schema(LOG_SCHEMA).parquet(log)).collect()
    assert spark.read.parquet(log).count() == 2
    assert sorted((r.msg_offset, r.symbol, r.price, r.event_time) for r in published) == [(1, "AAA", 5.0, _at(1)), (2, "BBB", 6.5, _at(2))]
    left = spark.read.parquet(f"{quarantine}/batch=first").collect()
    assert {r.msg_offset: r.reason for r in left} == {3: "no_symbol", 4: "bad_price", 5: "no_symbol", 7: "not_json"}
