"""Hand-worked golden ticks: moving records, scores and first passage.

Three made-up symbols over 90 s from 2025-06-16T12:00:00Z cover half-open windows, a gap,
a one-tick window, a constant price and ties in time.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from ticklens.operators import moving, passage, records, ticks
from ticklens.sources.tables import LOG_SCHEMA

T0 = dt.datetime(2025, 6, 16, 12, 0, 0)

# symbol, seconds after T0, price, seconds to a higher price, seconds to a lower price
GOLDEN = [
    ("AAA", 1, 100.0, 4.0, 19.0),
    ("AAA", 5, 102.0, 5.0, 15.0),
    ("AAA", 10, 104.0, 20.0, 10.0),
    ("AAA", 20, 98.0, 5.5, 20.0),
    ("AAA", 25.5, 101.0, 20.0, 20.0),
    ("AAA", 60, 110.0, 20.0, 20.0),
    ("BBB", 2, 50.0, 8.0, 20.0),
    ("BBB", 10, 53.0, 20.0, 20.0),
    ("CCC", 1, 7.0, 9.0, 20.0),
    ("CCC", 2, 7.0, 8.0, 20.0),
    ("CCC", 10, 8.0, 20.0, 20.0),
]

# symbol, window end (s), then mean / deviation for 30s, 1m and 5m (15m, 30m, 1h equal 5m)
RECORDS = {
    ("AAA", 10): [(101, math.sqrt(2))] * 3,
    ("AAA", 20): [(102, 2.0)] * 3,
    ("AAA", 30): [(101, math.sqrt(5))] * 3,
    ("AAA", 40): [(101, 3.0), (101, math.sqrt(5)), (101, math.sqrt(5))],
    ("AAA", 50): [(99.5, math.sqrt(4.5)), (101, math.sqrt(5)), (101, math.sqrt(5))],
    ("AAA", 70): [(110, None), (103.25, 5.123475382979799), (102.5, 4.183300132670378)],
    ("AAA", 80): [(110, None), (103, 6.244997998398398), (102.5, 4.183300132670378)],
    ("AAA", 90): [(110, None), (110, None), (102.5, 4.183300132670378)],
    ("BBB", 10): [(50, None)] * 3,
    ("BBB", 20): [(51.5, math.sqrt(4.5))] * 3,
    ("BBB", 30): [(51.5, math.sqrt(4.5))] * 3,
    ("BBB", 40): [(53, None), (51.5, math.sqrt(4.5)), (51.5, math.sqrt(4.5))],
    ("CCC", 10): [(7, 0.0)] * 3,
    ("CCC", 20): [(22 / 3, math.sqrt(1 / 3))] * 3,
    ("CCC", 30): [(22 / 3, math.sqrt(1 / 3))] * 3,
    ("CCC", 40): [(8, None), (22 / 3, math.sqrt(1 / 3)), (22 / 3, math.sqrt(1 / 3))],
}


def _iso(seconds: float) -> str:
    t = T0 + dt.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


@pytest.fixture(scope="module")
def tick_log(spark):
    rows = []
    for i, (sym, t, price, _, _) in enumerate(GOLDEN):
        value = json.dumps({"symbol": sym, "price": price, "event_time": _iso(t)})
        rows.append((i, T0 + dt.timedelta(seconds=t + 0.5), None, value))
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture(scope="module")
def valid(tick_log):
    return ticks.valid_ticks(tick_log)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def test_moving_records_match_hand_worked_values(valid):
    got = {
        (r["symbol"], int((r["window_end"] - T0).total_seconds())): r
        for r in moving.aligned_frames(valid).collect()
    }
    assert set(got) == set(RECORDS)
    for key, expected in RECORDS.items():
        row = got[key]
        for label, (mean, std) in zip(("30s", "1m", "5m", "15m", "30m", "1h"), expected + [expected[2]] * 3):
            stats = next(w for w in row["windows"] if w["window"] == label)
            assert _close(stats["avg_price"], mean), (key, label, stats)
            assert _close(stats["std_price"], std), (key, label, stats)


def test_constant_window_has_exactly_zero_deviation(valid):
    row = [r for r in moving.moving_stats_30s(valid).collect() if r["symbol"] == "CCC" and r["n"] == 2][0]
    assert row["std_price"] == 0.0
    assert row["avg_price"] == 7.0


def test_wire_records_use_sentinel_and_warning(valid):
    recs = {(r["symbol"], r["timestamp"]): r["windows"] for r in moving.moving_records(valid).collect()}
    bbb = recs[("BBB", "2025-06-16T12:00:10Z")]
    assert [e["window"] for e in bbb] == ["30s", "1m", "5m", "15m", "30m", "1h"]
    assert bbb[0]["std_price"] == -1.0
    assert bbb[0]["warning"] == "Warning: not enough data for window 30s"
    aaa = recs[("AAA", "2025-06-16T12:00:20Z")]
    assert all(e["warning"] is None for e in aaa)


def _moving_log(spark, valid):
    encoded = records.encode_moving(moving.moving_records(valid))
    return encoded.withColumn("msg_offset", F.monotonically_increasing_id()).withColumn(
        "log_time", F.current_timestamp()
    )


def test_moving_messages_round_trip(spark, valid):
    log = _moving_log(spark, valid)
    decoded = {(r["symbol"], r["timestamp"]): r["windows"] for r in records.decode_moving(log).collect()}
    assert len(decoded) == len(RECORDS)
    for (sym, secs), expected in RECORDS.items():
        entries = decoded[(sym, T0 + dt.timedelta(seconds=secs))]
        assert _close(entries[0]["std_price"], expected[0][1])


def test_first_passage(valid):
    got = {r["msg_offset"]: r for r in passage.first_passage(valid).collect()}
    for i, (_, _, _, higher, lower) in enumerate(GOLDEN):
        assert _close(got[i]["higher_window"], higher), (i, got[i])
        assert _close(got[i]["lower_window"], lower), (i, got[i])
        assert got[i]["higher_found"] == (higher < 20.0)


def test_first_passage_hit_at_exactly_twenty_seconds(spark):
    rows = [(0, "ZZZ", 1.0, T0), (1, "ZZZ", 2.0, T0 + dt.timedelta(seconds=20)), (2, "ZZZ", 3.0, T0 + dt.timedelta(seconds=40.1))]
    df = spark.createDataFrame(rows, "msg_offset long, symbol string, price double, event_time timestamp")
    got = {r["msg_offset"]: r for r in passage.first_passage(df).collect()}
    assert got[0]["higher_window"] == 20.0 and got[0]["higher_found"]
    assert got[1]["higher_window"] == 20.0 and not got[1]["higher_found"]
