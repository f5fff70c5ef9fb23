"""Malformed and edge inputs: every message lands or is quarantined with the first reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ticklens.functions.times import floor_time, iso_millis, local_text, parse_iso
from ticklens.operators import quotes, records, ticks
from ticklens.sources.tables import CAPTURE_SCHEMA, LOG_SCHEMA

LOGGED = dt.datetime(2026, 3, 2, 8, 0, 1)

# Made-up tick messages, one per rule, some deliberately broken.
MESSAGES = [
    (1, '{"symbol":"AAAAUSDQ","price":10.5,"event_time":"2026-03-02T08:00:00.100Z"}', None),
    (2, '{"symbol":"AAAAUSDQ","price":10.5,"e', "not_json"),
    (3, '{"price":10.5,"event_time":"2026-03-02T08:00:00.100Z"}', "no_symbol"),
    (4, '{"symbol":null,"price":10.5,"event_time":"2026-03-02T08:00:00.100Z"}', "no_symbol"),
    (5, '{"symbol":"AAAAUSDQ","price":10.5,"event_time":"nope"}', "bad_time"),
    (6, '{"symbol":"AAAAUSDQ","price":10.5,"event_time":"2026-03-02T08:00:00.100"}', "bad_time"),
    (7, '{"symbol":"AAAAUSDQ","price":"10.5","event_time":"2026-03-02T08:00:00.100Z"}', "bad_price"),
    (8, '{"symbol":"AAAAUSDQ","price":NaN,"event_time":"2026-03-02T08:00:00.100Z"}', "bad_price"),
    (9, '{"symbol":"AAAAUSDQ","price":Infinity,"event_time":"2026-03-02T08:00:00.100Z"}', "bad_price"),
    (10, '{"symbol":"AAAAUSDQ","price":0,"event_time":"2026-03-02T08:00:00.100Z"}', "bad_price"),
    (11, '{"symbol":"AAAAUSDQ","price":-5,"event_time":"2026-03-02T08:00:00.100Z"}', "bad_price"),
    (12, '{"symbol":"AAAAUSDQ","price":10.5,"timestamp":"2026-03-02T15:00:00.100+07:00"}', None),
    (13, '{"symbol":"AAAAUSDQ","price":10.5,"event_time":"2026-03-02T08:00:00.100Z","note":"x \\"price\\":\\"1\\"","seq":3}', None),
    (14, '{"symbol":"AAAAUSDQ","price":"NaN","event_time":"2026-03-02T08:00:00.100Z"}', "bad_price"),
    (15, "<html>busy</html>", "not_json"),
    (16, "", "not_json"),
    (18, '{"symbol":"AAAAUSDQ","price":10.5,"event_time":"2026-03-02T08:00:00.100Z","deep":' + '{"a":[' * 20 + "1" + "]}" * 20 + "}", None),
    (19, '{"symbol":"AAAAUSDQ","price":10.5,"event_time":"2026-03-02T08:00:00.100Z"} trailing', "not_json"),
    (20, '{"symbol":"AAAAUSDQ","price":10.5,"event_time":"2026-03-02T08:00:00.100Z"},{}', "not_json"),
    (21, '{"symbol":"AAAAUSDQ","price":10.5,"event_time":"2026-03-02T08:00:00.100Z"}]', "not_json"),
    (22, '{"symbol":17,"price":10.5,"event_time":"2026-03-02T08:00:00.100Z"}', "no_symbol"),
    (23, "null", "not_json"),
    (17, '{"symbol":"AAAAUSDQ","price":null,"event_time":"2026-13-45T99:00:00.000Z"}', "bad_time"),
]


def _log(spark):
    rows = [(i, LOGGED, None, v) for i, v, _ in MESSAGES]
    rows.append((1, LOGGED, None, MESSAGES[0][1]))  # an exact copy of offset 1
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_each_message_lands_or_is_quarantined_once(spark):
    log = _log(spark)
    landed = {r["msg_offset"] for r in ticks.valid_ticks(log).collect()}
    rejected = {r["msg_offset"]: r["reason"] for r in ticks.tick_rejects(log).collect()}
    assert landed == {i for i, _, reason in MESSAGES if reason is None}
    assert rejected == {i: reason for i, _, reason in MESSAGES if reason is not None}


def test_offsets_and_zone_forms_agree(spark):
    got = {r["msg_offset"]: r for r in ticks.valid_ticks(_log(spark)).collect()}
    assert got[12]["event_time"] == got[1]["event_time"] == dt.datetime(2026, 3, 2, 8, 0, 0, 100000)


def test_decode_keeps_nulls_and_never_fails(spark):
    got = {r["msg_offset"]: r for r in ticks.decode_ticks(_log(spark)).collect()}
    assert got[2]["symbol"] is None and got[2]["price"] is None
    assert got[7]["price"] is None and got[14]["price"] is None
    assert got[8]["price"] != got[8]["price"]


def test_captures(spark):
    at = dt.datetime(2026, 3, 2, 8, 0, 10, 499000)
    rows = [
        (1, at, 200, '{"symbol":"AAAAUSDQ","price":"68400.10000000"}', 10),
        (2, at, 429, '{"code":-1003,"msg":"Too many requests"}', 5),
        (3, at, None, None, None),
        (4, at, 200, '{"symbol":"AAAAUSDQ","price":"abc"}', 7),
        (5, at, 200, '{"symbol":"AAAAUSDQ"}', 7),
        (6, at, 200, "<html>oops</html>", 9),
        (7, at, 200, '{"symbol":"","price":"1.0"}', 9),
        (8, at, 200, '{"symbol":"AAAAUSDQ","price":"-3.0","server_time":1}', 9),
        (1, at, 200, '{"symbol":"AAAAUSDQ","price":"68400.10000000"}', 10),
    ]
    caps = spark.createDataFrame(rows, CAPTURE_SCHEMA)
    got = quotes.normalize_quotes(caps).collect()
    assert len(got) == 1
    assert got[0]["price"] == 68400.1
    assert got[0]["event_time"] == dt.datetime(2026, 3, 2, 8, 0, 10, 400000)
    quality = quotes.capture_quality(caps).collect()[0]
    assert (quality["requests"], quality["accepted"], quality["timed_out"], quality["refused"], quality["malformed"]) == (8, 1, 1, 1, 5)


def test_time_texts(spark):
    df = spark.createDataFrame([("2026-03-02T15:00:00.100+07:00",)], "t string").select(parse_iso("t").alias("ts"))
    row = df.select(iso_millis("ts").alias("utc"), local_text("ts", "Asia/Ho_Chi_Minh").alias("local")).first()
    assert row["utc"] == "2026-03-02T08:00:00.100Z"
    assert row["local"] == "2026-03-02T15:00:00.100+07:00"


def test_floor_is_not_round(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 8, 0, 10, 499999),), (dt.datetime(1969, 12, 31, 23, 59, 59, 950000),)], "t timestamp")
    got = [r[0] for r in df.select(floor_time("t", 100)).collect()]
    assert got == [dt.datetime(2026, 3, 2, 8, 0, 10, 400000), dt.datetime(1969, 12, 31, 23, 59, 59, 900000)]


def test_zscore_records_without_array_are_dropped(spark):
    # Made-up z-score messages: no array, NULL, empty, an extra label and a cut-off one.
    values = [
        '{"timestamp":"2026-03-02T08:00:10.000Z","symbol":"A"}',
        '{"timestamp":"2026-03-02T08:00:10.000Z","symbol":"A","zscores":null}',
        '{"timestamp":"2026-03-02T08:00:10.000Z","symbol":"A","zscores":[]}',
        '{"timestamp":"2026-03-02T08:00:10.000Z","symbol":"A","zscores":[{"window":"2h","zscore_price":1.0},{"window":"30s"}]}',
        '{"timestamp":"2026-03-02T08:00:10.000Z","symbol":"A","zscores":[{"wi',
    ]
    log = spark.createDataFrame([(i, LOGGED, "A", v) for i, v in enumerate(values)], LOG_SCHEMA)
    decoded = records.decode_zscores(log)
    assert sorted(r["msg_offset"] for r in decoded.collect()) == [2, 3]
    docs = records.route_documents(records.flatten_zscores(decoded)).collect()
    assert [(d["window"], d["zscore_price"], d["collection"]) for d in docs] == [("30s", None, "price-zscore-30s")]
    assert decoded.where(F.col("timestamp").isNull()).count() == 0
