"""Messages that are cut off, nested or followed by other text, and times around a clock change."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ticklens.functions.times import iso_millis, iso_seconds, local_text
from ticklens.operators.records import decode_moving
from ticklens.operators.ticks import decode_tick_columns, reject_reason
from ticklens.sources.tables import LOG_SCHEMA

TIME = '"event_time":"2026-03-02T08:00:00.000Z"'


def _log(spark, values):
    return spark.createDataFrame([(i, None, None, v) for i, v in enumerate(values)], LOG_SCHEMA)


def test_only_the_ticks_own_fields_decide(spark):
    # Made-up messages, each with one oddity.
    cases = {
        '{"src":{"price":"1"},"symbol":"A","price":10.5,%s}' % TIME: None,
        '{"note":"a \\"price\\":\\"1\\" b","symbol":"A","price":10.5,%s}' % TIME: None,
        '{"symbol":123,"price":10.5,%s}' % TIME: "no_symbol",
        '{"symbol":{"a":1},"price":10.5,%s}' % TIME: "no_symbol",
        '{"symbol":"A","price":"10.5",%s}' % TIME: "bad_price",
        '{"symbol":"A","price":10.5,%s} more' % TIME: "not_json",
    }
    rows = decode_tick_columns(_log(spark, list(cases))).withColumn("reason", reject_reason()).orderBy("msg_offset").collect()
    assert [r.reason for r in rows] == list(cases.values())


def test_a_moving_record_cut_anywhere_gives_no_fields(spark):
    entry = {"window": "30s", "avg_price": 1.5, "std_price": 0.5, "warning": None}
    text = json.dumps({"timestamp": "2026-03-02T08:00:10Z", "symbol": "A", "windows": [entry, entry]})
    rows = decode_moving(_log(spark, [text[:n] for n in range(len(text) + 1)])).orderBy("msg_offset").collect()
    assert all(r.timestamp is None and r.symbol is None and r.windows is None for r in rows[:-1])
    assert rows[-1].symbol == "A" and len(rows[-1].windows) == 2


def test_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2026-03-08T02:30:00.125Z", "2026-11-01T05:30:00.000Z", "1969-12-31T23:59:59.999Z"]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = F.col("t").cast("timestamp")
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", iso_millis(ts).alias("m"), iso_seconds(ts).alias("s"), local_text(ts, "Asia/Ho_Chi_Minh").alias("l")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.m for r in rows] == texts
    assert [r.s for r in rows] == [t[:19] + "Z" for t in texts]
    assert rows[0].l == "2026-03-08T09:30:00.125+07:00"
