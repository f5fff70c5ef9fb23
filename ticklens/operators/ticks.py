"""Tick log decoding, validation and quarantine.

A tick message is ``{"symbol": S, "price": P, "event_time": "...Z"}``. Older writers named the
time field ``timestamp``; both are accepted. A tick is valid when it has a symbol, a readable
time and a finite price above zero. Every message is either a valid tick or a reject with the
first reason it fails, so the landing table and the quarantine partition the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.functions import json_fields as J
from ticklens.functions.times import parse_iso
from ticklens.sources.tables import TICK_VALUE_SCHEMA

REASON_NOT_JSON = "not_json"
REASON_NO_SYMBOL = "no_symbol"
REASON_BAD_TIME = "bad_time"
REASON_BAD_PRICE = "bad_price"


def valid_price(price: Column) -> Column:
    """Finite and above zero; NULL, NaN and infinities fail."""
    return price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf"))) & (price > 0)


def decode_tick_columns(log: DataFrame) -> DataFrame:
    """Add ``is_json, symbol, price, event_time`` decoded from ``msg_value``; rows are not dropped.

    The decoded fields pass through a one-element ``explode`` as well, so a later filter on
    them (valid or rejected) reads the computed values instead of re-deriving them.
    """
    tick = F.col("_tick")
    time_text = F.coalesce(tick["event_time"], tick["timestamp"])
    decoded = F.struct(
        tick.isNotNull().alias("is_json"),
        J.json_text(tick["symbol"]).alias("symbol"),
        J.json_number(tick["price"]).alias("price"),
        parse_iso(time_text).alias("event_time"),
    )
    parsed = J.with_parsed(log, "msg_value", TICK_VALUE_SCHEMA, "_tick")
    keep = [c for c in log.columns]
    return parsed.select(*keep, F.explode_outer(F.array(decoded)).alias("_d")).select(*keep, "_d.*")


def reject_reason() -> Column:
    """First failing rule of a decoded tick, NULL for a valid one."""
    return (
        F.when(~F.col("is_json"), F.lit(REASON_NOT_JSON))
        .when(F.col("symbol").isNull(), F.lit(REASON_NO_SYMBOL))
        .when(F.col("event_time").isNull(), F.lit(REASON_BAD_TIME))
        .when(~valid_price(F.col("price")), F.lit(REASON_BAD_PRICE))
    )


def decode_ticks(log: DataFrame) -> DataFrame:
    """One row per message (copies of an offset count once): msg_offset, symbol, price, event_time."""
    return (
        decode_tick_columns(log.select("msg_offset", "msg_value"))
        .select("msg_offset", "symbol", "price", "event_time")
        .distinct()
    )


def classify_ticks(log: DataFrame) -> DataFrame:
    """Decoded messages with ``reason`` (NULL when valid), copies of an offset not yet removed."""
    return decode_tick_columns(log).withColumn("reason", reject_reason())


def valid_ticks(log: DataFrame) -> DataFrame:
    """The landing table: msg_offset, log_time, symbol, price, event_time of valid ticks.

    Copies of one offset are exact copies of the row, so they are removed after decoding with
    a hash aggregate over the narrow typed row rather than the message text.
    """
    return (
        classify_ticks(log.select("msg_offset", "log_time", "msg_value"))
        .where(F.col("reason").isNull())
        .select("msg_offset", "log_time", "symbol", "price", "event_time")
        .distinct()
    )


def tick_rejects(log: DataFrame) -> DataFrame:
    """Quarantine: msg_offset, msg_value and the first reason of each message that is no valid tick."""
    return (
        classify_ticks(log.select("msg_offset", "msg_value"))
        .where(F.col("reason").isNotNull())
        .select("msg_offset", "msg_value", "reason")
        .distinct()
    )


def repaired_ticks(log: DataFrame) -> DataFrame:
    """Rejected messages that hold a complete tick in the wrong form, read the way they were meant.

    Columns: msg_offset, log_time, symbol, price, event_time and ``repairs``, which names what it took: ``symbol`` (absent
    or null, so the message key is taken), ``price`` (a number given as text) and ``time`` (no zone, so UTC is assumed).
    """
    tick, key = F.col("_tick"), F.col("msg_key")
    unnamed = tick["symbol"].isNull() | F.is_variant_null(tick["symbol"])
    time_text = F.coalesce(tick["event_time"], tick["timestamp"])
    as_sent = F.struct(J.json_text(tick["symbol"]).alias("symbol"), J.json_number(tick["price"]).alias("price"), parse_iso(time_text).alias("event_time"))
    meant = F.struct(
        F.when(unnamed & (key != ""), key).alias("symbol"),
        J.decimal_text_price(J.json_text(tick["price"])).alias("price"),
        parse_iso(F.concat(time_text, F.lit("Z"))).alias("event_time"),
    )
    parsed = J.with_parsed(log.select("msg_offset", "log_time", "msg_key", "msg_value"), "msg_value", TICK_VALUE_SCHEMA, "_tick").where(tick.isNotNull())
    both = parsed.select("msg_offset", "log_time", F.explode(F.array(F.struct(as_sent.alias("sent"), meant.alias("meant")))).alias("_r")).select("msg_offset", "log_time", "_r.*")
    names = {"symbol": "symbol", "price": "price", "event_time": "time"}
    repairs = F.filter(F.array(*[F.when(F.col(f"sent.{c}").isNull(), F.lit(name)) for c, name in names.items()]), lambda r: r.isNotNull())
    read = both.select("msg_offset", "log_time", *[F.coalesce(f"sent.{c}", f"meant.{c}").alias(c) for c in names], repairs.alias("repairs"))
    complete = F.col("symbol").isNotNull() & F.col("event_time").isNotNull() & valid_price(F.col("price"))
    return read.where(complete & (F.size("repairs") > 0)).distinct()


def compat_ticks(log: DataFrame) -> DataFrame:
    """Ticks as the original scorer saw them: symbol and time present, price unchecked."""
    return (
        decode_tick_columns(log.select("msg_offset", "msg_value"))
        .where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
        .select("msg_offset", "symbol", "price", "event_time")
        .distinct()
    )
