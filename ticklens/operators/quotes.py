"""Poller captures: turning raw HTTP responses into ticks, and measuring poller health.

The poller requests a price every 100 ms and stamps the request time floored to that grid.
A capture becomes a tick when the response is a 200 whose JSON body carries a non-empty
symbol and a price that reads as a finite decimal above zero; everything else is set aside
with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.functions import json_fields as J
from ticklens.functions.times import floor_time, iso_millis
from ticklens.settings import TICK_PRECISION_MS
from ticklens.sources.tables import QUOTE_BODY_SCHEMA

OUTCOME_ACCEPTED = "accepted"
OUTCOME_TIMED_OUT = "timed_out"
OUTCOME_REFUSED = "refused"
OUTCOME_MALFORMED = "malformed"

REASON_TIMEOUT = "timeout"
REASON_STATUS = "http_status"
REASON_NOT_JSON = "not_json"
REASON_NO_SYMBOL = "no_symbol"
REASON_BAD_PRICE = "bad_price"


def floor_event_times(captures: DataFrame, precision_ms: int = TICK_PRECISION_MS) -> DataFrame:
    """capture_id, requested_at and the request time floored to ``precision_ms`` (one row per capture)."""
    return (
        captures.select("capture_id", "requested_at")
        .dropDuplicates(["capture_id"])
        .withColumn("event_time", floor_time("requested_at", precision_ms))
    )


def _decoded(captures: DataFrame, precision_ms: int) -> DataFrame:
    body = F.col("_body")
    symbol = J.json_text(body["symbol"])
    price = J.decimal_text_price(body["price"])
    reason = (
        F.when(F.col("status").isNull(), F.lit(REASON_TIMEOUT))
        .when(F.col("status") != 200, F.lit(REASON_STATUS))
        .when(body.isNull(), F.lit(REASON_NOT_JSON))
        .when(symbol.isNull() | (symbol == ""), F.lit(REASON_NO_SYMBOL))
        .when(price.isNull() | (price <= 0), F.lit(REASON_BAD_PRICE))
    )
    return (
        J.with_parsed(captures, "body", QUOTE_BODY_SCHEMA, "_body")
        .withColumn("symbol", symbol)
        .withColumn("price", price)
        .withColumn("event_time", floor_time("requested_at", precision_ms))
        .withColumn("reason", reason)
        .drop("_body")
    )


def classify_captures(captures: DataFrame, precision_ms: int = TICK_PRECISION_MS) -> DataFrame:
    """Every capture once, with symbol, price, event_time and ``reason`` (NULL when it is a tick)."""
    return _decoded(captures.dropDuplicates(["capture_id"]), precision_ms)


def normalize_quotes(captures: DataFrame, precision_ms: int = TICK_PRECISION_MS) -> DataFrame:
    """Clean ticks from captures: capture_id, symbol, price, event_time.

    No de-duplication by symbol or time: two requests floored to one stamp both give ticks.
    """
    return (
        classify_captures(captures, precision_ms)
        .where(F.col("reason").isNull())
        .select("capture_id", "symbol", "price", "event_time")
    )


def capture_rejects(captures: DataFrame, precision_ms: int = TICK_PRECISION_MS) -> DataFrame:
    """Quarantine of captures that give no tick: capture_id, requested_at, status, body, reason."""
    return (
        classify_captures(captures, precision_ms)
        .where(F.col("reason").isNotNull())
        .select("capture_id", "requested_at", "status", "body", "reason")
    )


def encode_tick_messages(ticks: DataFrame, *keep: Column | str) -> DataFrame:
    """Ticks as keyless log messages: msg_key NULL, msg_value {"symbol","price","event_time"}, after the columns ``keep``."""
    value = F.to_json(F.struct("symbol", "price", iso_millis("event_time").alias("event_time")))
    return ticks.select(*keep, F.lit(None).cast("string").alias("msg_key"), value.alias("msg_value"))


def outcome(reason: Column) -> Column:
    return (
        F.when(reason.isNull(), F.lit(OUTCOME_ACCEPTED))
        .when(reason == REASON_TIMEOUT, F.lit(OUTCOME_TIMED_OUT))
        .when(reason == REASON_STATUS, F.lit(OUTCOME_REFUSED))
        .otherwise(F.lit(OUTCOME_MALFORMED))
    )


def capture_quality(captures: DataFrame) -> DataFrame:
    """Per UTC minute: requests, accepted, timed_out, refused, malformed and the lower median latency.

    One shuffle on the minute after map-side partial aggregation; the median uses the exact
    ``percentile_disc`` aggregate, whose buffer holds the latencies of one minute only.
    """
    c = classify_captures(captures).withColumn("_outcome", outcome(F.col("reason")))
    minute = floor_time("requested_at", 60_000)

    def count_of(name: str) -> Column:
        return F.count(F.when(F.col("_outcome") == name, True)).cast("long")

    return (
        c.groupBy(minute.alias("minute"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("requests"),
            count_of(OUTCOME_ACCEPTED).alias("accepted"),
            count_of(OUTCOME_TIMED_OUT).alias("timed_out"),
            count_of(OUTCOME_REFUSED).alias("refused"),
            count_of(OUTCOME_MALFORMED).alias("malformed"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency_ms)").cast("int").alias("median_latency_ms"),
        )
    )


def latency_by_symbol(captures: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested symbol and UTC minute: requests, the share that gave no tick, and latency percentiles.

    The symbol is the one asked for (``requests``: capture_id, symbol), as failed responses name none. Both sides are
    narrow when they meet, and nothing but whole milliseconds is counted, so a group's buffer holds the
    different latencies of a symbol's minute, not its requests.
    """
    outcomes = classify_captures(captures).select("capture_id", floor_time("requested_at", 60_000).alias("minute"), "latency_ms", F.col("reason").isNotNull().alias("failed"))
    asked = requests.select("capture_id", "symbol").dropDuplicates(["capture_id"])

    def percentile(p: int) -> Column:
        return F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY latency_ms)").cast("int").alias(f"p{p}_ms")

    return (
        outcomes.join(asked, "capture_id")
        .groupBy("symbol", "minute")
        .agg(F.count(F.lit(1)).alias("requests"), F.avg(F.col("failed").cast("int")).alias("failed_share"), *[percentile(p) for p in (50, 95, 99)])
    )
