"""Moving and z-score log records: decoding, unnesting, flattening and encoding.

Moving records carry six horizon entries; a deviation that was undefined is written as -1.0
with a warning and is read back as NULL. Z-score records carry one entry per horizon; a NULL
score is left out of the JSON on the wire and read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.functions import json_fields as J
from ticklens.functions.times import iso_millis, parse_iso, parse_iso_seconds
from ticklens.settings import COLLECTION_PREFIX, HORIZON_LABELS, UNDEFINED_SENTINEL
from ticklens.sources.tables import MOVING_VALUE_SCHEMA, ZSCORE_VALUE_SCHEMA


def _sentinel_to_null(value: Column) -> Column:
    return F.when(value != F.lit(UNDEFINED_SENTINEL), value)


def decode_moving(log: DataFrame, keep_sentinel: bool = False) -> DataFrame:
    """The records of :func:`parse_moving`; copies of an offset count once."""
    return parse_moving(log, keep_sentinel).dropDuplicates(["msg_offset"])


def parse_moving(log: DataFrame, keep_sentinel: bool = False) -> DataFrame:
    """msg_offset, log_time, msg_key, timestamp, symbol, windows (entries as given) of each message.

    With ``keep_sentinel`` False an average or deviation of -1.0 becomes NULL. Text that is not
    a complete JSON object gives NULL timestamp, symbol and windows.
    """
    rec = F.col("_rec")
    windows = rec["windows"]
    if not keep_sentinel:
        windows = F.transform(
            windows,
            lambda e: F.struct(
                e["window"].alias("window"),
                _sentinel_to_null(e["avg_price"]).alias("avg_price"),
                _sentinel_to_null(e["std_price"]).alias("std_price"),
                e["warning"].alias("warning"),
            ),
        )
    return (
        J.with_parsed(log.select("msg_offset", "log_time", "msg_key", "msg_value"), "msg_value", MOVING_VALUE_SCHEMA, "_rec")
        .select(
            "msg_offset",
            "log_time",
            "msg_key",
            parse_iso_seconds(rec["timestamp"]).alias("timestamp"),
            rec["symbol"].alias("symbol"),
            windows.alias("windows"),
        )
    )


def unnest_moving(decoded: DataFrame) -> DataFrame:
    """One row per record entry: msg_offset, pos, symbol, timestamp, window, avg, std, has_warning."""
    return decoded.where(F.col("windows").isNotNull()).select(
        "msg_offset",
        "log_time",
        "symbol",
        "timestamp",
        F.posexplode("windows").alias("pos", "entry"),
    ).select(
        "msg_offset",
        "log_time",
        F.col("pos").cast("int").alias("pos"),
        "symbol",
        "timestamp",
        F.col("entry.window").alias("window"),
        F.col("entry.avg_price").alias("avg_price"),
        F.col("entry.std_price").alias("std_price"),
        F.col("entry.warning").isNotNull().alias("has_warning"),
    )


def decode_zscores(log: DataFrame) -> DataFrame:
    """msg_offset, log_time, timestamp, symbol, zscores for records whose zscores is a JSON array."""
    rec = F.col("_rec")
    return (
        J.with_parsed(log.select("msg_offset", "log_time", "msg_value"), "msg_value", ZSCORE_VALUE_SCHEMA, "_rec")
        .where(rec["zscores"].isNotNull())
        .select(
            "msg_offset",
            "log_time",
            parse_iso(rec["timestamp"]).alias("timestamp"),
            rec["symbol"].alias("symbol"),
            rec["zscores"].alias("zscores"),
        )
        .dropDuplicates(["msg_offset"])
    )


def flatten_zscores(decoded: DataFrame) -> DataFrame:
    """One document per entry, any label: msg_offset, pos, timestamp, symbol, window, zscore_price."""
    return decoded.select(
        "msg_offset", "log_time", "timestamp", "symbol", F.posexplode("zscores").alias("pos", "entry")
    ).select(
        "msg_offset",
        "log_time",
        F.col("pos").cast("int").alias("pos"),
        "timestamp",
        "symbol",
        F.col("entry.window").alias("window"),
        F.col("entry.zscore_price").alias("zscore_price"),
    )


def route_documents(flat: DataFrame) -> DataFrame:
    """Keep entries of the six horizons and name their collection; other labels are dropped."""
    return flat.where(F.col("window").isin(*HORIZON_LABELS)).withColumn(
        "collection", F.concat(F.lit(COLLECTION_PREFIX), F.col("window"))
    )


def encode_moving(records: DataFrame) -> DataFrame:
    """Moving records as log messages: msg_key symbol, msg_value {timestamp, symbol, windows}.

    ``to_json`` leaves NULL fields out, so the warning appears only where it is set.
    """
    return records.select(
        F.col("symbol").alias("msg_key"),
        F.to_json(F.struct("timestamp", "symbol", "windows")).alias("msg_value"),
    )


def encode_zscores(records: DataFrame) -> DataFrame:
    """Z-score records as log messages keyed by symbol; NULL scores are left out of the JSON."""
    return records.select(
        F.col("symbol").alias("msg_key"),
        F.to_json(F.struct("timestamp", "symbol", "zscores")).alias("msg_value"),
    )


def zscore_timestamp_text(ts: Column | str) -> Column:
    return iso_millis(ts)
