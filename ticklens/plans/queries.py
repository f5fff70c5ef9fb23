"""Named batch queries over a folder of tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``tick_messages``, ``quote_captures``, ``moving_messages``, ``zscore_messages``,
``score_documents``) and returns a lazy DataFrame. They are the read side of the batch jobs in
:mod:`ticklens.plans.jobs`, which add the sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.functions.times import iso_millis, local_text, next_boundary, iso_seconds
from ticklens.operators import candles, documents, monitoring, moving, passage, quotes, records, regimes, signals, stages, ticks, trades
from ticklens.session import use_utc
from ticklens.settings import DEFAULT_LOCAL_ZONE, SLIDE_SECONDS, TICK_PRECISION_MS
from ticklens.sources.tables import read_captures, read_documents, read_log, table_path


def tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick log table of ``data_dir`` in a UTC session."""
    return read_log(use_utc(spark), table_path(data_dir, "tick_messages"))


def _moving_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(use_utc(spark), table_path(data_dir, "moving_messages"))


def _zscore_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(use_utc(spark), table_path(data_dir, "zscore_messages"))


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_captures(use_utc(spark), table_path(data_dir, "quote_captures"))


def valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.valid_ticks(tick_log(spark, data_dir))


# --- tick log -----------------------------------------------------------------------------


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick message decoded, NULL where the message cannot supply a field."""
    return ticks.decode_ticks(tick_log(spark, data_dir))


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are no valid tick, with the first reason."""
    return ticks.tick_rejects(tick_log(spark, data_dir))


def tick_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tick table: valid ticks, one per message."""
    return valid_ticks(spark, data_dir)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks recovered from rejected messages, with the repairs each one needed."""
    return ticks.repaired_ticks(tick_log(spark, data_dir)).drop("log_time")


def iso_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick time as millisecond text and the next window end as seconds text, both UTC."""
    return valid_ticks(spark, data_dir).select(
        "msg_offset",
        iso_millis("event_time").alias("tick_text"),
        iso_seconds(next_boundary("event_time", 10)).alias("window_end_text"),
    )


def zone_shift(spark: SparkSession, data_dir: str, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Each tick instant as UTC text and as wall-clock text with offset in ``zone``."""
    return valid_ticks(spark, data_dir).select(
        "msg_offset", iso_millis("event_time").alias("utc_text"), local_text("event_time", zone).alias("local_text")
    )


def tick_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks more than 10 s behind the event-time frontier when they reached the log."""
    return monitoring.late_arrivals(valid_ticks(spark, data_dir))


def tick_duplicate_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamps (symbol, event_time) carried by several valid ticks."""
    return monitoring.duplicate_stamps(valid_ticks(spark, data_dir))


# --- captures -----------------------------------------------------------------------------


def floor_event_time(spark: SparkSession, data_dir: str, precision_ms: int = TICK_PRECISION_MS) -> DataFrame:
    """Capture request times floored to the tick grid."""
    return quotes.floor_event_times(_captures(spark, data_dir), precision_ms)


def quote_capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ticks from poller captures."""
    return quotes.normalize_quotes(_captures(spark, data_dir))


def quote_capture_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute poller outcome counts and median latency."""
    return quotes.capture_quality(_captures(spark, data_dir))


# --- moving statistics --------------------------------------------------------------------


def moving_stats_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving.moving_stats_30s(valid_ticks(spark, data_dir))


def moving_stats_all_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving.moving_stats_all_horizons(valid_ticks(spark, data_dir))


def moving_stats_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving.moving_stats_aligned(valid_ticks(spark, data_dir))


def moving_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned six-horizon moving records as published."""
    return moving.moving_records(valid_ticks(spark, data_dir))


def moving_records_between(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Moving records with window ends in [start, end), from the ticks that can reach them."""
    rows = moving.moving_records(moving.in_time_range(valid_ticks(spark, data_dir), start, end))
    at = F.to_timestamp("timestamp")
    for bound, holds in ((start, at.__ge__), (end, at.__lt__)):
        if bound is not None:
            rows = rows.where(holds(F.lit(bound).cast("timestamp")))
    return rows


def moving_log_backfill(spark: SparkSession, data_dir: str, start: str = "2026-03-02T08:30:00Z", end: str = "2026-03-02T09:30:00Z") -> DataFrame:
    """Moving records of a time range that the moving log lacks, whatever values it has for the others."""
    held = _records(spark, data_dir).where("windows is not null").select("symbol", iso_seconds("timestamp").alias("timestamp"))
    return moving_records_between(spark, data_dir, start, end).join(held, ["symbol", "timestamp"], "left_anti")


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close prices per symbol for consecutive periods of the six horizon lengths."""
    return candles.price_candles(valid_ticks(spark, data_dir))


def encode_moving_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.encode_moving(moving_stats_job(spark, data_dir))


def moving_record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = moving.aligned_frames(valid_ticks(spark, data_dir))
    return monitoring.record_gaps(frames.select("symbol", "window_end"))


def moving_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    computed = moving.moving_stats_aligned(valid_ticks(spark, data_dir))
    logged = records.unnest_moving(records.decode_moving(_moving_log(spark, data_dir)))
    return monitoring.reconcile_moving(computed, logged)


# --- moving and z-score logs --------------------------------------------------------------


def decode_moving_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decode_moving(_moving_log(spark, data_dir)).drop("log_time")


def unnest_moving_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.unnest_moving(records.decode_moving(_moving_log(spark, data_dir))).drop("log_time")


def decode_zscore_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decode_zscores(_zscore_log(spark, data_dir)).drop("log_time")


def flatten_zscore_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.flatten_zscores(records.decode_zscores(_zscore_log(spark, data_dir))).drop("log_time")


def loaded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the z-score log routed to the six collections, with log_time kept."""
    return records.route_documents(records.flatten_zscores(records.decode_zscores(_zscore_log(spark, data_dir))))


def zscore_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_documents(spark, data_dir).select(
        "msg_offset", "pos", "collection", "timestamp", "symbol", "window", "zscore_price"
    )


def zscore_alerts(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return monitoring.zscore_alerts(loaded_documents(spark, data_dir), threshold)


def zscore_regime_changes(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Runs of consecutive 1h z-scores of a symbol that stay beyond ``threshold`` on one side."""
    return regimes.regime_runs(regimes.latest_scores(loaded_documents(spark, data_dir)), threshold)


# --- scores -------------------------------------------------------------------------------


def _records(spark: SparkSession, data_dir: str, keep_sentinel: bool = False) -> DataFrame:
    return records.decode_moving(_moving_log(spark, data_dir), keep_sentinel=keep_sentinel)


def zscore_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.zscore_coverage(valid_ticks(spark, data_dir), _records(spark, data_dir))


# --- first passage ------------------------------------------------------------------------


def first_passage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return passage.passage_rows(passage.first_passage(valid_ticks(spark, data_dir)))


def first_higher(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_passage_job(spark, data_dir).select("msg_offset", "timestamp", "higher_window")


def first_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_passage_job(spark, data_dir).select("msg_offset", "timestamp", "lower_window")


def first_passage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return passage.passage_summary(passage.first_passage(valid_ticks(spark, data_dir)))


def zscore_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, horizon and band of z-scores, how often the price next moved up or down within 20 s."""
    return signals.signal_outcomes(valid_ticks(spark, data_dir))


def zscore_backtest(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Every trade that selling at scores of ``threshold`` and buying at its negative would have made."""
    valid = valid_ticks(spark, data_dir)
    rows = valid.select("msg_offset", "symbol", "event_time", "price")
    scored = signals.scored_side_by_side(rows, valid)
    return trades.score_trades(trades.turning_scores(scored, threshold), threshold)


# --- stored documents ---------------------------------------------------------------------


def score_documents_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_documents(use_utc(spark), table_path(data_dir, "score_documents"))
    return documents.compact_documents(stored)


def score_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_documents(use_utc(spark), table_path(data_dir, "score_documents"))
    return documents.upsert_documents(stored, loaded_documents(spark, data_dir))


# --- pipeline health ----------------------------------------------------------------------


def capture_latency_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose quotes arrive late or not at all, minute by minute."""
    captures = _captures(spark, data_dir)
    return quotes.latency_by_symbol(captures, spark.read.parquet(table_path(data_dir, "capture_requests")))


def stage_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long ticks, statistics, scores and documents took to appear, and how many were lost on the way."""
    stored = read_documents(use_utc(spark), table_path(data_dir, "score_documents"))
    scores = records.decode_zscores(_zscore_log(spark, data_dir))
    return stages.stage_delays(valid_ticks(spark, data_dir), _records(spark, data_dir), scores, stored)
