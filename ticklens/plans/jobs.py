"""Batch jobs: the named queries plus their sinks.

Each job reads a folder of tables, computes with :mod:`ticklens.plans.queries` and writes its
outputs to the folders it is given, as the batch named by ``batch``. Another batch adds to the
same outputs; a rerun of a finished batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ticklens.operators import passage, quotes, records, ticks
from ticklens.plans import queries as q
from ticklens.sources import document_store
from ticklens.sources.sinks import Target, add_new, epoch_hour, write_collections, write_log, write_rows, write_tick_table
from ticklens.sources.tables import read_captures, read_documents, table_path


def run_landing(spark: SparkSession, tables: str, tick_table: Target, quarantine: Target, batch: str = "all") -> None:
    """Valid ticks into a table partitioned by event hour; rejects with a reason into a quarantine."""
    log = q.tick_log(spark, tables)
    write_tick_table(ticks.valid_ticks(log), tick_table, batch)
    write_rows(ticks.tick_rejects(log), quarantine, batch)


def run_replay(spark: SparkSession, tables: str, tick_log: Target, quarantine: Target, batch: str = "all") -> None:
    """Publish repaired ticks to the tick log as well-formed messages; what can't be repaired stays in quarantine.

    A message keeps the offset it was rejected under, by which the log knows it, so no run publishes it twice.
    """
    log = q.tick_log(spark, tables)
    repaired = ticks.repaired_ticks(log).persist()
    add_new(quotes.encode_tick_messages(repaired, "msg_offset", "log_time", epoch_hour("log_time").alias("log_hour")), tick_log, ["msg_offset"], "log_hour")
    write_rows(ticks.tick_rejects(log).join(repaired, "msg_offset", "left_anti"), quarantine, batch)
    repaired.unpersist()


def run_capture_ingest(spark: SparkSession, tables: str, tick_log: Target, quarantine: Target, batch: str = "all") -> None:
    """Ticks from captures published to a tick log as keyless JSON; failures set aside."""
    caps = read_captures(spark, table_path(tables, "quote_captures"))
    good = quotes.normalize_quotes(caps)
    write_log(quotes.encode_tick_messages(good), tick_log, batch)
    write_rows(quotes.capture_rejects(caps), quarantine, batch)


def run_moving(spark: SparkSession, tables: str, moving_log: Target, start: str | None = None, end: str | None = None) -> None:
    """Add the moving records with window ends in [start, end) that the moving log lacks, keyed by symbol.

    Ranges may overlap and be run again: a record is known by its symbol and time, and only the hours of
    the range are looked up.
    """
    rows = q.moving_records_between(spark, tables, start, end)
    hour = epoch_hour(F.to_timestamp("timestamp")).alias("record_hour")
    messages = rows.select("symbol", "timestamp", hour, F.col("symbol").alias("msg_key"), F.to_json(F.struct("timestamp", "symbol", "windows")).alias("msg_value"))
    add_new(messages, moving_log, ["symbol", "timestamp"], "record_hour")


def run_corrections(spark: SparkSession, tables: str, moving_log: Target, batch: str = "all") -> None:
    """Publish the complete records of window ends that a live stream had closed too early."""
    write_log(records.encode_moving(q.moving_stats_corrections(spark, tables)), moving_log, batch)


def run_zscore(spark: SparkSession, tables: str, zscore_log: Target, batch: str = "all") -> None:
    """Z-score records, keyed by symbol, with NULL scores left out of the JSON."""
    write_log(records.encode_zscores(q.zscore_job(spark, tables)), zscore_log, batch)


def run_load(spark: SparkSession, tables: str, store: Target, batch: str = "all") -> None:
    """Documents of the z-score log into one collection folder per horizon, in one session."""
    write_collections(q.zscore_load_job(spark, tables), store, batch)


def run_tick_documents(spark: SparkSession, tables: str, store: Target, batch: str = "all") -> None:
    """Documents scored from the tick log alone, one collection folder per horizon."""
    write_collections(q.tick_to_documents(spark, tables), store, batch)


def run_passage(spark: SparkSession, tables: str, higher_log: Target, lower_log: Target, batch: str = "all") -> None:
    """First-passage records to the higher and lower logs, keyed by symbol."""
    rows = passage.first_passage(q.valid_ticks(spark, tables))
    higher, lower = passage.encode_passage(rows)
    write_log(higher, higher_log, batch)
    write_log(lower, lower_log, batch)


def run_compaction(spark: SparkSession, tables: str, store: str) -> None:
    """Take the stored documents into the versioned store without the copies that replayed loads inserted."""
    document_store.start(spark, store, read_documents(spark, table_path(tables, "score_documents")))


def run_upsert(spark: SparkSession, tables: str, store: str, batch: str = "all") -> None:
    """Merge the documents of the z-score log into the versioned store, as one new version."""
    run_compaction(spark, tables, store)
    document_store.merge(spark, store, q.loaded_documents(spark, tables), batch)
