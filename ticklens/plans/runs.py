"""Jobs that go on from what their earlier runs stored: the whole pipeline hour by hour, and loads into the store."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.functions.times import grid_time, iso_millis
from ticklens.operators import moving, quotes, records, scoring
from ticklens.plans import queries as q
from ticklens.session import fresh_folder, use_utc
from ticklens.settings import COLLECTION_PREFIX, HORIZON_LABELS, HORIZONS
from ticklens.sources import document_store
from ticklens.sources.sinks import add_new, epoch_hour, exists, read_hours
from ticklens.sources.tables import read_captures, read_documents, table_path

HOUR = 3600
REACH = -(-max(seconds for _, seconds in HORIZONS) // HOUR)


def _hours(spark: SparkSession, path: str, name: str, first: int, last: int) -> DataFrame | None:
    """The partitions of a table from hour ``first`` to ``last``."""
    return read_hours(path, name, spark.range(first, last + 1))


class CaptureRun:
    """One hour of captures on its way to stored documents, below the folder ``root``.

    Each stage reads what the stages before it stored, in this run or an earlier one, and adds the rows that are
    missing. A finished stage leaves a mark, so a run that stopped goes on where it was.
    """

    def __init__(self, spark: SparkSession, captures: DataFrame, root: str, hour: int):
        self.spark, self.captures, self.root, self.hour = spark, captures, root.rstrip("/"), hour

    def add_ticks(self) -> None:
        """Ticks of this hour's captures to the tick log, as messages without a key."""
        good = quotes.normalize_quotes(self.captures.where(epoch_hour("requested_at") == self.hour))
        message = F.to_json(F.struct("symbol", "price", iso_millis("event_time").alias("event_time"))).alias("msg_value")
        add_new(good.select("*", F.lit(None).cast("string").alias("msg_key"), message, epoch_hour("event_time").alias("event_hour")), f"{self.root}/ticks", ["capture_id"], "event_hour")

    def _since(self) -> int:
        """The hour after the latest finished one before this: window ends from there on are still missing."""
        runs = f"{self.root}/runs"
        done = self.spark.read.parquet(runs).where(F.col("stage") == STAGES[-1][0]).where(F.col("hour") < self.hour).agg(F.max("hour")).first()[0] if exists(self.spark, runs) else None
        return self.hour if done is None else done + 1

    def add_moving_records(self) -> None:
        """Moving records with window ends up to the end of this hour, keyed by symbol, from the ticks of earlier runs too."""
        since = self._since()
        ticks = _hours(self.spark, f"{self.root}/ticks", "event_hour", since - REACH, self.hour)
        if ticks is None:
            return
        frames = moving.aligned_frames(ticks.withColumnRenamed("capture_id", "msg_offset"))
        due = frames.where((F.col("window_end") >= grid_time(F.lit(since), HOUR)) & (F.col("window_end") < grid_time(F.lit(self.hour + 1), HOUR)))
        rows = moving.records_of(due)
        message = F.to_json(F.struct("timestamp", "symbol", "windows")).alias("msg_value")
        rows = rows.select("symbol", "timestamp", F.col("symbol").alias("msg_key"), message, epoch_hour(F.to_timestamp("timestamp")).alias("record_hour"))
        add_new(rows, f"{self.root}/moving", ["symbol", "timestamp"], "record_hour")

    def add_scores(self) -> None:
        """Z-score records of this hour's ticks on a window end, keyed by symbol."""
        ticks = _hours(self.spark, f"{self.root}/ticks", "event_hour", self.hour, self.hour)
        log = _hours(self.spark, f"{self.root}/moving", "record_hour", self.hour, self.hour)
        if ticks is None or log is None:
            return
        decoded = records.parse_moving(log.withColumns({"msg_offset": F.lit(None).cast("long"), "log_time": F.lit(None).cast("timestamp")}))
        scores = scoring.score_records(ticks.withColumnRenamed("capture_id", "msg_offset"), decoded)
        message = F.to_json(F.struct("timestamp", "symbol", "zscores")).alias("msg_value")
        rows = scores.select(F.col("msg_offset").alias("capture_id"), "symbol", "timestamp", "zscores", F.col("symbol").alias("msg_key"), message, F.lit(self.hour).cast("long").alias("score_hour"))
        add_new(rows, f"{self.root}/scores", ["capture_id"], "score_hour")

    def add_documents(self) -> None:
        """One document for each score, to the collection of its horizon."""
        scores = _hours(self.spark, f"{self.root}/scores", "score_hour", self.hour, self.hour)
        if scores is None:
            return
        rows = scores.select("capture_id", "symbol", F.to_timestamp("timestamp").alias("timestamp"), F.inline("zscores"), "score_hour").persist()
        for label in HORIZON_LABELS:
            add_new(rows.where(F.col("window") == label), f"{self.root}/documents/collection={COLLECTION_PREFIX}{label}", ["capture_id"], "score_hour")
        rows.unpersist()

    def run(self) -> None:
        for name, stage in STAGES:
            mark = f"{self.root}/runs/hour={self.hour}/stage={name}"
            if not exists(self.spark, f"{mark}/_SUCCESS"):
                stage(self)
                self.spark.range(1).write.mode("append").parquet(mark)


STAGES: list[tuple[str, Callable[[CaptureRun], None]]] = [
    ("ticks", CaptureRun.add_ticks),
    ("moving", CaptureRun.add_moving_records),
    ("scores", CaptureRun.add_scores),
    ("documents", CaptureRun.add_documents),
]


def run_capture_hours(spark: SparkSession, captures: DataFrame, root: str) -> None:
    """Run every hour of ``captures`` through all stages, in order; hours that were run before change nothing."""
    hours = sorted(row.hour for row in captures.select(epoch_hour("requested_at").alias("hour")).distinct().collect())
    for hour in hours:
        CaptureRun(spark, captures, root, hour).run()


def capture_to_documents_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hourly runs over all captures leave in a new store."""
    root = fresh_folder(use_utc(spark), "hourly")
    run_capture_hours(spark, read_captures(spark, table_path(data_dir, "quote_captures")), root)
    schema = "capture_id long, symbol string, timestamp timestamp, window string, collection string, zscore_price double"
    if not exists(spark, f"{root}/documents"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/documents").drop("score_hour")


def load_hours(spark: SparkSession, loaded: DataFrame, store: str) -> list[tuple[int, int]]:
    """Merge loaded documents into the store, one version for each hour of log time; returns (hour, version)."""
    hour = epoch_hour("log_time")
    hours = sorted(row.hour for row in loaded.select(hour.alias("hour")).distinct().collect())
    done = []
    for at in hours:
        if document_store.merge(spark, store, loaded.where(hour == at), f"hour {at}"):
            done.append((at, document_store.latest_version(spark, store)))
    return done


def score_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hourly load of the z-score log adds to or changes in the stored collections."""
    store = fresh_folder(use_utc(spark), "score-store")
    document_store.start(spark, store, read_documents(spark, table_path(data_dir, "score_documents")))
    parts = [document_store.read_changes(spark, store, version).select(grid_time(F.lit(at), HOUR).alias("loaded_hour"), "*") for at, version in load_hours(spark, q.loaded_documents(spark, data_dir), store)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"loaded_hour timestamp, {document_store.CHANGES}")
