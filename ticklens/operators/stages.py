"""How long the pipeline's stages take, and what gets lost between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.functions.times import floor_time, micros
from ticklens.settings import MICROS_PER_SECOND, SLIDE_SECONDS

STAGES = ("tick", "moving", "zscore", "stored")


def _first_seen(rows: DataFrame, stage: str, time: str, seen: Column) -> DataFrame:
    on_grid = F.pmod(micros(time), F.lit(SLIDE_SECONDS * MICROS_PER_SECOND)) == 0
    kept = rows.where(F.col("symbol").isNotNull() & on_grid)
    return kept.select("symbol", F.col(time).alias("at"), *[(seen if s == stage else F.lit(None).cast("timestamp")).alias(s) for s in STAGES])


def stage_delays(ticks: DataFrame, moving: DataFrame, scores: DataFrame, documents: DataFrame) -> DataFrame:
    """Per UTC minute and stage: items that reached it, items lost before it, and how many seconds they took.

    An item is a symbol at a 10 s boundary. It reaches ``tick``, ``moving`` and ``zscore`` when the first message about
    it enters that stage's log, and ``stored`` when its first document is inserted, which the document's id tells.
    An item is lost before a stage if it reached all earlier ones but not this one.

    All four inputs shrink to one row an item in one shuffle; nothing is joined.
    """
    inserted = F.timestamp_seconds(F.conv(F.substring("doc_id", 1, 8), 16, 10).cast("long"))
    seen = [
        _first_seen(ticks, "tick", "event_time", F.col("log_time")),
        _first_seen(moving.where(F.col("windows").isNotNull()), "moving", "timestamp", F.col("log_time")),
        _first_seen(scores, "zscore", "timestamp", F.col("log_time")),
        _first_seen(documents.where(F.col("doc_id").rlike("^[0-9a-fA-F]{8}")), "stored", "timestamp", inserted),
    ]
    items = reduce(DataFrame.unionByName, seen).groupBy("symbol", "at").agg(*[F.min(s).alias(s) for s in STAGES])

    def entry(number: int) -> Column:
        stage = STAGES[number]
        came = reduce(Column.__and__, [F.col(s).isNotNull() for s in STAGES[:number]], F.lit(number > 0))
        delay = (micros(stage) - micros("at")) / F.lit(float(MICROS_PER_SECOND))
        return F.struct(F.lit(stage).alias("stage"), (came & F.col(stage).isNull()).alias("lost"), delay.alias("delay"))

    def percentile(p: int) -> Column:
        return F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY delay)").alias(f"p{p}_s")

    minute = floor_time("at", 60_000).alias("minute")
    return (
        items.select(minute, F.inline(F.array(*[entry(i) for i in range(len(STAGES))])))
        .groupBy("minute", "stage")
        .agg(F.count("delay").alias("reached"), F.count_if("lost").alias("lost"), percentile(50), percentile(95), F.max("delay").alias("max_s"))
    )
