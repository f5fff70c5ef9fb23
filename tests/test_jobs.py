"""Batch jobs write their sinks, and a rerun over the same input leaves them unchanged."""

from __future__ import annotations

import json
import math
import os

import pytest
from ticklens.plans import jobs, queries
from ticklens.settings import COLLECTION_PREFIX, HORIZON_LABELS


def _snapshot(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_landing_is_partitioned_and_idempotent(spark, small_dir, tmp_path):
    table, quarantine = str(tmp_path / "ticks"), str(tmp_path / "quarantine")
    jobs.run_landing(spark, small_dir, table, quarantine)
    first = _snapshot(spark, table)
    assert any(name.startswith("event_hour=") for name in os.listdir(os.path.join(table, "batch=all")))
    jobs.run_landing(spark, small_dir, table, quarantine)
    assert _snapshot(spark, table) == first
    landed = spark.read.parquet(table).count()
    rejected = spark.read.parquet(quarantine).count()
    distinct = queries.decode_ticks(spark, small_dir).count()
    assert landed + rejected == distinct


def test_load_writes_one_collection_per_horizon(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    jobs.run_load(spark, small_dir, store)
    names = {n.split("=", 1)[1] for n in os.listdir(os.path.join(store, "batch=all")) if n.startswith("collection=")}
    assert names <= {COLLECTION_PREFIX + label for label in HORIZON_LABELS}
    assert spark.read.parquet(store).count() == queries.zscore_load_job(spark, small_dir).count()


def test_moving_backfill_range(spark, small_dir, tmp_path):
    out = str(tmp_path / "moving")
    jobs.run_moving(spark, small_dir, out, start="2026-03-02 08:30:00", end="2026-03-02 09:00:00")
    def parsed(rows):
        out = {}
        for r in rows:
            v = json.loads(r["msg_value"])
            out[(r["msg_key"], v["timestamp"])] = [(e["window"], e["avg_price"], e["std_price"]) for e in v["windows"]]
        return out

    full = parsed(queries.encode_moving_messages(spark, small_dir).collect())
    part = parsed(spark.read.parquet(out).collect())
    assert part and set(part) <= set(full)
    assert all(k[1] >= "2026-03-02T08:30:00Z" and k[1] < "2026-03-02T09:00:00Z" for k in part)
    for key, entries in part.items():
        for (w1, a1, s1), (w2, a2, s2) in zip(entries, full[key]):
            assert w1 == w2 and math.isclose(a1, a2, rel_tol=1e-9) and math.isclose(s1, s2, rel_tol=1e-9, abs_tol=1e-12)


def test_passage_logs(spark, small_dir, tmp_path):
    hi, lo = str(tmp_path / "higher"), str(tmp_path / "lower")
    jobs.run_passage(spark, small_dir, hi, lo)
    n = queries.tick_log_landing(spark, small_dir).count()
    assert spark.read.parquet(hi).count() == n == spark.read.parquet(lo).count()


def test_overlapping_backfills_store_each_record_once(spark, small_dir, tmp_path):
    log = str(tmp_path / "moving")
    for start, end in (("08:30", "09:00"), ("08:45", "09:10"), ("08:45", "09:10")):
        jobs.run_moving(spark, small_dir, log, f"2026-03-02T{start}:00Z", f"2026-03-02T{end}:00Z")
    whole = queries.moving_records_between(spark, small_dir, "2026-03-02T08:30:00Z", "2026-03-02T09:10:00Z")
    stored = [(r.symbol, r.timestamp) for r in spark.read.parquet(log).collect()]
    assert stored and sorted(stored) == sorted((r.symbol, r.timestamp) for r in whole.collect())
