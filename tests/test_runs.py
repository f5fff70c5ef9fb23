"""Runs that continue from stored results: hourly captures, and versions of the document store."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ticklens.operators.quotes import normalize_quotes
from ticklens.plans import jobs, queries, runs
from ticklens.sources import document_store as store
from ticklens.sources.tables import  table_path

T0 = dt.datetime(2026, 3, 2, 8)
LOADED = "collection string, symbol string, timestamp timestamp, window string, zscore_price double, log_time timestamp, msg_offset long, pos int"


def documents(df) -> dict:
    return {(r.capture_id, r.window): (r.symbol, r.timestamp, r.collection, r.zscore_price) for r in df.collect()}


def same(a: dict, b: dict) -> bool:
    close = lambda x, y: x == y or None not in (x, y) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return set(a) == set(b) and all(a[k][:3] == b[k][:3] and close(a[k][3], b[k][3]) for k in a)


def state(spark, path: str, version: int | None = None) -> dict:
    rows = store.read_version(spark, path, version).collect()
    found = {(r.collection, r.symbol, r.timestamp, r.window): r.zscore_price for r in rows}
    assert len(found) == len(rows)
    return found


def test_merging_hour_by_hour_ends_at_the_merged_documents(spark, sf_dir, tmp_path):
    path = str(tmp_path / "store")
    store.start(spark, path, spark.read.parquet(table_path(sf_dir, "score_documents")))
    loaded = queries.loaded_documents(spark, sf_dir)
    done = runs.load_hours(spark, loaded, path)
    expected = {(r.collection, r.symbol, r.timestamp, r.window): r.zscore_price for r in queries.score_documents_upsert(spark, sf_dir).collect()}
    assert len(done) > 1 and state(spark, path) == expected
    now = state(spark, path, 1)
    for _, version in done:
        for r in store.read_changes(spark, path, version).collect():
            key = (r.collection, r.symbol, r.timestamp, r.window)
            assert (r.change == "added") == (key not in now) and now.get(key) == r.old_score
            now[key] = r.new_score
        assert now == state(spark, path, version)
    assert runs.load_hours(spark, loaded, path) == [] and store.latest_version(spark, path) == done[-1][1]


def test_a_merge_that_fails_leaves_readers_the_version_before(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    row = lambda score, offset: spark.createDataFrame([("c", "AAA", T0, "30s", score, T0, offset, 0)], LOADED)
    store.merge(spark, path, row(1.0, 1), "first")
    (tmp_path / "store/versions/number=2").mkdir(parents=True)  # what a merge leaves that fails before its commit
    assert list(state(spark, path).values()) == [1.0]
    assert store.merge(spark, path, row(None, 2), "second") and list(state(spark, path).values()) == [None]
    assert [(r.change, r.old_score, r.new_score) for r in store.read_changes(spark, path, 2).collect()] == [("changed", 1.0, None)]
    assert not store.merge(spark, path, row(5.0, 3), "second")


def test_compaction_and_upsert_change_the_store_once(spark, small_dir, tmp_path):
    path = str(tmp_path / "store")
    for _ in range(2):
        jobs.run_upsert(spark, small_dir, path)
    assert store.latest_version(spark, path) == 2
    assert len(state(spark, path)) == queries.score_documents_upsert(spark, small_dir).count()
    assert len(state(spark, path, 1)) == queries.score_documents_compaction(spark, small_dir).where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()).select("collection", "symbol", "timestamp", "window").distinct().count()
