"""Quality scores: accuracy on texts that weren't trained on, the statistics and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.conftest import data_root
from ticklens.llm import quality
from ticklens.llm.text import utf8

SCHEMA = "doc_id long, text string, quality string"


def test_held_out_texts_are_told_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = quality.score(documents.select("doc_id", "text"), quality.learn(documents, labels.where(~held)), score_col="score")
    rows = scored.join(labels.where(held), "doc_id").select("score", "quality").toPandas()
    good, poor = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    assert len(poor) > 50
    assert (good >= 0.3).mean() > 0.98 and (poor < 0.3).mean() > 0.85


def test_statistics_do_not_depend_on_neighbours():
    # Made-up texts with odd characters, repeats and no words at all.
    texts = ["Plain words here.", None, "", "a a a a", "\n \t", "ÄÖ ü ß ñ", "x" * 5000, "STOP!!! STOP!!! $$$"]
    together = quality.statistics(*utf8(pa.array(texts, pa.string())))
    alone = np.concatenate([quality.statistics(*utf8(pa.array([t], pa.string()))) for t in texts])
    assert np.allclose(together, alone) and np.isfinite(together).all()


def test_trees_give_each_row_the_leaf_it_was_fitted_in():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    trees = quality.grow(x, y)
    assert ((trees.scores(x) > 0.5) == y).mean() > 0.97


def test_odd_rows_have_scores_and_no_labels_give_even_chances(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "Some words.", None)], SCHEMA)
    none = quality.learn(docs, spark.createDataFrame([(1, None), (None, None)], "doc_id long, quality int"))
    assert [r.quality for r in quality.score(docs, none).collect()] == [0.5] * 3
    one = quality.learn(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert all(0 <= r.quality <= 1 for r in quality.score(docs, one).collect())
    assert quality.score(docs.where("false"), one).count() == 0
