"""Quality scores from gradient-boosted trees over statistics of each text.

The statistics describe the whole text: which kinds of characters it has, how long its words are
and how much of it repeats. Trees are grown level by level on histograms of binned statistics and
kept as flat arrays, so that all texts of a slice walk down a tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.text import PrefixHashes, added, byte_class, mixed, slices, utf8, with_columns, word_spans

#: Bound of the labelled sample that a model is fitted on; one row of statistics for each text.
SAMPLE_TEXTS = 20_000
TREES, DEPTH, BINS, RATE, RIDGE, LEAST_WEIGHT = 80, 4, 64, 0.15, 1.0, 2.0

NOT_BLANK = byte_class((0x09, 0x0D), (0x20, 0x20))
KINDS = ("lower", "upper", "digit", "blank", "newline", "stop", "symbol", "other")


def _kinds() -> np.ndarray:
    """The kind of every byte, as its place in KINDS; bytes of letters beyond ASCII are ``other``."""
    table = np.full(256, KINDS.index("symbol"), np.int64)
    table[128:] = KINDS.index("other")
    table[ord("a") : ord("z") + 1] = KINDS.index("lower")
    table[ord("A") : ord("Z") + 1] = KINDS.index("upper")
    table[ord("0") : ord("9") + 1] = KINDS.index("digit")
    table[[9, 11, 12, 13, 32]] = KINDS.index("blank")
    table[10] = KINDS.index("newline")
    table[[*b".,;:?!'\"()-"]] = KINDS.index("stop")
    return table


KIND = _kinds()


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text; a text without words has zeros but for its length."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(n) * len(KINDS), sizes) + KIND[data], minlength=n * len(KINDS)).reshape(n, -1)
    starts, ends = word_spans(data, offsets, NOT_BLANK)
    row = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(row, minlength=n)
    of_words = lambda values: np.bincount(row, values, minlength=n) / np.maximum(words, 1)
    length = ends - starts
    hashes = PrefixHashes(data).spans(starts, ends) if len(starts) else np.zeros(0, np.uint64)
    follows = np.zeros(len(row), bool)
    follows[1:] = row[1:] == row[:-1]
    before = np.concatenate([[0], hashes[:-1]]).astype(np.uint64) if len(hashes) else hashes

    def distinct(values: np.ndarray) -> np.ndarray:
        """The share of each text's words whose value is new in it."""
        first = np.unique(mixed(values + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        return np.bincount(row[first], minlength=n) / np.maximum(words, 1)

    first, last = (KIND[data[starts]], KIND[data[ends - 1]]) if len(starts) else (row, row)
    return np.column_stack(
        [
            np.log1p(sizes),
            np.log1p(words),
            kinds / np.maximum(sizes, 1)[:, None],
            of_words(length),
            of_words(length <= 3),
            of_words(length > 12),
            of_words(first == KINDS.index("upper")),
            of_words(last == KINDS.index("symbol")),
            of_words(last == KINDS.index("stop")),
            of_words(follows & (hashes == before)),
            distinct(hashes),
            distinct(mixed(before * follows) + hashes),
        ]
    )


@dataclass
class Trees:
    """Complete binary trees: a row a tree, a column a node; node k leads to 2k+1, or 2k+2 where a value is above the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow(x: np.ndarray, labels: np.ndarray) -> Trees:
    """Trees fitted one after another to what is left of the logistic loss; equal rows and labels give equal trees."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)])
    width = x.shape[1] * BINS
    cells = binned + np.arange(x.shape[1]) * BINS
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    trees = Trees(np.zeros((TREES, 2**DEPTH - 1), np.int64), np.full((TREES, 2**DEPTH - 1), np.inf), np.zeros((TREES, 2**DEPTH)), float(np.log(share / (1 - share))))
    total = np.full(len(x), trees.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = chance - labels, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            here = 2**level
            place = ((node[:, None] * width) + cells).ravel()
            sums = [np.bincount(place, np.repeat(v, x.shape[1]), here * width).reshape(here, x.shape[1], BINS).cumsum(axis=2) for v in (slope, weight)]
            (left, low), (all_, full) = sums, (s[:, :, -1:] for s in sums)
            gain = left**2 / (low + RIDGE) + (all_ - left) ** 2 / (full - low + RIDGE) - all_**2 / (full + RIDGE)
            gain = np.where((low < LEAST_WEIGHT) | (full - low < LEAST_WEIGHT), 0, gain).reshape(here, -1)
            best = gain.argmax(axis=1)
            feature, cut = np.divmod(best, BINS)
            split = gain[np.arange(here), best] > 1e-9
            at = here - 1 + np.arange(here)
            trees.features[tree, at] = feature
            trees.thresholds[tree, at[split]] = [edges[f][c] for f, c in zip(feature[split], cut[split], strict=True)]
            node = 2 * node + (split[node] & (binned[np.arange(len(x)), feature[node]] > cut[node]))
        slopes, weights = (np.bincount(node, v, 2**DEPTH) for v in (slope, weight))
        trees.leaves[tree] = -RATE * slopes / (weights + RIDGE)
        total += trees.leaves[tree][node]
    return trees


def with_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with an array ``statistics`` in place of their text."""
    frame = documents.drop("statistics")
    kept = frame.drop(text_col)
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield with_columns(part.select(names), {"statistics": pa.array(list(statistics(*utf8(part.column(text_col)))), pa.list_(pa.float64()))})

    return frame.mapInArrow(run, added(kept.schema, "statistics array<double>"))


def learn(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Trees:
    """Trees from at most SAMPLE_TEXTS labelled texts, each of them whole.

    The ids fall into SAMPLE_TEXTS cells by a hash, and the least hash of each cell is taken. Labels are 0 or 1;
    rows without one, or without a text row, are skipped. Without any labelled text every score is 0.5.
    """
    mark = F.xxhash64(F.lit("quality"), id_col)
    cells = labels.where(F.col(label_col).isNotNull()).groupBy(F.pmod(mark, F.lit(SAMPLE_TEXTS)).alias("cell"))
    chosen = cells.agg(F.min(F.struct(mark.alias("mark"), F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))).alias("row")).select("row._id", "row._label")
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    rows = with_statistics(texts.join(F.broadcast(chosen), "_id")).orderBy("_id", "statistics").toPandas()
    if rows.empty:
        n = 2**DEPTH
        return Trees(np.zeros((0, n - 1), np.int64), np.zeros((0, n - 1)), np.zeros((0, n)), 0.0)
    return grow(np.stack(rows["statistics"]), rows["_label"].to_numpy())


def score(documents: DataFrame, trees: Trees, text_col: str = "text", score_col: str = "quality") -> DataFrame:
    """``documents`` with the probability that a text is a good one; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(trees)
    frame = documents.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield with_columns(part, {score_col: pa.array(shared.value.scores(statistics(*utf8(part.column(text_col)))))})

    return frame.mapInArrow(run, added(frame.schema, f"{score_col} double"))
