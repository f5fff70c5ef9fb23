"""Toxicity scores from a small convolutional text classifier trained in numpy on Spark.

Words are hashed, and so are their first letters, which inflected forms share; each word is the
sum of the two embeddings. Filters of several widths slide over the words, the strongest
answer of each filter in a text is kept, and a linear layer turns these into one number.

Every labelled text counts. The texts are dealt out in shares; in each round every task trains the network
on its share, and the mean of the changes makes the next round's network. One text in five is kept out of
this, and the thresholds are set on those.

One threshold doesn't suit all languages, so the model also learns which language a text looks
like, from the same hashed words, and calibrates a threshold for each. A score of 0.5 is the
threshold of the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.text import PrefixHashes, added, byte_class, lower_ascii, slices, utf8, with_columns, word_spans

BUCKETS, SIZE, WIDTHS, STEM = 1 << 16, 12, (1, 2, 3), 4  # SIZE numbers for each word, and as many filters of each width
#: Rows of SIZE numbers: words, first letters, filters, the last layer's weights and its bias.
FILTER_ROWS = 2 * BUCKETS + SIZE * np.cumsum([0, *WIDTHS])
ROWS = int(FILTER_ROWS[-1]) + len(WIDTHS) + 1
#: Texts of a task's share, as long as MOST_SHARES are enough; passes over all texts where there is one share, and where there are more.
SHARE_TEXTS, MOST_SHARES = 8000, 64
PASSES, ROUNDS = 12, 6
TEXTS_A_STEP, WORDS_A_STEP, RATE = 64, 1 << 16, 0.03
#: Rows of the network that one task adds up, and steps of one in which outputs are counted for the thresholds.
BLOCK_ROWS, OUTPUT_STEPS = 4096, 1024
WORD = byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of their first letters, and where each text's words begin."""
    starts, ends = word_spans(data := lower_ascii(data), offsets, WORD)
    hashes = PrefixHashes(data)
    word = hashes.spans(starts, ends) % np.uint64(BUCKETS)
    stem = hashes.spans(starts, np.minimum(ends, starts + STEM)) % np.uint64(BUCKETS)
    return word.astype(np.int32), stem.astype(np.int32), np.searchsorted(starts, offsets)


@dataclass
class Network:
    rows: np.ndarray  # [ROWS, SIZE]
    languages: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def __post_init__(self):
        self.words, self.stems = self.rows[:BUCKETS], self.rows[BUCKETS : 2 * BUCKETS]
        self.filters = {w: self.rows[at : at + w * SIZE] for w, at in zip(WIDTHS, FILTER_ROWS, strict=False)}
        self.weights, self.bias = self.rows[FILTER_ROWS[-1] : -1].ravel(), self.rows[-1, :1]

    def answers(self, x: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's answer at every word, zero where it would reach into the next text, and each text's strongest."""
        n = len(x)
        padded = np.concatenate([x, np.zeros((width - 1, x.shape[1]), x.dtype)])
        z = sum(padded[k : k + n] @ self.filters[width][k * SIZE : (k + 1) * SIZE] for k in range(width))
        for k in range(1, width):
            last = begins[1:] - k
            z[last[last >= 0]] = 0
        return z, np.maximum(np.maximum.reduceat(z, begins[:-1], axis=0), 0)

    def logits(self, word: np.ndarray, stem: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The network's output, less the threshold of the language that the text looks like; no words: no answer of any filter."""
        out = np.full(len(begins) - 1, float(self.bias[0]))
        guess = np.zeros(len(out), np.int64)
        filled = np.flatnonzero(np.diff(begins))
        if len(filled):
            edges = np.append(begins[filled], begins[-1])
            x = self.words[word] + self.stems[stem]
            out[filled] += np.concatenate([self.answers(x, edges, w)[1] for w in WIDTHS], axis=1) @ self.weights
            guess[filled] = np.add.reduceat(self.languages[word], edges[:-1], axis=0).argmax(axis=1)
        return out - self.thresholds[guess]


def untrained(seed: int = 7) -> Network:
    rng = np.random.default_rng(seed)
    scale = np.full((ROWS, 1), 0.3)
    scale[: 2 * BUCKETS], scale[-1] = 0.1, 0
    return Network((rng.normal(size=(ROWS, SIZE)) * scale).astype(np.float32))


def steps(sizes: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    """``order`` cut so that no part has more than TEXTS_A_STEP texts or, but for a single text, WORDS_A_STEP words."""
    parts, texts, words = [0], 0, 0
    for k, size in enumerate(sizes[order]):
        if texts == TEXTS_A_STEP or texts and words + size > WORDS_A_STEP:
            parts.append(k)
            texts, words = 0, 0
        texts, words = texts + 1, words + size
    return [p for p in np.split(order, parts[1:]) if len(p)]


def joined(codes: np.ndarray, begins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and stem buckets of some texts, and where each begins; ``codes`` holds both buckets of each word."""
    some = np.concatenate([codes[begins[i] : begins[i + 1]] for i in rows]).view(np.uint32)
    return (some >> 16).astype(np.int32), (some & 0xFFFF).astype(np.int32), np.concatenate([[0], np.cumsum(begins[rows + 1] - begins[rows])])


def coded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both buckets of each word as one number, and where each text's words begin."""
    word, stem, begins = features(data, offsets)
    return (word.astype(np.uint32) << 16 | stem.astype(np.uint32)).view(np.int32), begins


def descend(net: Network, seen: np.ndarray, codes: np.ndarray, begins: np.ndarray, toxic: np.ndarray, balance: np.ndarray, rng: np.random.Generator) -> None:
    """One pass of AdaGrad over some texts, on the logistic loss; only the strongest places get gradients.

    ``seen`` has the squared gradients of each row of the network, and ``balance`` the weights of clean and toxic texts.
    """

    def step(rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        seen[rows] += (gradient**2).mean(axis=1, keepdims=True)
        net.rows[rows] -= RATE * gradient / np.sqrt(seen[rows])

    for rows in steps(np.diff(begins), rng.permutation(len(toxic))):
        word, stem, starts = joined(codes, begins, rows)
        filled = np.flatnonzero(np.diff(starts))
        if not len(filled):
            continue
        edges, y = np.append(starts[filled], starts[-1]), toxic[rows][filled]
        x = net.words[word] + net.stems[stem]
        found = [net.answers(x, edges, w) for w in WIDTHS]
        pooled = np.concatenate([p for _, p in found], axis=1)
        chance = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias[0], -30, 30)))
        error = ((chance - y) * balance[y] / len(rows)).astype(np.float32)
        back = error[:, None] * net.weights * (pooled > 0)
        dx = np.zeros_like(x)
        change = np.zeros((ROWS - 2 * BUCKETS, SIZE), np.float32)
        for k, (width, (z, best)) in enumerate(zip(WIDTHS, found, strict=True)):
            text = np.repeat(np.arange(len(filled)), np.diff(edges))
            place, which = np.nonzero((z == best[text]) & (best[text] > 0))
            _, once = np.unique(text[place] * SIZE + which, return_index=True)
            place, which = place[once], which[once]
            flow = back[:, k * SIZE : (k + 1) * SIZE][text[place], which]
            at = FILTER_ROWS[k] - 2 * BUCKETS
            for j in range(width):
                np.add.at(change[at + j * SIZE : at + (j + 1) * SIZE].T, which, flow[:, None] * x[place + j])
                np.add.at(dx, place + j, flow[:, None] * net.filters[width][j * SIZE : (j + 1) * SIZE].T[which])
        change[-1 - len(WIDTHS) : -1] = (pooled.T @ error).reshape(-1, SIZE)
        change[-1] = error.sum()
        touched = np.flatnonzero(dx.any(axis=1))
        for first, bucket in ((0, word), (BUCKETS, stem)):
            places, where = np.unique(bucket[touched], return_inverse=True)
            total = np.zeros((len(places), SIZE), np.float32)
            np.add.at(total, where, dx[touched])
            step(first + places, total)
        step(np.s_[2 * BUCKETS :], change)


def outputs(net: Network, codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(net.logits(*joined(codes, begins, rows)) for rows in steps(np.diff(begins), np.arange(len(begins) - 1)))])


def cut(values: np.ndarray, clean: np.ndarray, toxic: np.ndarray, otherwise: float) -> float:
    """The middle between the two neighbouring outputs that separate the labels best, from how often each has which label.

    A clean text called toxic weighs double. With texts of one label only it is ``otherwise``.
    """
    if not clean.sum() or not toxic.sum():
        return otherwise
    places, where = np.unique(values, return_inverse=True)
    clean, toxic = (np.bincount(where, n, len(places)) for n in (clean, toxic))
    if len(places) < 2:
        return float(places[0])
    wrong = np.cumsum(toxic) / toxic.sum() + 2 * (1 - np.cumsum(clean) / clean.sum())
    best = np.flatnonzero(wrong[:-1] <= wrong[:-1].min() + 1e-9)[0]
    return float(places[best] + places[best + 1]) / 2


def balanced(clean: int, toxic: int) -> np.ndarray:
    """Weights with which both labels count alike."""
    return (clean + toxic) / 2 / np.maximum([clean, toxic], 1)


def calibrated(net: Network, counts: np.ndarray, language: np.ndarray, values: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> Network:
    """``net`` with word frequencies by language, from ``counts``, and each language's threshold.

    The other arrays say how often texts of a language that weren't trained on had an output and which label. Where a
    language has texts of one label only, the threshold of all texts together holds.
    """
    overall = cut(values, clean, toxic, 0.0)
    thresholds = [cut(values[here], clean[here], toxic[here], overall) for here in (language == i for i in range(counts.shape[1]))]
    counts = counts + 0.1
    return Network(net.rows, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.array(thresholds))


def train(texts: list[str], toxic: np.ndarray, lang: np.ndarray, seed: int = 7) -> Network:
    """A network from texts in memory, in the steps that ``learn`` takes on Spark."""
    rng, net, seen = np.random.default_rng(seed), untrained(seed), np.full((ROWS, 1), 1e-6, np.float32)
    codes, begins = coded(*utf8(pa.array(texts, pa.string())))
    toxic, fit = toxic.astype(int), rng.random(len(texts)) < 0.8
    words = [codes[begins[i] : begins[i + 1]] for i in range(len(texts))]
    some = [np.concatenate([w for w, f in zip(words, fit, strict=True) if f] or [codes[:0]]), np.append(0, np.cumsum(np.diff(begins)[fit]))]
    for _ in range(PASSES):
        descend(net, seen, *some, toxic[fit], balanced(*np.bincount(toxic[fit], minlength=2)), rng)
    names, number = np.unique(lang, return_inverse=True)
    counts = np.zeros((BUCKETS, len(names)))
    np.add.at(counts, (codes.view(np.uint32) >> 16, np.repeat(number, np.diff(begins))), 1)
    held = ~fit if (~fit).any() else fit
    return calibrated(net, counts, number[held], outputs(net, codes, begins)[held], 1 - toxic[held], toxic[held])


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a column of lists end to end, and where each list begins."""
    return column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy())).astype(np.int64)


def _coded_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with an array ``words`` in place of their text."""
    kept = rows.drop("text")
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            codes, begins = coded(*utf8(part.column("text")))
            yield with_columns(part.select(names), {"words": pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(codes))})

    return rows.mapInArrow(run, added(kept.schema, "words array<int>"))


def _round(texts: DataFrame, net: Network, seen: np.ndarray, balance: np.ndarray, passes: int, seed: int) -> None:
    """Train on each partition of ``texts`` and bring ``net`` and ``seen`` up to date with the mean change.

    A row of the network changes by the mean over the partitions that have changed it, so rare words learn as fast as others.
    """
    shared = texts.sparkSession.sparkContext.broadcast((net.rows, seen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, squares = (a.copy() for a in shared.value)
        mine, rng = Network(rows), np.random.default_rng(seed)
        kept = batches if passes == 1 else [*batches]
        for _ in range(passes):
            for batch in kept:
                descend(mine, squares, *_lists(batch.column("words")), batch.column("toxic").to_numpy(), balance, rng)
        change = np.hstack([rows - shared.value[0], squares - shared.value[1]])
        changed = np.flatnonzero(change[:, -1])
        for part in np.split(changed, np.flatnonzero(np.diff(changed // BLOCK_ROWS)) + 1):
            if len(part):
                yield pa.RecordBatch.from_pydict({"block": pa.array([part[0] // BLOCK_ROWS], pa.int32()), "places": [part.astype(np.int32).tobytes()], "change": [change[part].tobytes()]})

    def mean(table: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(table.column("places").to_pylist()), np.int32)
        changes = np.frombuffer(b"".join(table.column("change").to_pylist()), np.float32).reshape(-1, SIZE + 1)
        once, where, times = np.unique(places, return_inverse=True, return_counts=True)
        total = np.column_stack([np.bincount(where, c) for c in changes.T]) / times[:, None]
        return pa.table({"places": [once.astype(np.int32).tobytes()], "change": [total.astype(np.float32).tobytes()]})

    changes = texts.select("toxic", "words").mapInArrow(run, "block int, places binary, change binary")
    for places, change in changes.groupBy("block").applyInArrow(mean, "places binary, change binary").collect():
        at, by = np.frombuffer(places, np.int32), np.frombuffer(change, np.float32).reshape(-1, SIZE + 1)
        net.rows[at] += by[:, :-1]
        seen[at] += by[:, -1:]
    shared.unpersist()


def _outputs(texts: DataFrame, net: Network) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.round(outputs(shared.value, *_lists(batch.column("words"))) * OUTPUT_STEPS) / OUTPUT_STEPS
            yield with_columns(batch.select(["lang", "toxic"]), {"output": pa.array(found)})

    return texts.select("lang", "toxic", "words").mapInArrow(run, "lang string, toxic int, output double")


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang") -> Network:
    """A network from all whole texts that have a label, 0 or 1.

    The driver gets the network's numbers, and counts of words and outputs by language, but no texts. Without any
    labelled text the network gives every text the same score.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.xxhash64(id_col, text).alias("mark"), F.col(label_col).cast("int").alias("toxic"), F.coalesce(lang_col, F.lit("")).alias("lang"), text.alias("text"))
    fit = F.pmod("mark", F.lit(5)) != 0
    shares = min(MOST_SHARES, -(-rows.count() // SHARE_TEXTS))  # reads no texts
    if not shares:
        return Network(np.zeros((ROWS, SIZE), np.float32))
    texts = _coded_texts(rows).repartition(shares, "mark").sortWithinPartitions("mark", "toxic", "lang").persist(StorageLevel.DISK_ONLY)
    sizes = {(r.fit, r.toxic): r["count"] for r in texts.groupBy(fit.alias("fit"), "toxic").count().collect()}
    balance = balanced(*(sizes.get((True, label), 0) for label in (0, 1)))
    net, seen = untrained(), np.full((ROWS, 1), 1e-6, np.float32)
    for k in range(ROUNDS if shares > 1 else 1):
        _round(texts.where(fit), net, seen, balance, 1 if shares > 1 else PASSES, k)
    words = texts.select("lang", F.explode("words").alias("word")).groupBy("lang", F.shiftrightunsigned("word", 16).alias("word")).count().toPandas()
    held = texts.where(~fit) if any(not f for f, _ in sizes) else texts
    found = _outputs(held, net).groupBy("lang", "output").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    texts.unpersist()
    names = np.unique([*words.lang, *found.lang]).astype(object)
    counts = np.zeros((BUCKETS, len(names)))
    counts[words.word, np.searchsorted(names, words.lang)] = words["count"]
    return calibrated(net, counts, np.searchsorted(names, found.lang), *(found[c].to_numpy(float) for c in ("output", "clean", "toxic")))


def score(documents: DataFrame, network: Network, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1 for each whole text; 0.5 is the threshold. A null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(network)
    frame = documents.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                logit = shared.value.logits(*features(*utf8(part.column(text_col))))
                yield with_columns(part, {score_col: pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))})

    return frame.mapInArrow(run, added(frame.schema, f"{score_col} double"))
