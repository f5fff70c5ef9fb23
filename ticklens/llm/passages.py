"""Byte passages that occur more than once in a corpus, found with sorted suffixes, and removed.

A byte is repeated if a run of LENGTH bytes around it also starts somewhere else. Sorting every
suffix of a corpus would move it many times over, so the texts are first cut into stretches of
neighbouring windows that share the least hash of their short grams. Equal windows then lie in
stretches with the same least hash. Three cases remain:

- no other stretch has this hash: nothing in it is repeated;
- an equal stretch exists: all of it is repeated;
- stretches with the same hash differ, or one may repeat itself: their suffixes are sorted.

The sort is a merge sort that compares two suffixes by their prefix hashes: a binary search finds
how far they agree, and the next byte decides. It starts at the shared gram and moves left one byte
at a time, so that every window is once among its neighbours in order. Equal neighbours are
repeated, which their bytes confirm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.grouping import in_blocks, join_small
from ticklens.llm.storage import stored
from ticklens.llm.text import PrefixHashes, added, slices, utf8, with_columns

LENGTH = 200
GRAM = 64
#: Bytes of texts that are scanned at once; some ten numbers of eight bytes are held for each.
SCAN_BYTES = 1 << 18
#: Bytes of stretches that one task sorts.
TASK_BYTES = 2 << 20
LONG = pa.int64()


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values, by doubling."""
    out, reach = values, 1
    while reach * 2 <= size:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    n = len(values) - size + 1
    return np.minimum(out[:n], out[size - reach : size - reach + n])


def recurring(grams: np.ndarray, least: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each stretch of windows [first, last) may hold a window twice.

    Equal windows have the least gram at the same place in them. If they overlap there, the text between
    has a period and the gram comes again with it. Either way one window of the stretch starts with the
    gram, and one ends with it at a later place.
    """
    reach = LENGTH - GRAM
    heads = np.append(np.flatnonzero(grams[: len(least)] == least), len(grams))
    tails = np.insert(np.flatnonzero(grams[reach:] == least), 0, -1)
    head = heads[np.searchsorted(heads[:-1], first)]
    tail = tails[np.searchsorted(tails[1:], last)]
    return (head < last) & (tail >= first) & (head < tail + reach)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, least gram hash, content hash, may repeat itself) of all stretches."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    hashes = PrefixHashes(data)
    grams = hashes.windows(GRAM)
    least = window_minima(grams, LENGTH - GRAM + 1)
    starts = np.ones(len(least), bool)
    starts[1:] = least[1:] != least[:-1]
    # Windows that would run into the next text end a stretch and belong to none.
    whole = np.zeros(len(least) + 1, np.int64)
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    whole[offsets[long]] += 1
    np.add.at(whole, offsets[long + 1] - LENGTH + 1, -1)
    inside = np.cumsum(whole[:-1]) > 0
    starts[offsets[long]] = True
    starts[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(least))
    first, last = first[inside[first]], last[inside[first]]
    text = np.searchsorted(offsets, first, "right") - 1
    return text, first - offsets[text], last - first, least[first], hashes.spans(first, last + LENGTH - 1), recurring(grams, least, first, last)


def _stretch_rows(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SCAN_BYTES):
                text, first, windows, gram, content, again = stretches(*utf8(part.column("text")))
                key = part.column("key").to_numpy()[text]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(first, pa.int32()), pa.array(windows, pa.int32()), pa.array(gram.view(np.int64)), pa.array(content.view(np.int64)), pa.array(again)], names=["key", "first", "windows", "gram", "content", "again"])

    return texts.mapInArrow(run, "key long, first int, windows int, gram long, content long, again boolean")


class Suffixes:
    """One suffix of each of some byte strings, compared through prefix hashes.

    ``at`` and ``ends`` bound the suffixes in ``data``; each has at least eight bytes.
    """

    def __init__(self, data: np.ndarray, hashes: PrefixHashes, at: np.ndarray, ends: np.ndarray):
        self.data, self.sums, self.at, self.size = data, hashes.sums, at, ends - at
        self.scale, self.base = hashes.powers[at], hashes.sums[at]
        self.head = np.zeros(len(at), np.uint64)
        for k in range(8):
            self.head = self.head << np.uint64(8) | data[at + k].astype(np.uint64)

    def less(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; ``ties`` is the answer for equal ones."""
        out = self.head[a] < self.head[b]
        close = np.flatnonzero(self.head[a] == self.head[b])
        a, b, ties = a[close], b[close], ties[close]
        x, y = self.at[a], self.at[b]
        low, high = np.full(len(a), 8), np.minimum(self.size[a], self.size[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = (self.sums[x + middle] - self.base[a]) * self.scale[a] == (self.sums[y + middle] - self.base[b]) * self.scale[b]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        shorter, longer = self.size[a] == low, self.size[b] == low
        last = len(self.data) - 1
        before = self.data[np.minimum(x + low, last)] < self.data[np.minimum(y + low, last)]
        out[close] = np.where(shorter & longer, ties, np.where(shorter | longer, shorter, before))
        return out

    def order(self) -> np.ndarray:
        """Merge sort of the suffixes; all merges of a round run side by side."""
        n, size = len(self.at), 1
        order, place = np.arange(n), np.arange(n)
        while size < n:
            run = place // size
            other = np.minimum((run ^ 1) * size, n)
            low, high = other.copy(), np.minimum(other + size, n)
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                first = self.less(order[middle], order[open_], run[open_] % 2 == 1)
                low[open_] = np.where(first, middle + 1, low[open_])
                high[open_] = np.where(first, high[open_], middle)
            merged = np.empty(n, np.int64)
            merged[place - run * size + low - other + (run // 2) * 2 * size] = order
            order, size = merged, size * 2
        return order


def repeated_windows(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """For each place in ``data`` whether a window that starts there also starts at another place.

    ``anchors`` are all places of the grams that neighbours share, with the bounds of the strings around them;
    windows start at most LENGTH - GRAM before.
    """
    hashes = PrefixHashes(data)
    order = Suffixes(data, hashes, anchors, ends).order()
    # The eight bytes from each place on, as overlapping views of the same memory.
    words = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,))
    found = np.zeros(len(data), bool)
    partner = np.full(len(anchors), -1)
    for back in range(LENGTH - GRAM + 1):
        at = anchors[order] - back
        order, at = order[at >= begins[order]], at[at >= begins[order]]
        if not len(order):
            break
        if back:  # one more byte in front: a stable sort by it keeps the order of the rest
            again = np.argsort(data[at], kind="stable")
            order, at = order[again], at[again]
        whole = at + LENGTH <= ends[order]
        full, owner = at[whole], order[whole]
        windows = (hashes.sums[full + LENGTH] - hashes.sums[full]) * hashes.powers[full]
        equal = np.flatnonzero(windows[1:] == windows[:-1])
        # The bytes themselves, against collisions: all of them for new neighbours, the first for old ones.
        old = partner[owner[equal]] == owner[equal + 1]
        new = equal[~old]
        for k in range(0, LENGTH, 8):
            new = new[words[full[new] + k] == words[full[new + 1] + k]]
        equal = np.concatenate([equal[old][words[full[equal[old]]] == words[full[equal[old] + 1]]], new])
        partner[:] = -1
        partner[owner[equal]] = owner[equal + 1]
        found[full[equal]] = found[full[equal + 1]] = True
    return found


def _sorted(table: pa.Table) -> pa.Table:
    """(gram, content, first, windows): repeated runs of windows in each differing stretch of ``table``."""
    grams, contents = table.column("gram").to_numpy(), table.column("content").to_numpy()
    parts = [t.as_py() for t in table.column("bytes")]
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([*map(len, parts)])
    begins = ends - [*map(len, parts)]
    hashes = PrefixHashes(data).windows(GRAM).view(np.int64)
    at = np.flatnonzero(hashes == np.repeat(grams, np.diff(ends, prepend=0))[: len(hashes)])
    del hashes
    owner = np.searchsorted(ends, at, "right")
    inside = at + GRAM <= ends[owner]
    at, owner = at[inside], owner[inside]
    found = repeated_windows(data, begins[owner], ends[owner], at)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))).reshape(-1, 2)
    owner = np.searchsorted(ends, edges[:, 0], "right")
    return pa.table({"gram": pa.array(grams[owner]), "content": pa.array(contents[owner]), "from": pa.array(edges[:, 0] - begins[owner], pa.int32()), "many": pa.array(edges[:, 1] - edges[:, 0], pa.int32())})


def _cut_out(texts: DataFrame) -> DataFrame:
    """(gram, content, size, bytes) of the stretches that ``wanted`` lists for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            texts = [t.encode() for t in part.column("text").to_pylist()]
            rows = [(w["gram"], w["content"], t[w["first"] : w["first"] + w["windows"] + LENGTH - 1]) for t, wanted in zip(texts, part.column("wanted").to_pylist(), strict=True) for w in wanted]
            grams, contents, parts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(grams, LONG), pa.array(contents, LONG), pa.array([*map(len, parts)], LONG), pa.array(parts, pa.binary())], names=["gram", "content", "size", "bytes"])

    return texts.select("text", "wanted").mapInArrow(run, "gram long, content long, size long, bytes binary")


def _repeated_spans(texts: DataFrame) -> DataFrame:
    """(key, spans): the runs [start, end) of repeated bytes of every distinct text that has any; they may overlap."""
    rows = _stretch_rows(texts)
    grams = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"), F.max("again").alias("again"))
    grams = stored(grams.where("n > 1 or again").select("gram", F.expr("a != b or again").alias("differ")), "grams")
    met = stored(rows.drop("again").join(grams, "gram"), "stretches")
    contents = stored(met.groupBy("gram", "content", "differ").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "windows")).alias("at")), "contents")
    wanted = contents.where("differ").select("at.key", F.struct("gram", "content", "at.first", "at.windows").alias("w"))
    wanted = stored(wanted.groupBy("key").agg(F.collect_list("w").alias("wanted")), "wanted")
    cut = stored(_cut_out(join_small(texts, wanted, "key")).dropDuplicates(["gram", "content"]), "differing")
    runs = in_blocks(cut, "gram", "content", "size", TASK_BYTES).groupBy("task").applyInArrow(_sorted, "gram long, content long, from int, many int")
    equal = contents.where("n > 1").select("gram", "content", F.lit(0).alias("from"), F.col("at.windows").alias("many"))
    parts = stored(runs.join(contents.where("n = 1").select("gram", "content"), ["gram", "content"]).union(equal), "repeated")
    spans = met.select("key", "first", "gram", "content").join(parts, ["gram", "content"])
    span = F.struct((F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("from") + F.col("many") + LENGTH - 1).alias("end"))
    return spans.select("key", span.alias("span")).distinct().groupBy("key").agg(F.collect_list("span").alias("spans"))


def remove_repeats(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``kept`` (the bytes left of each text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every occurrence of a repeated passage goes, the first one too, and passages within one text
    count. Null texts are empty, and texts shorter than LENGTH stay whole. Columns of the added names are
    replaced.
    """
    more = "kept binary, n_bytes long, n_removed long, n_spans long"
    frame = documents.drop("kept", "n_bytes", "n_removed", "n_spans", "_key", "_spans")
    key = F.xxhash64(F.coalesce(text_col, F.lit("")))
    texts = documents.select(key.alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = stored(_repeated_spans(texts), "spans").withColumnsRenamed({"key": "_key", "spans": "_spans"})
    names = frame.columns
    marked = join_small(frame.withColumn("_key", key), spans, "_key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, text_col)):
            rows = []
            for text, spans in zip(batch.column(text_col).to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                data = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if spans:
                    np.add.at(change, [s["start"] for s in spans], 1)
                    np.add.at(change, [s["end"] for s in spans], -1)
                gone = np.cumsum(change[:-1]) > 0
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum())))
            kept, *counts = zip(*rows, strict=True) if rows else ((), (), (), ())
            columns = {"kept": pa.array(kept, pa.binary())} | {n: pa.array(c, LONG) for n, c in zip(("n_bytes", "n_removed", "n_spans"), counts, strict=True)}
            yield with_columns(batch.select(names), columns)

    return marked.select(*names, "_spans").mapInArrow(run, added(frame.schema, more))
