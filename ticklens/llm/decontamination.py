"""Benchmark passages in training documents, found through a positional inverted index.

The index has one row per slice of documents: for each term that the benchmark uses, the sorted
positions where it stands. Slices are bounded in size, so neither a frequent term nor a long
document is ever gathered whole. A search starts from the rarest term of each benchmark
window and intersects its list with the lists of the next rarest ones, each moved by its
offset in the window, until only exact occurrences are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.storage import stored
from ticklens.llm.text import PrefixHashes, byte_class, lower_ascii, slices, utf8, word_spans

WINDOW = 10
#: Benchmark text that one search looks for, as every task holds its windows; a larger benchmark is searched in parts.
PART_CHARS = 4 << 20
#: Word bytes: digits, small letters and everything beyond ASCII.
WORD = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
FOUND_COLUMNS = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(SPAN)), ("items", pa.list_(pa.string()))])
INDEX = "docs array<long>, ends array<long>, terms array<long>, counts array<int>, places binary"


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and where each text's words end."""
    data, offsets = utf8(column)
    starts, ends = word_spans(data := lower_ascii(data), offsets, WORD)
    return PrefixHashes(data).spans(starts, ends).view(np.int64), np.searchsorted(starts, offsets[1:])


def build_index(documents: DataFrame, terms: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positions of ``terms`` (sorted word hashes) in every document, by slices of documents."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, text_col):
                found, ends = words(part.column(text_col))
                term = np.searchsorted(known, found)
                places = np.flatnonzero(known[np.minimum(term, len(known) - 1)] == found) if len(known) else np.zeros(0, int)
                term = term[places]
                places = places[np.argsort(term, kind="stable")].astype(np.int32)
                counts = np.bincount(term, minlength=len(known))
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "docs": [part.column(id_col).to_pylist()],
                        "ends": [ends],
                        "terms": [known[used]],
                        "counts": [counts[used].astype(np.int32)],
                        "places": [places.tobytes()],
                    },
                    schema=pa.schema([("docs", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("places", pa.binary())]),
                )

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, INDEX)


@dataclass
class Windows:
    """Benchmark windows as term numbers, rarest term first."""

    items: list[str]
    item: np.ndarray  # of each window
    size: np.ndarray
    terms: np.ndarray  # [window, k]: the k-th rarest term
    shifts: np.ndarray  # [window, k]: its offset in the window
    vocabulary: np.ndarray


def _windows(texts: pa.Array, items: list[str], frequency: pa.Table, size: int) -> Windows:
    found, ends = words(texts)
    starts = np.concatenate([[0], ends])[:-1]
    item, first, length = [], [], []
    for i, (a, b) in enumerate(zip(starts, ends, strict=True)):
        n = min(size, b - a)
        places = np.arange(a, b - n + 1) if n else np.zeros(0, int)
        item.append(np.full(len(places), i))
        first.append(places)
        length.append(np.full(len(places), n))
    item, first, length = (np.concatenate(x).astype(int) if x else np.zeros(0, int) for x in (item, first, length))
    vocabulary, number = np.unique(found, return_inverse=True)
    often = np.zeros(len(vocabulary))
    indexed = frequency["term"].to_numpy()
    known = np.isin(vocabulary, indexed)
    often[known] = frequency["n"].to_numpy()[np.searchsorted(indexed, vocabulary[known])]
    shifts = np.tile(np.arange(size), (len(first), 1))
    inside = shifts < length[:, None]
    terms = number[np.minimum(first[:, None] + shifts, max(0, len(number) - 1))] if len(first) else np.zeros((0, size), int)
    order = np.argsort(np.where(inside, often[terms] if len(often) else 0, np.inf), axis=1, kind="stable")
    return Windows(items, item, length, np.take_along_axis(terms, order, 1), order, vocabulary)


class Slice:
    """One row of the index, ready to search."""

    def __init__(self, row: dict, vocabulary: np.ndarray):
        self.docs = row["docs"]
        self.ends = np.array(row["ends"], np.int64)
        self.n_words = int(self.ends[-1]) if len(self.ends) else 0
        number = np.searchsorted(vocabulary, np.array(row["terms"], np.int64))
        counts = np.array(row["counts"], np.int64)
        self.places = np.frombuffer(row["places"], np.int32)
        known = (number < len(vocabulary)) & (vocabulary[np.minimum(number, len(vocabulary) - 1)] == row["terms"]) if len(vocabulary) else np.zeros(len(number), bool)
        self.count = np.zeros(len(vocabulary), np.int64)
        self.begin = np.zeros(len(vocabulary), np.int64)
        self.count[number[known]] = counts[known]
        self.begin[number[known]] = (np.cumsum(counts) - counts)[known]
        self.at = np.full(self.n_words + 1, -1, np.int64)
        self.at[self.places] = np.repeat(np.where(known, number, -1), counts)

    def phrases(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """(window, start) of every exact occurrence inside one document."""
        present = np.flatnonzero(np.where(np.arange(windows.terms.shape[1]) < windows.size[:, None], self.count[windows.terms] > 0, True).all(1))
        out = [(np.zeros(0, int), np.zeros(0, int))]
        lists = self.count[windows.terms[present, 0]]
        for group in np.split(present, np.flatnonzero(np.diff(np.cumsum(lists) >> 22)) + 1) if len(present) else []:
            rarest = windows.terms[group, 0]
            many = self.count[rarest]
            window = np.repeat(group, many)
            nth = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
            start = self.places[np.repeat(self.begin[rarest], many) + nth] - windows.shifts[window, 0]
            for k in range(windows.terms.shape[1]):
                place = start + windows.shifts[window, k]
                fits = (start >= 0) & (place < self.n_words)
                fits &= (self.at[np.where(fits, place, -1)] == windows.terms[window, k]) | (k >= windows.size[window])
                window, start = window[fits | (k >= windows.size[window])], start[fits | (k >= windows.size[window])]
            doc = np.searchsorted(self.ends, start, "right")
            whole = start + windows.size[window] <= self.ends[np.minimum(doc, len(self.ends) - 1)]
            out.append((window[whole], start[whole]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    def near(self, windows: Windows, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, place) where all terms of a window stand within ``distance`` words of its rarest."""
        rarest = windows.terms[:, 0]
        many = self.count[rarest]
        window = np.repeat(np.arange(len(many)), many)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
        place = self.places[np.repeat(self.begin[rarest], many) + nth].astype(np.int64)
        stride = self.n_words + 1
        by_term = np.flatnonzero(self.at >= 0)
        keys = np.append(np.sort(self.at[by_term] * stride + by_term), np.iinfo(np.int64).max)
        doc = np.searchsorted(self.ends, place, "right")
        low = np.maximum(place - distance, np.concatenate([[0], self.ends])[doc])
        high = np.minimum(place + distance, self.ends[np.minimum(doc, len(self.ends) - 1)] - 1)
        fits = np.ones(len(window), bool)
        for k in range(windows.terms.shape[1]):
            term = windows.terms[window, k]
            following = keys[np.searchsorted(keys, term * stride + low)]
            fits &= (following <= term * stride + high) | (k >= windows.size[window])
        return window[fits], place[fits]


class Benchmark:
    """Benchmark items in parts, dealt by hash, that are small enough to be held one at a time."""

    def __init__(self, items: DataFrame, item_col: str, text_col: str, part_chars: int):
        texts = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        held = texts.agg(F.sum(F.length("text") + 64)).first()[0] or 0
        self.parts = held // part_chars + 1
        self._texts = stored(texts, "benchmark").withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(self.parts)))

    def part(self, number: int) -> tuple[pa.Array, list[str]]:
        """Texts and ids of one part."""
        rows = self._texts.where(F.col("part") == number).collect()
        return pa.array([r.text for r in rows], pa.string()), [r.id for r in rows]

    def terms(self) -> np.ndarray:
        """Hashes of the words that any item uses, sorted."""
        known = np.zeros(0, np.int64)
        for number in range(self.parts):
            known = np.union1d(known, words(self.part(number)[0])[0])
        return known


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    distance: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Where benchmark windows of ``window`` words occur: doc_id, n_words, spans, items.

    One row per document row. ``spans`` lists the covered word ranges [start, end) in order;
    ``items`` the ids of benchmark items found, as sorted strings. With ``distance``, a window
    also counts where all its words stand within that many words of its rarest one; the span
    is then that word alone. The benchmark's text stands in a column of the same name. A null or empty text has no words; an item shorter than a window is
    one window; an item without words is never found. A benchmark of more than ``part_chars``
    characters is searched in parts, all on one index; the rows are the same.
    """
    items = Benchmark(benchmark, item_col, text_col, part_chars)
    index = build_index(documents, items.terms(), id_col, text_col).withColumn("slice", F.expr("uuid()"))
    index = stored(index, "postings")
    often = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("n"))
    often = often.toArrow().sort_by("term")

    def search(number: int) -> DataFrame:
        windows = _windows(*items.part(number), often, window)
        return _search(index, documents.sparkSession.sparkContext.broadcast(windows), distance)

    if items.parts == 1:
        return search(0).drop("slice", "nth")
    found = stored(search(0), "found_passages")
    for number in range(1, items.parts):
        found = found.unionByName(stored(search(number).where(F.size("items") > 0), "found_passages"))
    return _merged(found)


def _merged(found: DataFrame) -> DataFrame:
    """The results of several searches as one row for each document row."""
    whole = found.groupBy("slice", "nth").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for row in batch.column("spans").to_pylist():
                joined = []
                for span in row:
                    if joined and span["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                    else:
                        joined.append(span)
                spans.append(joined)
            yield batch.set_column(2, "spans", pa.array(spans, FOUND.field("spans").type))

    return whole.select("doc_id", "n_words", "spans", "items").mapInArrow(run, FOUND_COLUMNS)


def _search(index: DataFrame, shared, distance: int | None) -> DataFrame:
    schema = FOUND.append(pa.field("slice", pa.string())).append(pa.field("nth", pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                part = Slice({c: batch.column(c)[row].as_py() for c in batch.schema.names}, windows.vocabulary)
                found, start = part.phrases(windows)
                end = start + windows.size[found]
                if distance is not None:
                    close, place = part.near(windows, distance)
                    found, start, end = np.append(found, close), np.append(start, place), np.append(end, place + 1)
                change = np.bincount(start, minlength=part.n_words + 1) - np.bincount(end, minlength=part.n_words + 1)
                hit = np.cumsum(change) > 0
                doc = np.searchsorted(part.ends, start, "right")
                spans, items = [[] for _ in part.docs], [[] for _ in part.docs]
                for d in np.unique(doc):
                    a, b = (part.ends[d - 1] if d else 0), part.ends[d]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]])))
                    spans[d] = [{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)]
                    items[d] = sorted({windows.items[i] for i in windows.item[found[doc == d]]})
                yield pa.RecordBatch.from_pydict({"doc_id": part.docs, "n_words": np.diff(part.ends, prepend=0), "spans": spans, "items": items, "slice": [batch.column("slice")[row].as_py()] * len(part.docs), "nth": range(len(part.docs))}, schema=schema)

    return index.mapInArrow(run, f"{FOUND_COLUMNS}, slice string, nth int")
