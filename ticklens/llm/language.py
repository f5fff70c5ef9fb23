"""Language identification by cross-parsing: the language whose text explains a document best.

A suffix automaton holds every substring of some labelled text of a language. A document is cut
greedily into the longest phrases that the automaton knows; text in the same language needs
few, long phrases. Phrase counts are divided by what held-back text of the language itself
needs, and the least quotient wins.

Documents are parsed in blocks of ``BLOCK`` bytes, all blocks of a batch side by side: each numpy
step moves every block one byte on, in every automaton. Long texts therefore take no longer
per byte than short ones, and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.storage import spread_sample
from ticklens.llm.text import added, lower_ascii, slices, utf8, with_columns

BLOCK = 1024
UNKNOWN = "und"

#: Bounds of the labelled sample a model learns from: texts per language and in all, and bytes of a language's texts.
SAMPLE_TEXTS, SAMPLE_IN_ALL = 24, 4800
AUTOMATON_BYTES = 40_000
BASELINE_BYTES = 40_000


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as small letters with one space between words: case, digits and marks say little."""
    data = lower_ascii(data)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data = np.where(accented, data + np.uint8(32), data)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    places = np.concatenate([[0], np.cumsum(kept)])
    return np.where(letter, data, np.uint8(32))[kept], places[offsets]


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions [state, symbol] of the automaton of all substrings; 0 is the root and 'none'."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            to = following[at][symbol]
            if length[to] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and following[at].get(symbol) == to:
                    following[at][symbol] = copy
                    at = link[at]
                to = copy
            link[state] = to
        last = state
    table = np.zeros((len(following), width), np.int32)
    for state, edges in enumerate(following):
        table[state, list(edges)] = list(edges.values())
    return table


@dataclass
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # byte -> symbol
    tables: np.ndarray  # transitions of all automata, one after another
    roots: np.ndarray  # where each automaton's transitions begin
    width: int
    baseline: np.ndarray  # phrases per byte that a language's own text needs

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases [text, language] needed to write each plain text."""
        sizes = np.diff(offsets)
        blocks = -(-sizes // BLOCK)
        text = np.repeat(np.arange(len(sizes)), blocks)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = offsets[:-1][text] + nth * BLOCK
        lengths = np.minimum(BLOCK, offsets[1:][text] - starts)
        order = np.argsort(-lengths, kind="stable")
        starts, text = starts[order], text[order]
        running = len(order) - np.searchsorted(lengths[order][::-1], np.arange(lengths.max(initial=0)), "right")
        codes = self.symbols[data]
        state = np.zeros((len(self.roots), len(order)), np.int32)
        count = np.ones((len(self.roots), len(order)), np.int32)
        base = self.roots[:, None]
        for step, n in enumerate(running):
            symbol = codes[starts[:n] + step]
            cell = state[:, :n] * self.width + symbol
            cell += base
            to = self.tables.take(cell)
            ended = to == 0
            count[:, :n] += ended
            again = self.tables.take(base + symbol)
            np.copyto(to, again, where=ended)
            state[:, :n] = to
        return np.stack([np.bincount(text, c, len(sizes)) for c in count], axis=1)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text, and how clearly it beats the second best."""
        rates = (self.phrases(*plain(data, offsets)) + 1e-9) / self.baseline
        best = rates.argmin(axis=1)
        if rates.shape[1] == 1:
            return best, np.ones(len(best))
        two = np.partition(rates, 1, axis=1)[:, :2]
        return best, two[:, 1] / two.sum(axis=1)


def learn(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the languages named in ``lang_col``; rows without text or language are skipped.

    Learns from at most SAMPLE_TEXTS texts a language, spread over the corpus and in random order. Without any
    labelled text there is no language, and every text gets UNKNOWN.
    """
    labelled = documents.select(id_col, text_col, lang_col).dropna()
    rows = spread_sample(labelled, [lang_col], id_col, SAMPLE_TEXTS, SAMPLE_IN_ALL).select(lang_col, text_col, F.xxhash64(id_col, text_col))
    texts: dict[str, list[bytes]] = {}
    for lang, text, _ in sorted(rows.distinct().collect(), key=lambda r: (r[0], r[2], r[1])):
        texts.setdefault(lang, []).append(text.encode())
    if not texts:
        texts = {UNKNOWN: [b""]}
    joined = {k: np.frombuffer(b"\n".join(v) or b"\n", np.uint8) for k, v in sorted(texts.items())}
    lowered = {k: plain(v, np.array([0, len(v)]))[0] for k, v in joined.items()}
    lowered = {k: v if len(v) else np.array([32], np.uint8) for k, v in lowered.items()}
    seen = np.bincount(np.concatenate(list(lowered.values())), minlength=256)
    common = np.argsort(-seen, kind="stable")[:63]
    symbols = np.zeros(256, np.int32)
    symbols[common] = np.arange(1, 64)
    tables, roots, at = [], [], 0
    for data in lowered.values():
        half = min(AUTOMATON_BYTES, -(-len(data) // 2))
        table = suffix_automaton(symbols[data[:half]].tolist(), 64).ravel()
        tables.append(table)
        roots.append(at)
        at += len(table)
    model = LanguageModel(list(lowered), symbols, np.concatenate(tables), np.array(roots, np.int32), 64, np.ones(len(roots)))
    for i, data in enumerate(lowered.values()):
        held = data[len(data) // 2 :][:BASELINE_BYTES] if len(data) > 1 else data
        model.baseline[i] = model.phrases(held, np.array([0, len(held)]))[0, i] / len(held)
    model.baseline /= model.baseline.mean()
    return model


def identify(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` (UNKNOWN: no letter, or no text) and ``lang_score`` (0 to 1).

    Columns of these names are replaced. Equal texts get equal answers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]
    frame = documents.select(*kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, text_col):
                best, score = shared.value.predict(*utf8(part.column(text_col)))
                blank = np.array([not any(map(str.isalpha, t or "")) for t in part.column(text_col).to_pylist()], bool)
                lang = names[np.where(blank, len(names) - 1, best)]
                yield with_columns(part, {"lang_pred": pa.array(lang, pa.string()), "lang_score": pa.array(np.where(blank, 0.0, score))})

    return frame.mapInArrow(run, added(frame.schema, "lang_pred string, lang_score double"))
