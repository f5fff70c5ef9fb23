"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece of text has one encoding, so one token that ends it. An automaton of
the vocabulary with suffix links lists the tokens that end at each byte; the one whose
neighbour, the last token of the text before it, is compatible with it is the last token of the prefix.
Two tokens are compatible if no merge would have joined them before both were complete.
Following the last tokens back from the end gives the ids.

The merge rules never cross pieces (a word with the space before it, a run of digits, ...), and
pieces recur, so each task keeps the ids of those that it has met.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ticklens.llm.text import added, slices, with_columns

#: Pieces: contractions, letters, digits, other marks, each with a space before it, and white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
AWKWARD = regex.compile(rf" [{_SPACE}]")
#: Words that a worker remembers at least, and pairs of tokens at most.
REMEMBERED, REMEMBERED_PAIRS = 150_000, 1_000_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, then from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """What ``make`` gave for each key: of the latest REMEMBERED keys at least, of twice as many at most."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make, self.before = make, {}

    def forget(self) -> None:
        self.clear()
        self.before = {}

    def __missing__(self, key: str) -> bytes:
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """A byte-level vocabulary with its merges, from the text of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model, letters = content["model"], byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        token_bytes = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.token_table = pa.array([token_bytes.get(i) for i in range(max(token_bytes) + 1)], pa.large_binary())
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token -> rank of its merge, left, right
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = model["vocab"][left], model["vocab"][right]
            self.rank[pair] = rank
            self.parts.setdefault(model["vocab"][left + right], (rank, *pair))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.between = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = Remembered(lambda piece: array("i", self.piece(piece)).tobytes())
        self.words = Remembered(lambda word: self._run(" " + word))  # with the space before them
        self.pairs: dict[int, bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart while their own merges are made.

        Undoes the later of the two tokens' merges step by step. At each step the pieces that
        then touched must not have had a merge due before the one that ended their contact.
        """
        until, inner = len(self.rank), False
        while True:
            due = self.rank.get((left, right))
            if due is not None and (due < until or (inner and due == until)):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                until, left, inner = a[0], a[2], False
            else:
                until, right, inner = b[0], b[1], True

    def piece(self, text: str) -> list[int]:
        """The ids of one piece."""
        data = text.encode().decode("latin-1")
        last = [-1] * (len(data) + 1)
        begin = [0] * (len(data) + 1)
        pairs, done = self.pairs, -1
        if len(pairs) > REMEMBERED_PAIRS:
            pairs.clear()
        for end, (size, token) in self.automaton.iter(data):
            if end == done:
                continue
            start = end + 1 - size
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.compatible(before, token)
                if not fits:
                    continue
            last[end + 1], begin[end + 1], done = token, start, end
        at, out = len(data), []
        while at:
            out.append(last[at])
            at = begin[at]
        return out[::-1]

    def _run(self, text: str) -> bytes:
        """Ids of a run of pieces that starts at a piece boundary and ends before one."""
        if text[:1] == " " and text[1:].isalpha():
            return array("i", self.piece(text)).tobytes()
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        parts = self.between.split(text) if self.between and any(s in text for s in self.special) else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif AWKWARD.search(part):  # pieces of several spaces
                out += map(self.pieces.__getitem__, PIECE.findall(part))
            elif part:
                first, *rest = part.split(" ")
                out.append(self._run(first))
                out += map(self.words.__getitem__, rest)
        return b"".join(out)


def encode(documents: DataFrame, definition: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``documents`` with the token ids of each whole text in ``ids_col`` (null: no ids).

    ``definition`` is the content of a byte-level BPE tokenizer's JSON file. Special tokens
    written out in a text get their own ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    frame = documents.drop(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in slices(batch, text_col):
                found = [encoder.encode(t or "") for t in part.column(text_col).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                yield with_columns(part, {ids_col: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))})
        # Workers outlive their tasks; the next task's words are mostly others.
        encoder.words.forget()
        encoder.pieces.forget()

    return frame.mapInArrow(run, added(frame.schema, f"{ids_col} array<int>"))


def decode(tokens: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text that the ids stand for; bytes that aren't UTF-8 become U+FFFD."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)
    frame = tokens.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _encoder(shared.value).token_table
        for batch in batches:
            lists = batch.column(ids_col)
            ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()])
            yield with_columns(batch, {text_col: _joined(table.take(lists.flatten()), ends)})

    return frame.mapInArrow(run, added(frame.schema, f"{text_col} string"))


def _joined(tokens: pa.LargeBinaryArray, ends: np.ndarray) -> pa.Array:
    """One text from each run of ``tokens``; their bytes already lie end to end."""
    data = tokens.buffers()[2] or pa.py_buffer(b"")
    offsets = np.frombuffer(tokens.buffers()[1], np.int64)[ends] if len(tokens) else np.zeros(len(ends), np.int64)
    texts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets), data)
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_string())
    return texts.cast(pa.string())


_encoders: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder per vocabulary and worker process, with what it remembers."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]
