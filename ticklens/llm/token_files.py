"""Token ids of a corpus in compact binary files, readable one document at a time.

A file is a run of shards. A shard holds consecutive documents in ascending id order:

    magic "TKS1", then as 64-bit little-endian integers: hash of the dictionary, partition,
    number in the partition, documents; then for each document its id, a flag for a null id, its
    number of tokens and the end of its compressed ids; then the compressed ids.

Every document is compressed on its own with one zstandard dictionary, trained on the ids of
some short documents, so a short document can be read without its neighbours and still
compresses well. The dictionary lies beside the files; its hash in each shard guards against
another one.
"""

from __future__ import annotations

import hashlib
import json
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklens.llm.storage import read_raw, spread_sample, stored, write_raw
from ticklens.llm.text import PrefixHashes, byte_class, slices, utf8, word_spans

MAGIC = b"TKS1"
EMPTY_SUMS = pa.RecordBatch.from_pydict({name: pa.array([], pa.int64()) for name in ("partition", "shard", "sum")})
HEADER = "<4s4q"
#: The dictionary learns from at most this many documents of at most this many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 6000, 64 << 10
NOT_BLANK = byte_class((0x09, 0x0D), (0x20, 0x20))
#: Distinct words that a task remembers.
REMEMBERED = 1_500_000
#: How the tokenizer must normalise and split texts so that words can be encoded on their own.
WORDWISE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


class WordEncoder:
    """A tokenizer that encodes each distinct word of a task once.

    Where the tokenizer drops white space and never joins what it separates, a text's ids are
    its words' ids in order. Words are known by a 64-bit hash of their bytes, and the ids of a whole slice of
    texts are gathered at once. Other tokenizers, and texts with special tokens written out, get whole texts.
    """

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        content = json.loads(definition)
        self.special = [t["content"] for t in content["added_tokens"]]
        split = (content.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        self.wordwise = (content.get("normalizer") or {}).get("normalizers") == WORDWISE and split.get("behavior") == "Removed"
        if self.wordwise:
            self.pieces = regex.compile(split["pattern"]["Regex"])
            content["normalizer"] = None
            content["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
            self.plain = Tokenizer.from_str(json.dumps(content))
        self.forget()

    def forget(self) -> None:
        """Start with no words: ``hashes`` in order, and where in ``ids`` those of each word begin and how many they are."""
        self.hashes, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")
        self.parts: dict[str, bytes] = {}

    def _encoded(self, tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of words. Latin ones are cut first, since their pieces recur."""
        cut: list[tuple[str, ...] | list[str] | None] = []
        for word in words:
            if word.isascii() or max(word) < "ƀ":
                word = word.lower()
                cut.append((word,) if word.isalpha() else self.pieces.findall(word))
            else:
                cut.append(None)
        parts = self.parts
        fresh = list({piece for pieces in cut if pieces for piece in pieces if piece not in parts})
        parts.update(zip(fresh, self._encoded(self.plain, fresh), strict=True))
        others = iter(self._encoded(self.whole, [word for word, pieces in zip(words, cut, strict=True) if pieces is None]))
        return [next(others) if pieces is None else parts[pieces[0]] if len(pieces) == 1 else b"".join(map(parts.__getitem__, pieces)) for pieces in cut]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self._words(words)
        counts = np.array([*map(len, found)], np.int64) // 4
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes, self.begins, self.counts = every[order], np.concatenate([self.begins, begins])[order], np.concatenate([self.counts, counts])[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text as unsigned 32-bit little-endian integers; a null text has none."""
        if not self.wordwise:
            return [np.frombuffer(ids, "<u4") for ids in self._encoded(self.whole, [t or "" for t in texts.to_pylist()])]
        if len(self.hashes) > REMEMBERED:
            self.forget()
        data, offsets = utf8(texts)
        starts, ends = word_spans(data, offsets, NOT_BLANK)
        if not len(starts):
            return [np.zeros(0, "<u4")] * len(texts)
        hashes, first, word = np.unique(PrefixHashes(data).spans(starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        content = data.tobytes()
        self._learn(hashes[new], [content[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
        known = np.searchsorted(self.hashes, hashes)[word]
        counts = self.counts[known]
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.begins[known] - upto[:-1], counts) + np.arange(upto[-1])]
        out = np.split(ids, upto[np.searchsorted(starts, offsets[1:-1])])
        if any(s.encode() in content for s in self.special):
            apart = [i for i, t in enumerate(texts.to_pylist()) if t and any(s in t for s in self.special)]
            for i, found in zip(apart, self._encoded(self.whole, texts.take(pa.array(apart, pa.int64())).to_pylist()), strict=True):
                out[i] = np.frombuffer(found, "<u4")
        return out


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def _width(definition: str) -> str:
    """Ids are stored in two bytes where the vocabulary allows."""
    return "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"


def train_dictionary(documents: DataFrame, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> bytes:
    """A zstandard dictionary for serialised id arrays."""
    short = documents.select(id_col, text_col).where(F.length(text_col) <= SAMPLE_CHARS)
    texts = sorted(r[1] or "" for r in spread_sample(short, [], id_col, SAMPLE_DOCUMENTS).collect())
    width = _width(definition)
    samples = [np.append(ids, end_id).astype(width).tobytes() for ids in _encoder(definition).encode(pa.array(texts, pa.string()))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too little to train on: the samples themselves serve
        return b"".join(samples)[:DICTIONARY_BYTES] or np.array([end_id], "<u4").tobytes()


def write_tokens(documents: DataFrame, definition: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write all in ascending id order.

    A null text counts as empty, a null id comes first, and rows that share an id follow each other.
    """
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, definition, end_id, id_col, text_col)
    write_raw(spark.createDataFrame([(dictionary.hex(),)], "d string"), "d", f"{folder}/dictionary", "\n")
    shared = spark.sparkContext.broadcast((definition, dictionary, _width(definition)))
    mark = _mark(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary, width = shared.value
        encoder = _encoder(definition)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        number = 0
        for batch in batches:
            for part in slices(batch, "text"):
                found = [np.append(ids, end_id).astype(width) for ids in encoder.encode(part.column("text"))]
                packed = [packer.compress(ids.tobytes()) for ids in found]
                ids = part.column("id")
                table = np.array([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(False), [*map(len, found)], np.cumsum([*map(len, packed)])], "<i8")
                shard = struct.pack(HEADER, MAGIC, mark, TaskContext.get().partitionId(), number, len(found)) + table.tobytes() + b"".join(packed)
                number += 1
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.binary())})

    ordered = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    write_raw(ordered.mapInArrow(run, "shard binary"), "shard", f"{folder}/shards", "\n")


def _mark(dictionary: bytes) -> int:
    return int.from_bytes(hashlib.sha256(dictionary).digest()[:8], "little", signed=True)


def shards(content: bytes, mark: int | None = None) -> Iterator[tuple[int, int, np.ndarray, memoryview]]:
    """(partition, number, table of documents, compressed ids) of each shard in a file."""
    at = 0
    while at < len(content):
        magic, dictionary, partition, number, n = struct.unpack_from(HEADER, content, at)
        if magic != MAGIC or mark not in (None, dictionary):
            raise ValueError("not a token file, or written with another dictionary")
        at += struct.calcsize(HEADER)
        table = np.frombuffer(content, "<i8", 4 * n, at).reshape(4, n)
        at += 32 * n
        size = int(table[3, -1]) if n else 0
        yield partition, number, table, memoryview(content)[at : at + size]
        at += size + 1


def read_tokens(spark: SparkSession, folder: str, definition: str, only: list[int] | None = None) -> DataFrame:
    """The documents of token files: doc_id, partition, shard, within (ids before it in its shard), n_tokens, ids (32-bit, binary).

    With ``only``, other documents than those ids aren't decompressed.
    """
    dictionary = bytes.fromhex(bytes(read_raw(spark, f"{folder}/dictionary").where(F.length("content") > 0).first().content).decode().strip())
    shared = spark.sparkContext.broadcast((dictionary, _width(definition), None if only is None else np.array(sorted(only), np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, width, wanted = shared.value
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for content in batch.column("content"):
                for partition, number, (ids, nulls, counts, ends), packed in shards(content.as_py(), _mark(dictionary)):
                    rows = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, wanted) & (nulls == 0))
                    begins = np.concatenate([[0], ends[:-1]])
                    tokens = [np.frombuffer(unpacker.decompress(packed[begins[i] : ends[i]]), width).astype("<u4").tobytes() for i in rows]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(ids[rows], pa.int64(), mask=nulls[rows] > 0),
                            "partition": np.full(len(rows), partition),
                            "shard": np.full(len(rows), number),
                            "within": (np.cumsum(counts) - counts)[rows],
                            "n_tokens": counts[rows],
                            "ids": pa.array(tokens, pa.binary()),
                        }
                    )

    return read_raw(spark, f"{folder}/shards").select("content").mapInArrow(run, "doc_id long, partition long, shard long, within long, n_tokens long, ids binary")


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """(partition, shard, begin): how many ids stand before each shard in the whole corpus, from the shards' headers.

    Partitions are summed up first; the running total over all of them has one row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = [(partition, number, int(table[2].sum())) for partition, number, table, _ in shards(content.as_py())]
                yield pa.RecordBatch.from_pydict(dict(zip(("partition", "shard", "sum"), map(pa.array, zip(*rows, strict=True)), strict=True))) if rows else EMPTY_SUMS

    sums = stored(read_raw(spark, f"{folder}/shards").select("content").mapInArrow(run, "partition long, shard long, sum long"), "shard_sums")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = sums.withColumn("inside", F.coalesce(F.sum("sum").over(before.partitionBy("partition").orderBy("shard")), F.lit(0)))
    totals = sums.groupBy("partition").agg(F.sum("sum").alias("sum"))
    offsets = totals.select("partition", F.coalesce(F.sum("sum").over(before.orderBy("partition")), F.lit(0)).alias("offset"))
    return inside.join(offsets, "partition").select("partition", "shard", (F.col("inside") + F.col("offset")).alias("begin"))


def with_starts(tokens: DataFrame, starts: DataFrame) -> DataFrame:
    """``tokens`` with ``start``: how many ids stand before each document in the whole corpus."""
    return tokens.join(starts, ["partition", "shard"]).withColumn("start", F.col("begin") + F.col("within"))
