"""SimHash fingerprints of texts and a search for near ones within a Hamming radius.

Every pair of neighbouring words votes on each bit of the fingerprint with the bits of its hash,
weighted by its length, since long words say more than 'of the'. Texts that share most pairs
agree in most bits; unrelated ones in about half.

The search cuts fingerprints into more blocks than half the radius: two within the radius then differ by at
most one bit in some block. Each block leads one table, and a query looks up its own block and all
that differ from it by one bit, so a lookup is an equality join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklens.llm.text import PrefixHashes, added, byte_class, lower_ascii, mixed, slices, utf8, with_columns, word_spans

BITS = 256
WORD = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
TEXTS_AT_ONCE = 256
#: The signs of the eight bits of every byte value.
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint [text, BITS / 8] of each text; one without words has all bits zero."""
    starts, ends = word_spans(data := lower_ascii(data), offsets, WORD)
    words = PrefixHashes(data).spans(starts, ends)
    begins = np.searchsorted(starts, offsets)
    first = np.zeros(len(words), bool)
    first[begins[:-1][np.diff(begins) > 0]] = True
    before = np.where(first, np.uint64(0), np.roll(words, 1))
    length = np.minimum(ends - starts, 16)
    weight = (length + np.where(first, 0, np.roll(length, 1))).astype(float)
    term = mixed(before * np.uint64(3) + words)
    hashed = np.stack([mixed(term + np.uint64(k + 1)) for k in range(BITS // 64)], axis=1).view(np.uint8).reshape(-1, BITS // 8)
    out = np.zeros((len(offsets) - 1, BITS // 8), np.uint8)
    lanes = np.arange(BITS // 8) * 256
    for low in range(0, len(out), TEXTS_AT_ONCE):
        high = min(low + TEXTS_AT_ONCE, len(out))
        a, b = begins[low], begins[high]
        text = np.repeat(np.arange(high - low), np.diff(begins[low : high + 1]))
        cells = hashed[a:b] + (lanes + text[:, None] * (BITS * 32))
        votes = np.bincount(cells.ravel(), np.repeat(weight[a:b], BITS // 8), (high - low) * BITS * 32)
        out[low:high] = np.packbits((votes.reshape(-1, 256) @ SIGNS).reshape(high - low, BITS) > 0, axis=1)
    return out


def fingerprint(documents: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of each whole text in hex (null: as empty). Equal texts have equal ones."""
    frame = documents.drop(fingerprint_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                found = [row.tobytes().hex() for row in fingerprints(*utf8(part.column(text_col)))]
                yield with_columns(part, {fingerprint_col: pa.array(found, pa.string())})

    return frame.mapInArrow(run, added(frame.schema, f"{fingerprint_col} string"))


def distance(a: str | Column, b: str | Column) -> Column:
    """The number of bits in which two hex fingerprints differ."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    words = [F.bit_count(_word(a, k).bitwiseXOR(_word(b, k))) for k in range(BITS // 32)]
    return sum(words[1:], words[0])


def _word(fingerprint: Column, k: int) -> Column:
    return F.conv(F.substring(fingerprint, 8 * k + 1, 8), 16, 10).cast("long")


def likeness(a: str | Column, b: str | Column) -> Column:
    """How much of their weighted terms two texts seem to share, 0 to 1: the cosine that the distance implies."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(np.pi / BITS)))


def within(queries: DataFrame, documents: DataFrame, radius: int, id_col: str = "doc_id", fingerprint_col: str = "fingerprint") -> DataFrame:
    """Every distinct fingerprint of ``documents`` within ``radius`` bits of a query's: query id, fingerprint, n_docs, distance.

    Documents with equal fingerprints are one row with their number, so copies add nothing. Null
    fingerprints are near nothing.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"the radius must be at least 0 and less than {BITS // 4}")
    n = radius // 2 + 1
    cuts = [round(k * BITS / 4 / n) for k in range(n + 1)]
    block = lambda name, a, b: F.substring(name, a + 1, b - a)
    own = F.array(*[F.struct(F.lit(k).alias("table"), block("fingerprint", a, b).alias("block")) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])
    distinct = documents.groupBy(F.col(fingerprint_col).alias("fingerprint")).agg(F.count(F.lit(1)).alias("n_docs")).where("fingerprint is not null")
    asked = queries.select(F.col(id_col), F.col(fingerprint_col).alias("asked")).where("asked is not null")
    in_table = lambda k: lambda x: F.struct(F.lit(k).alias("table"), x.alias("block"))
    near_blocks = [F.transform(_one_bit_off(block("asked", a, b), b - a), in_table(k)) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    wanted = asked.select("asked").distinct().withColumn("key", F.explode(F.flatten(F.array(*near_blocks))))
    # The many keys of a query compress so well that Spark would take them for small and send them through the driver.
    pairs = distinct.withColumn("key", F.explode(own)).hint("merge").join(wanted.hint("merge"), "key").withColumn("distance", distance("asked", "fingerprint"))
    # A pair may meet in several tables.
    near = pairs.where(F.col("distance") <= radius).select("asked", "fingerprint", "n_docs", "distance").distinct()
    return asked.join(near, "asked").select(id_col, "fingerprint", "n_docs", "distance")


def _one_bit_off(block: Column, digits: int) -> Column:
    """A block of hex digits and all blocks that differ from it by one bit."""
    digit = lambda bit: F.conv(F.substring(block, F.floor(bit / 4).cast("int") + 1, F.lit(1)), 16, 10).cast("int")
    flipped = lambda bit: F.lower(F.hex(digit(bit).bitwiseXOR(F.element_at(F.array(*map(F.lit, (1, 2, 4, 8))), bit % 4 + 1)).cast("long")))
    put = lambda bit: F.overlay(block, flipped(bit), F.floor(bit / 4).cast("int") + 1)
    return F.concat(F.array(block), F.transform(F.sequence(F.lit(0), F.lit(4 * digits - 1)), put))
