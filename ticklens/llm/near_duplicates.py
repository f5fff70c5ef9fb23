"""Documents whose sets of word shingles overlap by a given share, as connected groups.

Two sets that overlap that much share several of their smallest hashes. So each set is first
known by a prefix, its smallest hashes. Tokens that no other prefix has can't be shared, and most
sets have too few others left: they are linked with nothing. For the rest the prefix is
ordered anew, rarest token first. Sets that are linked still share a token near its start, and
two tokens if it is extended by one. Rare tokens are indexed singly and frequent ones
in pairs, since one frequent token says little.

Sets with an index entry in common make up candidate groups. These are compared exactly, in
tasks of bounded size, by searching each group from set to set: a set already reached isn't compared
again. Equal sets count as one throughout, so copies cost nothing but their prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.llm.components import components
from ticklens.llm.grouping import in_blocks, join_small
from ticklens.llm.storage import stored
from ticklens.llm.text import byte_class, lower_ascii, mixed, slices, text_shingles, utf8

SHINGLE_WORDS = 5
#: Two sets are linked if 100 * intersection >= PERCENT * union.
PERCENT = 80
#: The share of a set's hashes that makes its prefix, in percent; more than 100 - PERCENT.
PREFIX_PERCENT = 30
#: A token of more prefixes than this is frequent.
FREQUENT = 2000
#: Hashes that one task compares.
TASK_TOKENS = 1_500_000
WORD = byte_class((0x09, 0x0D), (0x20, 0x20))
LONG = pa.int64()


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingle hashes of a text column, ascending in each text, and where each text's begin."""
    data, offsets = utf8(column)
    row, token = text_shingles(lower_ascii(data), offsets, WORD, SHINGLE_WORDS)
    order = np.lexsort((token, row))
    row, token = row[order], token[order]
    once = np.ones(len(row), bool)
    once[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1])
    return token[once], np.searchsorted(row[once], np.arange(len(column) + 1))


def _identities(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One hash for each set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(tokens))])
    return mixed(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def _prefixes(documents: DataFrame) -> DataFrame:
    """Each document's set: size, identity (null: empty) and prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 18):
                tokens, begins = shingle_sets(part.column("text"))
                size = np.diff(begins)
                ends = np.minimum(begins[1:], begins[:-1] + size * PREFIX_PERCENT // 100 + 1)
                kept = np.diff(np.concatenate([[0], np.cumsum(ends - begins[:-1])]))
                place = np.arange(kept.sum()) + np.repeat(begins[:-1] - np.cumsum(kept) + kept, kept)
                prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32()), pa.array(tokens[place].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), pa.array(_identities(tokens, begins), LONG, mask=size == 0), prefix], names=["doc_id", "n", "set", "prefix"])

    return documents.mapInArrow(run, "doc_id long, n long, set long, prefix array<long>")


def _index(sets: DataFrame) -> DataFrame:
    """(key, set): sets that could be linked share a key."""
    # Linked sets share more than this many prefix tokens: least(a, b) of their bounds, where b may be a fifth smaller.
    common = F.floor(F.col("n") * (PREFIX_PERCENT + PERCENT - 100) * PERCENT / 10_000) + 1
    length = F.floor(F.col("n") * PREFIX_PERCENT / 100) + 1
    tokens = sets.where("set is not null").select("set", "n", F.explode("prefix").alias("token"))
    mark = F.col("set").bitwiseAND(0x7FFFFFFF).cast("int")
    repeated = tokens.groupBy("token").agg(F.min(mark).alias("a"), F.max(mark).alias("b")).where("a != b").select("token")
    shared = stored(tokens.join(repeated, "token").distinct(), "shared_tokens")
    enough = shared.groupBy("set").agg(F.count(F.lit(1)).alias("n_shared"), F.first("n").alias("n")).where(F.col("n_shared") >= common)
    left = stored(shared.select("set", "token").join(enough, "set"), "left_tokens")
    often = stored(left.groupBy("token").agg(F.count(F.lit(1)).alias("often")), "frequencies")
    # The prefix in its new order: tokens of this set alone, which stand first, are its length less those shared.
    place = F.row_number().over(Window.partitionBy("set").orderBy("often", "token")) + F.least(length, F.col("n")) - F.col("n_shared")
    extended = left.join(often, "token").withColumn("common", common).withColumn("place", place).where(F.col("place") <= F.least(length, F.col("n")) - F.col("common") + 2)
    extended = stored(extended.where("often > 1"), "index_tokens")
    frequent = extended.where(F.col("often") > FREQUENT).select("set", "token")
    pairs = frequent.join(frequent.withColumnRenamed("token", "other"), "set").where("token < other").select(F.xxhash64("token", "other").alias("key"), "set")
    return extended.where((F.col("often") <= FREQUENT) | (F.col("common") < 2)).select(F.col("token").alias("key"), "set").union(pairs)


def linked(tokens: list[np.ndarray]) -> np.ndarray:
    """For each set the number of the first one that it is connected with."""
    order = np.argsort([len(t) for t in tokens], kind="stable")
    size = np.array([len(tokens[i]) for i in order])
    values, number = np.unique(np.concatenate([tokens[i] for i in order]), return_inverse=True)
    own = np.split(number, np.cumsum(size)[:-1])
    left, flat, begins = np.arange(len(order)), number, np.concatenate([[0], np.cumsum(size)])
    root = np.arange(len(order))
    seen = np.zeros(len(values), bool)
    while len(left):
        queue, first = [left[-1]], left[-1]
        left, flat, begins = left[:-1], flat[: begins[-2]], begins[:-1]
        while queue and len(left):
            at = queue.pop()
            low, high = np.searchsorted(size[left], [-(-size[at] * PERCENT // 100), size[at] * 100 // PERCENT + 1])
            if low == high:
                continue
            seen[own[at]] = True
            both = np.add.reduceat(seen[flat[begins[low] : begins[high]]], begins[low:high] - begins[low], dtype=np.int64)
            seen[own[at]] = False
            near = np.zeros(len(left), bool)
            near[low:high] = 100 * both >= PERCENT * (size[at] + size[left[low:high]] - both)
            if near.any():
                root[left[near]] = first
                queue += left[near].tolist()
                flat = flat[np.repeat(~near, np.diff(begins))]
                left = left[~near]
                begins = np.concatenate([[0], np.cumsum(size[left])])
    out = np.empty(len(order), np.int64)
    out[order] = order[root]
    return out


def _compare(table: pa.Table) -> pa.Table:
    """(a, b): each set of the candidate groups in ``table`` and one that it is connected with."""
    group, sets = table.column("root").to_numpy(), table.column("set").to_numpy()
    tokens = [np.frombuffer(t.as_py(), np.int64) for t in table.column("tokens")]
    a, b = [], []
    order = np.argsort(group, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        with_root = linked([tokens[i] for i in rows])
        other = np.flatnonzero(with_root != np.arange(len(rows)))
        a.append(sets[rows[other]])
        b.append(sets[rows[with_root[other]]])
    return pa.table({"a": pa.array(np.concatenate(a), LONG), "b": pa.array(np.concatenate(b), LONG)})


def _full_sets(documents: DataFrame) -> DataFrame:
    """(set, root, size, tokens) of documents that stand for their set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 18):
                tokens, begins = shingle_sets(part.column("text"))
                packed = [tokens[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("set"), part.column("root"), pa.array(np.diff(begins)), pa.array(packed, pa.binary())], names=["set", "root", "size", "tokens"])

    return documents.select("set", "root", "text").mapInArrow(run, "set long, root long, size long, tokens binary")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document row.

    ``component_id`` is the least id among all documents reachable by links. Texts without words have no
    shingles and are linked with nothing, nor with each other. Rows that share an id count as
    documents of their own; a null id is never the least unless its group has no other.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prefixes = stored(_prefixes(texts), "prefixes")
    index = stored(_index(prefixes), "index")
    hubs = index.groupBy("key").agg(F.min("set").alias("hub"), F.max("set").alias("last")).where("hub != last").select("key", "hub")
    groups = components(index.join(hubs, "key").select(F.col("set").alias("a"), F.col("hub").alias("b")))
    groups = groups.union(groups.select(F.col("root").alias("node"), "root").distinct())
    members = prefixes.select("doc_id", "n", "set")
    stand_in = members.where("doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    chosen = stored(stand_in.join(groups.withColumnRenamed("node", "set"), "set"), "candidates")
    sets = stored(_full_sets(join_small(texts, chosen, "doc_id")).dropDuplicates(["set"]), "sets")
    tasks = in_blocks(sets, "root", "set", "size", TASK_TOKENS)
    links = components(tasks.groupBy("task").applyInArrow(_compare, "a long, b long"))
    classes = members.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    rooted = classes.join(links.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    named = stored(rooted.join(least, "root").select("set", "component_id"), "components")
    return members.join(named, "set", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
