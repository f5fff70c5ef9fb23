"""Groups of rows dealt to tasks in parts of bounded size, and joins with small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ticklens.llm.storage import stored

#: A table of at most this many rows and items of lists in them may be sent to every executor; a larger one is joined by shuffle.
SMALL_ITEMS = 1_000_000
#: Numbers of 64 bits that mark the keys of a larger one.
MARKS = 1 << 20


def _by_key(df: DataFrame, other: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts, both where they are: rows whose ``on`` may occur in ``other``, and rows for which it doesn't.

    One bit is set for the hash of each key of ``other``, so what is sent to the executors has a fixed size.
    """

    def place(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(64 * MARKS))

    bits = other.select(place(F.col(on).cast(df.schema[on].dataType)).alias("_place"))
    word = F.bit_or(F.expr("shiftleft(1L, cast(_place % 64 as int))")).alias("_word")
    marks = F.broadcast(stored(bits.groupBy(F.shiftright("_place", 6).alias("_number")).agg(word), "marks"))
    own = place(df[on])
    marked = (F.shiftright(own, 6) == marks["_number"]) & (F.getbit(marks["_word"], own % 64) == 1)
    return df.join(marks, marked, "left_semi"), df.join(marks, marked, "left_anti")


def join_small(df: DataFrame, other: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``df`` joined with a stored table that is small, or has few of its keys, so that wide rows stay where they are.

    A small table is sent to every executor. With a larger one only those rows of ``df`` are shuffled that may have a match.
    """
    lists = [F.greatest(F.size(f.name), F.lit(0)) for f in other.schema if isinstance(f.dataType, ArrayType)]
    items = other.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0
    if items <= SMALL_ITEMS:
        return df.join(F.broadcast(other), on, how)
    near, rest = _by_key(df, other, on)
    joined = near.join(other.hint("merge"), on, how)
    return joined if how in ("inner", "left_semi") else joined.unionByName(rest, allowMissingColumns=True)


def in_blocks(rows: DataFrame, group: str, item: str, weight: str, limit: int) -> DataFrame:
    """``rows`` with a ``task`` to group by, so that any two rows of a group share a task.

    Groups up to ``limit`` in total weight are packed together, several to a task. A heavier
    group is cut into blocks, and each two blocks make a task: its rows are copied once for every
    other block, but no task grows with the group.
    """
    sizes = stored(rows.groupBy(group).agg(F.sum(weight).alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = sizes.where(F.col("size") > limit).select(group, F.ceil(F.col("size") / F.lit(limit) * 2).cast("int").alias("blocks"))
    packed = F.pmod(F.xxhash64(group), F.lit(total // limit + 1))
    own = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    tasks = F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own), lambda k: F.xxhash64(F.col(group), F.least(k, own), F.greatest(k, own)))
    return rows.join(large, group, "left").withColumn("task", F.explode(F.when(F.col("blocks").isNull(), F.array(packed)).otherwise(tasks))).drop("blocks")
