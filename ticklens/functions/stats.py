"""Merging pane summaries into window mean and sample deviation.

A pane summary holds ``n`` (ticks), ``s`` (sum of prices), ``m2`` (sum of squared deviations
from the pane mean), ``mn`` and ``mx``. Part statistics hold ``n``, ``avg_price``, ``m2`` and
``same`` (all prices are equal); two parts of a window merge as in Chan, Golub and LeVeque (1979),
which avoids the cancellation of ``sum(x^2) - sum(x)^2 / n``. When all prices in the window are
equal the mean is that price and the deviation is exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklens.functions.values import once


def pane_summary_aggs(price: Column) -> list[Column]:
    """Aggregates that summarise one pane of prices (Welford inside Spark's var_pop)."""
    n = F.count(price)
    return [
        n.alias("n"),
        F.sum(price).alias("s"),
        (F.var_pop(price) * n).alias("m2"),
        F.min(price).alias("mn"),
        F.max(price).alias("mx"),
    ]


def part(n: Column, avg: Column, m2: Column, same: Column) -> Column:
    return F.struct(n.alias("n"), avg.alias("avg_price"), m2.alias("m2"), same.alias("same"))


def merged_panes(panes: Column) -> Column:
    """The part statistics of an array of pane summaries; NULL for an empty one."""
    add = lambda field, kind="double": F.aggregate(panes, F.lit(0).cast(kind), lambda acc, p: acc + p[field])
    sums = F.struct(
        add("n", "long").alias("n"),
        add("s").alias("s"),
        add("m2").alias("m2"),
        F.array_min(F.transform(panes, lambda p: p["mn"])).alias("mn"),
        F.array_max(F.transform(panes, lambda p: p["mx"])).alias("mx"),
    )

    def merge(t: Column) -> Column:
        apart = F.aggregate(panes, F.lit(0.0), lambda acc, p: acc + F.pow(p["s"] - p["n"] * (t["s"] / t["n"]), 2) / p["n"])
        same = t["mn"] == t["mx"]
        return F.when(t["n"] > 0, part(t["n"], F.when(same, t["mn"]).otherwise(t["s"] / t["n"]), t["m2"] + apart, same))

    return once(sums, merge)


def merged_parts(a: Column, b: Column) -> Column:
    """The statistics of two parts of a window together; a NULL part is empty."""
    n = a["n"] + b["n"]
    same = a["same"] & b["same"] & (a["avg_price"] == b["avg_price"])
    mean = F.when(same, a["avg_price"]).otherwise((a["n"] * a["avg_price"] + b["n"] * b["avg_price"]) / n)
    m2 = a["m2"] + b["m2"] + F.pow(a["avg_price"] - b["avg_price"], 2) * a["n"] * b["n"] / n
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(part(n, mean, m2, same))


def finished(window: Column, p: Column) -> Column:
    """Struct(window, n, avg_price, std_price): equal prices deviate by exactly 0, one tick has no deviation."""
    std = F.when(p["n"] > 1, F.when(p["same"], F.lit(0.0)).otherwise(F.sqrt(p["m2"] / (p["n"] - 1))))
    return F.struct(window.alias("window"), F.coalesce(p["n"], F.lit(0).cast("long")).alias("n"), p["avg_price"].alias("avg_price"), std.alias("std_price"))
