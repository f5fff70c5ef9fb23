"""Values that an expression uses several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed, and planned, just once: it is the argument of a lambda."""
    return F.try_element_at(F.transform(F.array(value), use), F.lit(1))
