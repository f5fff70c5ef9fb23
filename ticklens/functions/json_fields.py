"""Decoding JSON message values with declared schemas.

``from_json`` does the work: unknown fields are ignored however deep they nest, and a field of the wrong
type becomes NULL while the others are kept. On its own it also takes text that is cut off or followed by
more, so a message is read as the first element of an array whose second one is a mark: only a
complete object, with nothing before or behind it, leaves both in their places.

Where it matters whether the wire held a string or a number, the schema declares the field as
``variant``, which keeps the type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.functions.values import once

MARK = "_whole_message"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_object(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed with ``schema``; NULL unless it is one complete JSON object."""
    marked = T.StructType([*schema.fields, T.StructField(MARK, T.BooleanType(), True)])
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{MARK}":true}}]')), T.ArrayType(marked), _JSON_OPTIONS)
    return once(elements, lambda e: F.when((F.size(e) == 2) & F.try_element_at(e, F.lit(2))[MARK], F.try_element_at(e, F.lit(1))))


def with_parsed(df: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """Add column ``name`` holding ``text`` parsed with ``schema`` (see :func:`parse_object`).

    The parse sits behind a one-element ``explode``: filters on decoded fields are then not
    pushed below it, where the optimizer would copy the ``from_json`` call into each
    predicate and parse every message many times over.
    """
    return df.select("*", F.explode_outer(F.array(parse_object(F.col(text), schema))).alias(name))


def json_text(value: Column) -> Column:
    """A variant field as text, taken only when the wire holds a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_number(value: Column) -> Column:
    """A variant field as a double, taken only when the wire holds a JSON number; bare ``NaN`` and ``Infinity`` count."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def decimal_text_price(value: Column) -> Column:
    """A price sent as text or number that reads as a finite decimal; NULL otherwise."""
    text = F.trim(value)
    is_decimal = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    number = F.when(is_decimal, text.try_cast("double"))
    return F.when(~(F.isnan(number) | (F.abs(number) == F.lit(float("inf")))), number)
