"""Strictly typed field access on JSON text, via Spark's VARIANT type.

A field of the wrong JSON type reads as NULL rather than being coerced, so a
number never masquerades as a title and a quoted number is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VARIANT_TYPES = {"string": "STRING", "bigint": "BIGINT", "boolean": "BOOLEAN"}


def parse(text: Column) -> Column:
    """Parsed VARIANT, or NULL when the text is not one valid JSON value.

    The parser stops after the first value, so the text is parsed as the first of two
    elements. The second one is the text's own hash, which no text can hold: unless it is
    found right behind the first, the text was more or less than one value.
    """
    own = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == own, F.try_variant_get(both, "$[0]", "variant"))


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text is valid JSON whose top level is an object."""
    return parsed.isNotNull() & text.rlike(r"^\s*\{")


def kind(parsed: Column, path: str) -> Column:
    """Variant type name of the value at ``path``; NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def typed(parsed: Column, path: str, spark_type: str) -> Column:
    """The value at ``path`` when its JSON type matches, else NULL."""
    return F.when(kind(parsed, path) == F.lit(_VARIANT_TYPES[spark_type]),
                  F.try_variant_get(parsed, path, spark_type))


def lenient(parsed: Column, path: str, spark_type: str) -> Column:
    """The value at ``path`` cast to ``spark_type``, NULL when it cannot be."""
    return F.try_variant_get(parsed, path, spark_type)
