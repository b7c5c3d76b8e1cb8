"""Typed extraction of JSON object fields with JSON-type checking.

A field is taken only when its JSON type is the declared one; absent fields, JSON nulls
and values of another JSON type are null.  Parsing uses Spark's variant type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.dates import col_

# Marker appended after the line inside a JSON array, so that trailing text after the
# first value (which the parser would otherwise ignore) makes the line invalid.
_END_MARK = "~quarry-end-of-line~"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(line: Column | str) -> Column:
    """Variant holding the line's JSON object, or null unless the line is exactly one JSON object."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), col_(line), F.lit(f',"{_END_MARK}"]')))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    ok = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & F.schema_of_variant(first).startswith("OBJECT")
    )
    return F.when(ok, first)


def field_type(obj: Column, name: str) -> Column:
    """Variant type name of field ``name`` (``STRING``, ``BIGINT``, ``DOUBLE``, ``VOID`` for null ...)."""
    return F.schema_of_variant(F.try_variant_get(obj, _path(name), "variant"))


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def string_field(obj: Column, name: str) -> Column:
    return F.when(field_type(obj, name) == "STRING", F.try_variant_get(obj, _path(name), "string"))


def number_field(obj: Column, name: str, spark_type: str = "double") -> Column:
    """A JSON number of any form as a double or another number type that it fits."""
    t = field_type(obj, name)
    is_number = t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(obj, _path(name), spark_type))


def array_field(obj: Column, name: str) -> Column:
    """The elements of a JSON array as variants; null for anything else."""
    return F.try_variant_get(obj, _path(name), "array<variant>")


def or_default(obj: Column, name: str, value: Column, default: Column) -> Column:
    """``value``, or ``default`` where the object has no member ``name``; an explicit null stays null."""
    return F.when(field_type(obj, name).isNull(), default).otherwise(value)


def integer_field(obj: Column, name: str, spark_type: str = "int") -> Column:
    """A JSON integer (no fraction or exponent) that fits ``spark_type``."""
    t = field_type(obj, name)
    return F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(obj, _path(name), spark_type))
