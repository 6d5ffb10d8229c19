"""Strict JSON handling on Spark's variant type.

A message is *well formed* when its text is exactly one JSON object (RFC 8259), with only JSON
white space (space, tab, line feed, carriage return) around it. Spark's variant parser already
rejects single quotes, ``NaN``/``Infinity`` tokens, comments, trailing commas, leading zeros and raw
control characters, but it stops reading after the first complete value, so trailing text would
pass. Parsing the text twice, once wrapped as ``[text]`` and once as ``{"k":text}``, closes that
gap: trailing text that begins with ``]`` breaks the object wrapper, text that begins with ``}``
breaks the array wrapper, text that begins with ``,`` either breaks both or yields a second array
element, and anything else breaks both. Repeated names keep the last value
(``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_KINDS = INTEGER_KINDS + ("FLOAT", "DOUBLE")


def json_object(value: Column) -> Column:
    """The value as a variant when its text is exactly one JSON object, else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    # The array wrapper can only be fooled by trailing text that starts with "]", so the second
    # parse runs only for the (few) values that contain one.
    closed = F.when(F.instr(value, "]") == 0, F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"k":'), value, F.lit("}"))).isNotNull())
    well_formed = (first.isNotNull() & second.isNull() & value.rlike(r"^[ \t\n\r]*\{") & closed)
    return F.when(well_formed, first)


def field(doc: Column, name: str) -> Column:
    """A top-level member as a variant: SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(doc, f"$['{name}']", "variant")


def kind(v: Column) -> Column:
    """Spark's type name of a variant value ('STRING', 'BIGINT', 'DECIMAL(3,2)', 'OBJECT<...>', 'VOID', ...)."""
    return F.schema_of_variant(v)


def is_string(k: Column) -> Column:
    return k == F.lit("STRING")


def is_number(k: Column) -> Column:
    return k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL")


def is_integer(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS)


def is_boolean(k: Column) -> Column:
    return k == F.lit("BOOLEAN")


def is_object(k: Column) -> Column:
    return k.startswith("OBJECT")


def as_text(v: Column) -> Column:
    """A string member as is, a number or boolean as its text; NULL for anything else."""
    k = kind(v)
    return F.when(is_string(k) | is_number(k) | is_boolean(k), F.try_variant_get(v, "$", "string"))


def string_value(v: Column) -> Column:
    """The text of a JSON string member (no coercion from other types)."""
    return F.try_variant_get(v, "$", "string")


def json_text(v: Column) -> Column:
    """Compact JSON text of a variant value."""
    return F.to_json(v)
