"""Which fields messages carry, whatever their producers put in.

Names and types come from the messages themselves, to any depth, so the walk through a message is a small Python
helper over Arrow batches; all counting is done by Spark. Many messages have the same fields, so a record carries only
a fingerprint of them, its *form*, while copies are removed and records counted. The fields are put in afterwards,
once per form.
"""

from __future__ import annotations

import json
import struct
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import json as J
from ..session import scratch_path
from ..sources.topics import distinct_records
from .parsing import ID_COLUMNS

FORM = ["form_high", "form_low"]  # numbers, so that removing copies needs no sorting
TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _fields(text: str) -> frozenset[tuple[str, str]]:
    """Each field of a JSON object and of the objects inside it once, its name led by the names above it."""
    found, open_objects = set(), [("", json.loads(text, parse_int=float))]
    while open_objects:
        above, members = open_objects.pop()
        for name, value in members.items():
            # A text can hold half a surrogate pair, which has no UTF-8 form.
            path = above + name.encode("utf-8", "replace").decode()
            found.add((path, TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((path + ".", value))
    return frozenset(found)


def _form(fields: frozenset[tuple[str, str]]) -> tuple[int, int]:
    return struct.unpack("qq", blake2b(json.dumps(sorted(fields)).encode(), digest_size=16).digest())


@F.pandas_udf(T.StructType([*(T.StructField(c, T.LongType()) for c in FORM), T.StructField("fields", T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("type", T.StringType())])))]))
def _message_forms(values: pd.Series) -> pd.DataFrame:
    """Each message's form, with its fields where the form is new to the batch."""
    forms, rows = {}, []
    for text in values:
        fields = frozenset() if text is None else _fields(text)
        new = fields not in forms
        if new:
            forms[fields] = _form(fields)
        rows.append((*forms[fields], [{"field": field, "type": kind} for field, kind in fields] if new else None))
    return pd.DataFrame(rows, columns=[*FORM, "fields"])


def field_profile(records: DataFrame, at: str) -> DataFrame:
    """Per topic, field and JSON type: the records that have it, and when it was first and last seen.

    ``records`` are decoded, copies not yet removed. Malformed ones count nowhere; array contents are not entered.
    """
    spark = records.sparkSession
    texts = F.when(J.json_object(F.col("value")).isNotNull(), F.col("value"))
    read = records.select(*ID_COLUMNS, F.col(at).alias("at"), _message_forms(texts).alias("form")).select(*ID_COLUMNS, "at", "form.*")
    path = scratch_path(spark, "message-forms")
    read.write.parquet(path)
    read = spark.read.schema(read.schema).parquet(path)
    forms = distinct_records(read.drop("fields")).groupBy("topic", *FORM).agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    fields = read.where("fields IS NOT NULL").select(*FORM, F.inline("fields")).distinct()
    return forms.join(fields, FORM).groupBy("topic", "field", "type").agg(
        F.sum("n").alias("records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
