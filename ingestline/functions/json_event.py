"""Schema-on-read JSON parsing with corrupt-record capture."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from ingestline.settings import CORRUPT_COLUMN


def parse_schema(wire_schema: T.StructType) -> T.StructType:
    """The wire schema plus the string field that receives unparseable payloads."""
    return T.StructType(list(wire_schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def parse_payload(text: Column | str, wire_schema: T.StructType) -> Column:
    """A struct of the wire fields parsed from JSON text, in permissive mode.

    A payload that is not a JSON object leaves every field null and puts the
    whole text in ``corrupt_record``; a wrongly typed field is nulled alone and
    also marks the record corrupt.  Null, empty and blank text give all nulls,
    ``corrupt_record`` included.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(
        col,
        parse_schema(wire_schema),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    )


def is_one_value(text: Column | str) -> Column:
    """Whether a text is blank or exactly one JSON value; false for null.

    Spark's JSON parser stops at the end of the first value, so it would drop a
    second object in the same payload without a trace.  Here the text has to stand
    as the first of two array items.
    """
    col = F.col(text) if isinstance(text, str) else text
    items = F.json_array_length(F.concat(F.lit("["), col, F.lit(",0]")))
    return F.coalesce(col.rlike(r"^\s*\z") | (items == 2), F.lit(False))
