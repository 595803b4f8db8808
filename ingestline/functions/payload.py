"""Kafka payload decoding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def payload_text(value: Column | str) -> Column:
    """Message bytes read as UTF-8 text.

    Each byte sequence that is not valid UTF-8 becomes one U+FFFD replacement
    character; valid text (blanks, line ends, byte-order marks, escapes) is kept
    exactly.  A null value (a tombstone) stays null.  String input passes
    through the same repair, so uploaded lines and Kafka bytes behave alike.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def payload_bytes(value: Column | str) -> Column:
    """Byte length of the payload; a tombstone counts 0."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.octet_length(col), F.lit(0)).cast("long")
