"""Event-time parsing and delay arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted event-time text: a year, year-month, date, or date and time joined by
# "T" or a space, with optional seconds fraction and an optional "Z" or +hh:mm /
# -hh:mm offset after the time.
ISO_INSTANT_PATTERN = (
    r"^\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\z"
)
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to a TIMESTAMP instant; anything else gives null.

    Text without an offset is read as UTC whatever the session time zone is: the
    date-only forms are completed to midnight and a "Z" is appended before
    Spark's own parser runs.  Epoch numbers, words and empty text are rejected
    by the pattern gate, so a bad record never raises.
    """
    t = _col(text)
    n = F.length(t)
    completed = (
        F.when(n == 4, F.concat(t, F.lit("-01-01T00:00:00")))
        .when(n == 7, F.concat(t, F.lit("-01T00:00:00")))
        .when(n == 10, F.concat(t, F.lit("T00:00:00")))
        .otherwise(t)
    )
    zoned = F.when(t.rlike(_OFFSET_PATTERN), completed).otherwise(F.concat(completed, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(zoned))


def whole_second_delay(ingest: Column | str, event: Column | str) -> Column:
    """Arrival delay in whole seconds: both instants are floored to the second first.

    A true delay of 30.999 s therefore counts as 30.  Future-dated events give a
    negative delay; a null event time gives null.
    """
    return (F.unix_seconds(_col(ingest)) - F.unix_seconds(_col(event))).cast("long")


def minute_floor(ts: Column | str) -> Column:
    """Instant cut to the whole UTC minute (integer arithmetic, zone independent)."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(60)))
