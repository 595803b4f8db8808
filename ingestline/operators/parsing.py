"""Decode, parse and time-stamp records.

The steps are separate functions so a caller can stop at any stage, and
``prepare_events`` chains them.  Every step keeps the caller's key columns
(for Kafka records ``partition`` and ``offset``; for uploads ``file_path`` and
``line_no``) so each output row can be traced to its input record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ingestline.functions.json_event import is_one_value, parse_payload
from ingestline.functions.payload import payload_text
from ingestline.functions.times import iso_instant, whole_second_delay
from ingestline.operators.routing import route_column
from ingestline.settings import CORRUPT_COLUMN, DEFAULT_CONTRACT, EventContract


def once_per_row(*columns: Column) -> Column:
    """The columns, each worked out once per row however often later steps read it.

    Spark copies a plain projection into every filter and column that reads it, and a costly
    expression then runs once for each copy.  The rows of a generator are never copied that way.
    """
    return F.inline(F.array(F.struct(*columns)))


def decode_payload(records: DataFrame, keys: Sequence[str] = ("partition", "offset"),
                   value: str = "value") -> DataFrame:
    """Keep the key columns and the payload text; the rest of the envelope is dropped."""
    return records.select(*keys, payload_text(value).alias("payload"))


def parse_events(decoded: DataFrame, keys: Sequence[str] = ("partition", "offset"),
                 contract: EventContract = DEFAULT_CONTRACT, payload: str = "payload",
                 carry: Sequence[str] = ()) -> DataFrame:
    """One row per record: the wire fields, plus the payload text if it was corrupt.

    A null payload still yields its row of nulls.  Text after the object makes the
    whole payload corrupt.
    """
    fields = [f.name for f in contract.wire_schema.fields]
    rows = decoded.select(*keys, *carry, F.col(payload).alias("_text"), once_per_row(
        is_one_value(payload).alias("_single"), parse_payload(payload, contract.wire_schema).alias("_parsed")))
    corrupt = F.when(F.col("_single"), F.col(f"_parsed.{CORRUPT_COLUMN}")).otherwise(F.col("_text"))
    return rows.select(*keys, *carry, *(F.when(F.col("_single"), F.col(f"_parsed.{f}")).alias(f) for f in fields),
                       corrupt.alias(CORRUPT_COLUMN))


def with_event_time(parsed: DataFrame, contract: EventContract = DEFAULT_CONTRACT,
                    keep_text: bool = False) -> DataFrame:
    """Add ``event_timestamp`` from the wire time text (null when unparseable)."""
    kept = [c for c in parsed.columns if c != "event_timestamp" and (keep_text or c != contract.time_field)]
    return parsed.select(*kept, once_per_row(iso_instant(contract.time_field).alias("event_timestamp")))


def with_ingest_time(events: DataFrame, arrival: Column | str | None = "timestamp",
                     ) -> DataFrame:
    """Add ``ingest_timestamp`` and ``delay_seconds``.

    ``arrival`` is the record's arrival instant (the broker append time for
    Kafka, the landing time for uploaded files); replays therefore route every
    record the same way each time.  Passing ``None`` stamps the processing clock
    instead, one value per micro-batch.
    """
    if arrival is None:
        ingest = F.current_timestamp()
    else:
        ingest = F.col(arrival) if isinstance(arrival, str) else arrival
    return events.withColumn("ingest_timestamp", ingest).withColumn(
        "delay_seconds", whole_second_delay("ingest_timestamp", "event_timestamp")
    )


def prepare_events(records: DataFrame, keys: Sequence[str] = ("partition", "offset"),
                   contract: EventContract = DEFAULT_CONTRACT, value: str = "value",
                   arrival: str | None = "timestamp", keep_text: bool = False,
                   with_route: bool = True) -> DataFrame:
    """Decode, parse, stamp and route records in one projection chain.

    Output: keys, wire fields (``timestamp`` text only if ``keep_text``),
    ``corrupt_record``, ``event_timestamp``, ``ingest_timestamp``,
    ``delay_seconds`` and (if ``with_route``) ``route``.
    """
    carry = () if arrival is None else (F.col(arrival).alias("_arrival"),)
    decoded = records.select(*keys, *carry, payload_text(value).alias("payload"))
    parsed = parse_events(decoded, keys, contract, carry=["_arrival"] if carry else ())
    timed = with_event_time(parsed, contract, keep_text=keep_text)
    stamped = with_ingest_time(timed, "_arrival" if carry else None).drop("_arrival")
    if with_route:
        stamped = stamped.withColumn("route", route_column(contract))
    return stamped


def event_columns() -> list[str]:
    """Column order of the raw, invalid and dead-letter outputs."""
    from ingestline.settings import EVENT_COLUMNS

    return list(EVENT_COLUMNS)


__all__ = [
    "decode_payload",
    "parse_events",
    "with_event_time",
    "with_ingest_time",
    "prepare_events",
    "event_columns",
    "CORRUPT_COLUMN",
]
