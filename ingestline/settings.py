"""The event contract: schema, required fields, grouping keys and durations.

One frozen value object carries every data setting that the operators need, so a
deployment changes windows or thresholds by passing a new contract instead of
editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Field names and types of a wire event, in wire order.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("metadata", T.StructType([T.StructField("source", T.StringType())])),
    ]
)

CORRUPT_COLUMN = "corrupt_record"

# Columns of a parsed event as written to the raw, invalid and dead-letter outputs.
EVENT_COLUMNS = (
    "user_id",
    "event",
    "value",
    "product_id",
    "category",
    "region",
    "metadata",
    "corrupt_record",
    "event_timestamp",
    "ingest_timestamp",
)

EVENT_SCHEMA = T.StructType(
    [f for f in WIRE_SCHEMA.fields if f.name != "timestamp"]
    + [
        T.StructField(CORRUPT_COLUMN, T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("ingest_timestamp", T.TimestampType()),
    ]
)

AGGREGATE_SCHEMA = T.StructType(
    [
        T.StructField(
            "window",
            T.StructType(
                [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
            ),
        ),
        T.StructField("event", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("total_value", T.LongType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("average_value", T.DoubleType()),
    ]
)

ROUTE_INVALID = "invalid"
ROUTE_LATE = "late"
ROUTE_ON_TIME = "on_time"
ROUTES = (ROUTE_INVALID, ROUTE_LATE, ROUTE_ON_TIME)


@dataclass(frozen=True)
class EventContract:
    """Data settings shared by the parse, route and aggregate steps.

    ``lateness_seconds`` is the arrival threshold: a valid record whose ingest
    second minus event second exceeds it is late (dead-lettered).  The stream
    aggregate's watermark delay defaults to the same value, as one deployment
    setting usually drives both.
    """

    wire_schema: T.StructType = WIRE_SCHEMA
    required: tuple[str, ...] = (
        "user_id",
        "event",
        "value",
        "product_id",
        "category",
        "region",
        "metadata",
        "event_timestamp",
    )
    time_field: str = "timestamp"
    keys: tuple[str, ...] = ("event", "category", "region")
    measure: str = "value"
    window: str = "1 minute"
    lateness_seconds: int = 30
    watermark_seconds: int | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def watermark_delay_seconds(self) -> int:
        return self.lateness_seconds if self.watermark_seconds is None else self.watermark_seconds

    def with_window(self, window: str, lateness_seconds: int | None = None) -> "EventContract":
        if lateness_seconds is None:
            return replace(self, window=window)
        return replace(self, window=window, lateness_seconds=lateness_seconds)


DEFAULT_CONTRACT = EventContract()
