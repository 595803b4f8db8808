"""Column expressions used by the operators; all evaluate inside the JVM."""

from ingestline.functions.payload import payload_text, payload_bytes
from ingestline.functions.times import (
    iso_instant,
    whole_second_delay,
    minute_floor,
)
from ingestline.functions.json_event import parse_payload

__all__ = [
    "payload_text",
    "payload_bytes",
    "iso_instant",
    "whole_second_delay",
    "minute_floor",
    "parse_payload",
]
