"""Builders for small Kafka-shaped record tables used by the tests (all made up)."""

from __future__ import annotations

import datetime as dt
import json

from ingestline.sources.topic_table import RECORD_SCHEMA

BASE = dt.datetime(2026, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def event(**changes) -> dict:
    """A complete wire event; keyword arguments replace or (with None) null fields."""
    e = {
        "user_id": "Zoë 7",
        "event": "purchase",
        "value": -3,
        "timestamp": "2026-01-01T12:00:00Z",
        "product_id": "käse/250g",
        "category": "clothing",
        "region": "eu-central-1",
        "metadata": {"source": "mobile"},
    }
    e.update(changes)
    return e


def payload(value) -> bytes | None:
    if value is None:
        return None
    if isinstance(value, bytes):
        return value
    if isinstance(value, str):
        return value.encode("utf-8")
    return json.dumps(value).encode("utf-8")


def records(spark, payloads, arrivals=None, topic: str = "events", partition: int = 0):
    """One record per payload at offsets 0, 1, ...; arrival defaults to BASE + 1 s."""
    rows = []
    for i, p in enumerate(payloads):
        at = arrivals[i] if arrivals else BASE + dt.timedelta(seconds=1)
        rows.append((None, payload(p), topic, partition, i, at, 1))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    t = at(seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"
