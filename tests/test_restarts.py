"""The four outputs stopped partway and started again, over topics made up for the tests."""

from __future__ import annotations

import time

import pytest

from ingestline.operators.delivery import delivery_audit
from ingestline.sources.topic_table import RECORD_SCHEMA
from records import at, event, iso, payload

COMMITS = "sink string, topic string, partition int, end_offset long, committed_at timestamp"


def _append(spark, topic, rows):
    """One more file of the topic; each record is (offset, event second, changes) and its value is its offset."""
    table = [(None, payload(event(**({"value": o, "timestamp": iso(s)} | changes))), "events", o % 2, o, at(s + 1), 1) for o, s, changes in rows]
    spark.createDataFrame(table, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def _minutes(first, last):
    """A valid record a minute; every fifth lacks its user and every seventh arrives late."""
    return [(o, 60 * o, {"user_id": None} if o % 5 == 0 else {"timestamp": iso(60 * o - 300)} if o % 7 == 0 else {}) for o in range(first, last)]


@pytest.mark.parametrize("block_offsets", [3, 1000])
def test_a_reset_makes_a_sink_read_again_and_a_leap_makes_it_skip(spark, block_offsets):
    stored = spark.createDataFrame([("events", 0, o, at(o)) for o in range(10, 30)], "topic string, partition int, offset long, timestamp timestamp")
    commits = spark.createDataFrame([
        ("raw", "events", 0, 15, at(100)), ("raw", "events", 0, 12, at(101)), ("raw", "events", 0, 20, at(102)),  # reset to 12: 12 to 14 come again
        ("invalid", "events", 0, 25, at(18)),  # 19 to 24 had not arrived
        ("dead_letter", "events", 0, 5, at(100)), ("dead_letter", "events", 0, 9000, at(101))], COMMITS)
    got = {r.sink: tuple(r)[3:] for r in delivery_audit(stored, commits, block_offsets=block_offsets).collect()}
    assert got == {"raw": (7, 3, 0, 10), "invalid": (9, 0, 6, 5), "dead_letter": (20, 0, 0, 0), "aggregated": (0, 0, 0, 20)}
