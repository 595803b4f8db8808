"""Real streams over replayed tables: intake cap, watermark drops, outputs and restarts."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F, types as T

from ingestline.operators.parsing import prepare_events
from ingestline.sources.replay import SEGMENT, offset_cap_segments, write_segment_log
from ingestline.sources.topic_table import RECORD_SCHEMA
from ingestline.streaming.aggregate import CHECKPOINT_WRITER, LOCAL_CHECKPOINT_WRITER, aggregate_settings
from records import at, event, iso, payload, records

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def stored_topic(spark, tmp_path_factory):
    """A made-up topic over five arrival minutes, with its routes and windows worked out by hand."""
    rows = [
        (event(value=3, timestamp=iso(5)), 6),
        (event(value=4, timestamp=iso(20)), 21),
        (event(value=5, timestamp=iso(22), user_id=None), 23),  # invalid
        (event(value=9, timestamp=iso(1)), 50),  # late
        (event(value=7, timestamp=iso(55)), 65),
        (event(value=100, timestamp=iso(130)), 131),
        (event(value=50, timestamp=iso(400)), 190),  # future-dated: moves the watermark to 370 s
        (event(value=8, timestamp=iso(245)), 250),  # on time, but its window has closed
    ]
    folder = str(tmp_path_factory.mktemp("topic"))
    records(spark, [p for p, _ in rows], [at(s) for _, s in rows]).write.parquet(f"{folder}/event_messages.parquet")
    return folder


CLOSED = {(0, 14, 3, 14 / 3), (2, 100, 1, 100.0)}


def _windows(frame):
    return {(r.window.start.minute, r.total_value, r.event_count, r.average_value) for r in frame.collect()}


def test_local_checkpoints_are_written_without_processes_unless_the_session_names_a_writer(spark, tmp_path):
    with aggregate_settings(spark, 1, str(tmp_path)):
        assert spark.conf.get(CHECKPOINT_WRITER) == LOCAL_CHECKPOINT_WRITER
        spark.conf.set(CHECKPOINT_WRITER, "own.Writer")  # made up
        with aggregate_settings(spark, 1, str(tmp_path)):
            assert spark.conf.get(CHECKPOINT_WRITER) == "own.Writer"
    assert spark.conf.get(CHECKPOINT_WRITER, None) is None


def test_more_partitions_than_the_cap_take_turns(spark):
    rows = [("events", p, o) for p in range(5) for o in range(3)]
    frame = offset_cap_segments(spark.createDataFrame(rows, "topic string, partition int, offset long"), cap=2)
    got = frame.collect()
    sizes = [sum(r[SEGMENT] == s for r in got) for s in {r[SEGMENT] for r in got}]
    assert len(got) == 15 and max(sizes) <= 2


def _trace_log(spark, root, batches):
    rows, offset = [], 0
    for b, times in enumerate(batches):
        for s in times:
            t = EPOCH + dt.timedelta(seconds=s)
            text = event(timestamp=t.strftime("%Y-%m-%dT%H:%M:%SZ"))
            rows.append((None, payload(text), "events", 0, offset, t + dt.timedelta(seconds=1), 1,
                         b))
            offset += 1
    schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    frame = spark.createDataFrame(rows, schema)
    write_segment_log(frame.withColumnRenamed("batch", "segment"), f"{root}/log")
    return frame


def test_rows_of_a_segment_log_are_worked_out_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def noted(number):
        seen.add(1)
        return number

    write_segment_log(spark.range(100).select((F.col("id") % 3).alias(SEGMENT), noted("id").alias("number")), f"{tmp_path}/log")
    assert seen.value == 100 and spark.read.parquet(f"{tmp_path}/log").distinct().count() == 100
