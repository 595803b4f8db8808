"""Synthetic events: a round trip through the parser, determinism and draw rates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ingestline.operators import generate, parsing

START = "2026-01-01 12:00:00"
COUNT = 20_000


@pytest.fixture(scope="module")
def events(spark):
    return generate.generate_events(spark, COUNT, START, events_per_second=10.0, seed=3,
                                    partitions=8).cache()


@pytest.fixture(scope="module")
def parsed(events):
    decoded = parsing.decode_payload(events.withColumn("partition", F.lit(0)), ["id"])
    timed = parsing.with_event_time(parsing.parse_events(decoded, ["id"]), keep_text=True)
    arrivals = events.select("id", F.col("timestamp").alias("arrival"))
    return timed.join(arrivals, "id").cache()


def test_every_payload_parses_cleanly(parsed):
    assert parsed.count() == COUNT
    assert parsed.filter(F.col("corrupt_record").isNotNull()).count() == 0


def test_event_time_is_the_arrival_second(parsed):
    cut = F.timestamp_seconds(F.unix_seconds("arrival"))
    assert parsed.filter(F.col("event_timestamp") != cut).count() == 0
    assert parsed.filter(F.col("event_timestamp").isNull()).count() == 0


def test_arrivals_follow_the_rate(events):
    last = events.filter(F.col("id") == COUNT - 1).first()["timestamp"]
    assert last == dt.datetime(2026, 1, 1, 12, 0, 0) + dt.timedelta(seconds=(COUNT - 1) / 10)


def test_values_and_choices_stay_in_their_domains(parsed):
    lo, hi = generate.VALUE_RANGE
    assert parsed.filter(~F.col("value").between(lo, hi) | F.col("value").isNull()).count() == 0
    for column, options in (("event", generate.EVENTS), ("category", generate.CATEGORIES),
                            ("region", generate.REGIONS), ("metadata.source", generate.SOURCES)):
        seen = {r[0] for r in parsed.select(F.col(column)).distinct().collect()}
        assert seen == set(options) | {None}, column


def test_ids_are_uuid_shaped(parsed):
    shape = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
    for column in ("user_id", "product_id"):
        bad = parsed.filter(F.col(column).isNotNull() & ~F.col(column).rlike(shape))
        assert bad.count() == 0, column
    distinct = parsed.select("user_id").distinct().count()
    assert distinct > 0.9 * COUNT


def test_each_optional_field_is_null_about_five_percent(parsed):
    for column in ("user_id", "event", "product_id", "category", "region", "metadata.source"):
        share = parsed.filter(F.col(column).isNull()).count() / COUNT
        assert 0.04 < share < 0.06, (column, share)


def test_choices_are_uniform(parsed):
    counts = [r["count"] for r in parsed.filter(F.col("category").isNotNull())
              .groupBy("category").count().collect()]
    assert max(counts) - min(counts) < 0.05 * sum(counts)


def test_same_seed_same_payloads_however_split(spark, events):
    again = generate.generate_events(spark, COUNT, START, events_per_second=10.0, seed=3,
                                     partitions=3)
    assert events.select("id", "value").exceptAll(again.select("id", "value")).count() == 0
    other = generate.generate_events(spark, 100, START, seed=4).select("id", "value")
    same = other.join(events.select("id", "value"), ["id", "value"]).count()
    assert same < 100


def test_payloads_for_existing_envelopes_keep_them(spark):
    # Made-up envelopes, one key repeated: equal keys give equal payloads.
    rows = [(0, 5, dt.datetime(2026, 3, 2, 8, 0, 1, 500000)),
            (0, 5, dt.datetime(2026, 3, 2, 8, 0, 1, 500000)),
            (3, 7, dt.datetime(2026, 3, 2, 9, 59, 59, 999999))]
    envelopes = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP")
    out = generate.synthetic_payloads(envelopes, ["partition", "offset"]).collect()
    assert len(out) == 3 and out[0].value == out[1].value and out[0].value != out[2].value
    assert '"timestamp":"2026-03-02T09:59:59Z"' in out[2].value
    assert out[0].value.startswith('{"timestamp":"2026-03-02T08:00:01Z","user_id":')
