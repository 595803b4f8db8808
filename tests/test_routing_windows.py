"""Validation, lateness, routing, windows and the window aggregate on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ingestline.operators import parsing, routing, windows
from records import at, event, iso, records


def prepared(spark, payloads, arrivals=None):
    return parsing.prepare_events(records(spark, payloads, arrivals))


def routes(df):
    return {r["offset"]: r["route"] for r in df.select("offset", "route").collect()}


def test_delay_is_cut_to_whole_seconds_before_subtracting(spark):
    cases = [(0.0, 30.0), (0.0, 30.999), (0.999, 31.0), (10.0, 0.0)]
    df = prepared(spark, [event(timestamp=iso(e)) for e, _ in cases], [at(a) for _, a in cases])
    got = {r.offset: r.delay_seconds for r in df.collect()}
    assert got == {0: 30, 1: 30, 2: 31, 3: -10}
    assert routes(df) == {0: "on_time", 1: "on_time", 2: "late", 3: "on_time"}


def test_invalid_wins_over_late_and_split_is_exact(spark):
    df = prepared(
        spark,
        [event(), event(user_id=None), event(timestamp=iso(-100)), event(user_id=None,
         timestamp=iso(-100)), event(timestamp="nope"), "garbage", None],
    )
    assert routes(df) == {0: "on_time", 1: "invalid", 2: "late", 3: "invalid", 4: "invalid",
                          5: "invalid", 6: "invalid"}
    valid = {r.offset for r in routing.valid_events(df).collect()}
    invalid = {r.offset for r in routing.invalid_events(df).collect()}
    assert valid == {0, 2} and invalid == {1, 3, 4, 5, 6}
    late = {r.offset for r in routing.late_events(df).collect()}
    on_time = {r.offset for r in routing.on_time_events(df).collect()}
    assert late == {2, 3} and on_time == {0, 1}


def test_empty_strings_negative_values_and_null_source_are_valid(spark):
    df = prepared(spark, [event(event="", value=-5, metadata={"source": None}), event(metadata={})])
    assert routes(df) == {0: "on_time", 1: "on_time"}


def test_window_boundaries_are_half_open(spark):
    df = prepared(spark, [event(timestamp="2026-01-01T12:00:59.999Z"),
                          event(timestamp="2026-01-01T12:01:00.000Z")], [at(61), at(61)])
    got = {r.offset: r.window.start.minute for r in windows.tumbling_window(df).collect()}
    assert got == {0: 0, 1: 1}


def test_totals_counts_and_means_per_window_and_category(spark):
    df = prepared(spark, [event(value=2), event(value=5, timestamp=iso(59.999)), event(value=-8, timestamp=iso(31)), event(value=0, category="Books "),
                          event(value=2147483647, timestamp=iso(60)), event(value=2147483647, timestamp=iso(61))], [at(62)] * 6)
    on_time = df.withColumn("route", F.lit("on_time"))  # however late
    out = {(r.window.start.minute, r.category): (r.total_value, r.event_count, r.average_value)
           for r in windows.windowed_metrics(routing.split_routes(on_time)[2]).collect()}
    assert out == {(0, "clothing"): (-1, 3, -1 / 3), (0, "Books "): (0, 1, 0.0), (1, "clothing"): (4294967294, 2, 2147483647.0)}


def test_five_minute_windows(spark):
    from ingestline.settings import DEFAULT_CONTRACT

    contract = DEFAULT_CONTRACT.with_window("5 minutes", 120)
    df = parsing.prepare_events(records(spark, [event(timestamp=iso(299.999)), event(
        timestamp=iso(300)), event(timestamp=iso(0))], [at(400)] * 3), contract=contract)
    assert routes(df) == {0: "on_time", 1: "on_time", 2: "late"}
    got = sorted((r.window.start.minute, r.event_count)
                 for r in windows.windowed_metrics(df.filter("route = 'on_time'"),
                                                   contract).collect())
    assert got == [(0, 1), (5, 1)]


def _trace_rows(spark, batches):
    rows = [(b, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s), 1, "click", "c", "r")
            for b, times in enumerate(batches) for s in times]
    return spark.createDataFrame(rows, "batch long, event_timestamp timestamp, value int, "
                                       "event string, category string, region string")
