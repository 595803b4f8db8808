"""Decode, parse and event-time rules on hand-built payloads, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from ingestline.operators import parsing
from records import event, records

UTC = dt.timezone.utc


def parsed(spark, payloads):
    decoded = parsing.decode_payload(records(spark, payloads))
    rows = parsing.with_event_time(parsing.parse_events(decoded), keep_text=True).collect()
    return {r["offset"]: r for r in rows}


def test_complete_event_parses_cleanly(spark):
    r = parsed(spark, [event()])[0]
    assert (r.user_id, r.event, r.value, r.product_id) == ("Zoë 7", "purchase", -3, "käse/250g")
    assert r.metadata.source == "mobile"
    assert r.corrupt_record is None
    assert r.event_timestamp == dt.datetime(2026, 1, 1, 12, 0, tzinfo=UTC).replace(tzinfo=None)


@pytest.mark.parametrize("text", [
    "not valid json", '{"user_id": "u1",', "null", "7", "[]", '[{"user_id": "u1"}]',
    "﻿" + '{"user_id": "u1"}',
])
def test_non_objects_are_corrupt_with_all_fields_null(spark, text):
    r = parsed(spark, [text])[0]
    assert r.corrupt_record == text
    assert all(r[c] is None for c in ("user_id", "event", "value", "category", "metadata"))


@pytest.mark.parametrize("after", [' xx', ' {"user_id": "u2"}', ', {"user_id": "u2"}', "}", "]", ' "more"'])
def test_text_after_the_object_makes_the_whole_payload_corrupt(spark, after):
    text = '{"user_id": "u1", "metadata": {"source": "} {"}}' + after
    r = parsed(spark, [text])[0]
    assert r.corrupt_record == text and r.user_id is None and r.metadata is None


@pytest.mark.parametrize("text", [None, "", "   "])
def test_null_empty_and_blank_payloads_give_all_nulls(spark, text):
    r = parsed(spark, [text])[0]
    assert r.corrupt_record is None and r.user_id is None and r.event_timestamp is None


@pytest.mark.parametrize("bad", ["5", 1.5, 3000000000])
def test_wrongly_typed_value_nulls_that_field_only(spark, bad):
    r = parsed(spark, [event(value=bad)])[0]
    assert r.value is None and r.user_id == "Zoë 7" and r.corrupt_record is not None


def test_metadata_that_is_not_an_object_is_corrupt(spark):
    r = parsed(spark, [event(metadata="web")])[0]
    assert r.metadata is None and r.event == "purchase" and r.corrupt_record is not None


def test_keys_are_case_sensitive_and_unknown_keys_ignored(spark):
    e = event(extra="x" * 1000)
    e["User_ID"] = e.pop("user_id")
    r = parsed(spark, [e])[0]
    assert r.user_id is None and r.corrupt_record is None


def test_string_fields_keep_json_text_of_numbers(spark):
    r = parsed(spark, [event(product_id=123)])[0]
    assert r.product_id == "123" and r.corrupt_record is None


def test_last_duplicate_key_wins_and_trailing_newline_is_ignored(spark):
    text = '{"user_id": "u1", "value": 1, "value": 2}\n'
    r = parsed(spark, [text])[0]
    assert r.value == 2 and r.corrupt_record is None


def test_invalid_utf8_bytes_become_one_replacement_character_each(spark):
    raw = b'{"user_id": "a\xff\xfeb", "event": "click"}'
    decoded = parsing.decode_payload(records(spark, [raw])).collect()[0]
    assert decoded.payload == '{"user_id": "a��b", "event": "click"}'
    tombstone = parsing.decode_payload(records(spark, [None])).collect()[0]
    assert tombstone.payload is None


@pytest.mark.parametrize("text, expected", [
    ("2026-01-01T02:00:00+02:00", dt.datetime(2026, 1, 1)),
    ("2026-01-01", dt.datetime(2026, 1, 1)),
    ("2026", dt.datetime(2026, 1, 1)),
    ("2026-01", dt.datetime(2026, 1, 1)),
    ("2026-01-01 00:00:00", dt.datetime(2026, 1, 1)),
    ("2026-01-01T00:00:00.250Z", dt.datetime(2026, 1, 1, 0, 0, 0, 250000)),
    ("not-a-time", None), ("", None), ("1767225600", None), ("12:00:00", None),
])
def test_event_time_forms(spark, text, expected):
    r = parsed(spark, [event(timestamp=text)])[0]
    assert r.event_timestamp == expected
    assert r.corrupt_record is None


def test_event_time_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        decoded = parsing.decode_payload(records(spark, [event(timestamp="2026-01-01T00:00:00")]))
        timed = parsing.with_event_time(parsing.parse_events(decoded))
        secs = timed.selectExpr("unix_seconds(event_timestamp) AS s").first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == int(dt.datetime(2026, 1, 1, tzinfo=UTC).timestamp())


def test_parse_runs_the_json_parser_once(spark):
    prepared = parsing.prepare_events(records(spark, [event()]))
    plan = prepared.filter("route = 'on_time'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rows_that_are_filtered_by_their_fields_are_parsed_once(spark):
    rows = parsing.prepare_events(records(spark, [event()])).where("route = 'on_time' and value < 0")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(step) for step in ("from_json(", "lengthOfJsonArray(", " as timestamp)")] == [1, 1, 1]
    assert rows.count() == 1
