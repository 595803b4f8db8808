"""Visits, key types and restated totals over small events made up for the tests."""

from __future__ import annotations

import random

import pytest

from ingestline.operators.drift import key_types
from ingestline.operators.windows import windowed_metrics
from ingestline.sources.versions import read_table
from records import at, event, records

EVENTS = "user_id string, event_timestamp timestamp, event string, value int, product_id string, category string, region string"


def _events(spark, rows):
    return spark.createDataFrame([(u, at(s), e, v, p, "books", "eu-central-1") for u, s, e, v, p in rows], EVENTS)


def test_key_types_of_repeated_nested_and_escaped_keys(spark, tmp_path):
    payloads = ['{"value": "1", "value": 2, "User_ID": null, "metadata": {"source": [1], "via": {"a": 1}}}', '{"v\\u0061lue": 2.5e3, "metadata": "web"}\n',
                "[1]", "7", "", None, "not json", '{"value": 1} {"value": 2}', '{"value": true, "metadata": null}']
    table = key_types(records(spark, payloads, [at(i) for i in range(len(payloads))]), f"{tmp_path}/keys")
    got = {(r.in_metadata, r.json_key, r.json_type): (r.declared, r.records, (r.first_seen - at(0).replace(tzinfo=None)).seconds, (r.last_seen - at(0).replace(tzinfo=None)).seconds)
           for r in table.collect()}
    assert got == {
        (False, "value", "number"): (True, 2, 0, 1), (False, "value", "boolean"): (True, 1, 8, 8), (False, "User_ID", "null"): (False, 1, 0, 0),
        (False, "metadata", "object"): (True, 1, 0, 0), (False, "metadata", "string"): (True, 1, 1, 1), (False, "metadata", "null"): (True, 1, 8, 8),
        (True, "source", "array"): (True, 1, 0, 0), (True, "via", "object"): (False, 1, 0, 0)}


def test_a_table_that_was_never_committed_cannot_be_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/nothing")
