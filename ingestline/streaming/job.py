"""The streaming ingest job: parse and route each record once, then four outputs.

Topology:

1. **Land.** One query decodes, parses, stamps and routes every record and
   appends it, with its source key and route, to a Parquet landing table.  The
   topic is read and parsed once, and each record gets exactly one route.
2. **Fan out.** Four queries stream from the landing table:
   ``raw`` (every record), ``invalid``, ``dead_letter`` (valid but late) and
   ``aggregated`` (closed windows over on-time records).

Each query has its own checkpoint, kept outside the data folders.  With an
``availableNow`` trigger the landing query finishes before the fan-out starts,
so the outputs see everything that was landed.  If any query fails, all are
stopped and the failure is raised.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ingestline.operators.parsing import prepare_events
from ingestline.settings import (
    DEFAULT_CONTRACT,
    EVENT_COLUMNS,
    ROUTE_INVALID,
    ROUTE_LATE,
    ROUTE_ON_TIME,
    EventContract,
)
from ingestline.streaming.aggregate import start_aggregated_output
from ingestline.streaming.sinks import start_file_sink

OUTPUTS = ("raw", "invalid", "dead_letter", "aggregated")
#: A landed row may name, in this column, the only outputs that it is for.
READERS = "readers"
POLL_SECONDS = 0.2


@dataclass(frozen=True)
class JobFolders:
    """Output and checkpoint folders of one job under ``root``."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root}/outputs/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        try:
            if q.isActive:
                q.stop()
        except Exception:  # a query that already failed may refuse to stop cleanly
            pass


def raise_failure(queries: Sequence[StreamingQuery]) -> None:
    """Raise the first failure among the queries, with the query's name and the cause but without its plan."""
    for q in queries:
        failure = q.exception()
        if failure is not None:
            cause = str(failure).split("=== Streaming Query ===")[0].strip()
            raise RuntimeError(f"query {q.name} failed: {cause}") from failure


def await_queries(queries: Sequence[StreamingQuery], until_all_end: bool = True) -> None:
    """Wait until all of the queries (or one of them) end, then stop the rest and raise any failure.

    A failure of any query ends the wait at once.  Other streams of the session play no part.
    """
    try:
        while True:
            active = [q for q in queries if q.isActive]
            raise_failure(queries)
            if not active or (len(active) < len(queries) and not until_all_end):
                return
            time.sleep(POLL_SECONDS)
    finally:
        stop_all(queries)


def land_records(records: DataFrame, folders: JobFolders, keys: Sequence[str],
                 contract: EventContract = DEFAULT_CONTRACT,
                 arrival: str | None = "timestamp", value: str = "value",
                 trigger: Mapping | None = None) -> StreamingQuery:
    """Start the landing query: keys, parsed event columns, delay and route."""
    prepared = prepare_events(records, keys, contract, value=value, arrival=arrival)
    landed = prepared.select(*keys, *EVENT_COLUMNS, "delay_seconds", "route")
    return start_file_sink(landed, folders.landing, folders.checkpoint("landing"), "parquet",
                           trigger, name="landing")


def landed_stream(spark: SparkSession, folders: JobFolders, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(folders.landing)


def start_outputs(landed: DataFrame, folders: JobFolders,
                  contract: EventContract = DEFAULT_CONTRACT,
                  trigger: Mapping | None = None,
                  outputs: Sequence[str] = OUTPUTS) -> list[StreamingQuery]:
    """Start the fan-out queries over the landing stream."""
    routes = {"invalid": ROUTE_INVALID, "dead_letter": ROUTE_LATE, "aggregated": ROUTE_ON_TIME}
    started: list[StreamingQuery] = []
    try:
        for name in outputs:
            rows = landed.filter(F.array_contains(READERS, name)) if READERS in landed.columns else landed
            if name in routes:
                rows = rows.filter(F.col("route") == routes[name])
            rows = rows.select(*EVENT_COLUMNS)
            if name == "aggregated":
                started.append(start_aggregated_output(
                    rows, folders.output(name), folders.checkpoint(name), contract, trigger))
            else:
                started.append(start_file_sink(rows, folders.output(name), folders.checkpoint(name),
                                               "json", trigger, name))
    except Exception:
        stop_all(started)
        raise
    return started


def drain(queries: Sequence[StreamingQuery]) -> None:
    """Block until each query has processed everything its source offers, then stop it."""
    try:
        for q in queries:
            q.processAllAvailable()
    except Exception:
        raise_failure(queries)
        raise
    finally:
        stop_all(queries)


def landed_schema(records: DataFrame, keys: Sequence[str], contract: EventContract = DEFAULT_CONTRACT,
                  arrival: str | None = "timestamp", value: str = "value"):
    return (prepare_events(records, keys, contract, value=value, arrival=arrival)
            .select(*keys, *EVENT_COLUMNS, "delay_seconds", "route").schema)


def run_ingest_job(records: DataFrame, root: str, keys: Sequence[str] = ("partition", "offset"),
                   contract: EventContract = DEFAULT_CONTRACT, arrival: str | None = "timestamp",
                   value: str = "value", trigger: Mapping | None = None,
                   outputs: Sequence[str] = OUTPUTS, wait: bool = True) -> list[StreamingQuery]:
    """Run (or start) the whole job over a streaming DataFrame of records.

    ``records`` needs ``value`` (bytes or text), the arrival column and ``keys``.

    With ``trigger={"availableNow": True}`` the call returns once everything
    available has been written.  Otherwise the queries are started and, if
    ``wait``, the call blocks until one ends, then stops the others and raises
    any failure.
    """
    folders = JobFolders(root)
    bounded = bool(trigger) and bool(dict(trigger).get("availableNow"))
    landing = land_records(records, folders, keys, contract, arrival, value, trigger)
    if bounded:
        await_queries([landing])
    try:
        landed = landed_stream(records.sparkSession, folders,
                               landed_schema(records, keys, contract, arrival, value))
        fan_out = start_outputs(landed, folders, contract, trigger, outputs)
    except Exception:
        stop_all([landing])
        raise
    queries = [landing, *fan_out]
    if bounded:
        await_queries(fan_out)
    elif wait:
        await_queries(queries, until_all_end=False)
    return queries


def start_aggregate_from_records(records: DataFrame, folders: JobFolders, keys: Sequence[str],
                                 contract: EventContract = DEFAULT_CONTRACT,
                                 arrival: str | None = "timestamp", value: str = "value",
                                 trigger: Mapping | None = None) -> StreamingQuery:
    """The aggregated output straight from a record stream: parse, route, keep on time."""
    prepared = prepare_events(records, keys, contract, value=value, arrival=arrival)
    rows = prepared.filter(F.col("route") == ROUTE_ON_TIME).select(*EVENT_COLUMNS)
    return start_aggregated_output(rows, folders.output("aggregated"),
                                   folders.checkpoint("aggregated"), contract, trigger)
