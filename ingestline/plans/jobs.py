"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds ``event_messages`` (Kafka records of the click-stream topics),
``upload_lines`` (lines of JSON-lines files uploaded by devices),
``query_progress`` (progress records of the streaming queries) and
``offset_commits`` (offsets the job's sinks committed in an earlier run).
Defaults follow the production job: topic ``events``, one-minute windows and a
30-second lateness threshold that also sets the stream watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestline.operators import parsing, progress, quality, routing, traffic, windows
from ingestline.operators.generate import synthetic_payloads
from ingestline.operators.nulls import inject_nulls
from ingestline.plans import watermark_replay
from ingestline.plans.backfill import backfill
from ingestline.plans.tables import (
    QUERY_PROGRESS,
    TOPIC_RECORDS,
    UPLOAD_LINES,
    load,
)
from ingestline.plans.workspace import shared_folder
from ingestline.settings import DEFAULT_CONTRACT, EventContract
from ingestline.sources.topic_table import subscribe

TOPIC = "events"
KEYS = ("partition", "offset")
UPLOAD_KEYS = ("file_path", "line_no")


# -- shared inputs -------------------------------------------------------------------------

def topic_records(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    return subscribe(load(spark, folder, TOPIC_RECORDS), topic)


def prepared_events(spark: SparkSession, folder: str,
                    contract: EventContract = DEFAULT_CONTRACT, keep_text: bool = False
                    ) -> DataFrame:
    return parsing.prepare_events(topic_records(spark, folder), KEYS, contract,
                                  keep_text=keep_text)


def prepared_uploads(spark: SparkSession, folder: str,
                     contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    return parsing.prepare_events(load(spark, folder, UPLOAD_LINES), UPLOAD_KEYS, contract,
                                  arrival="modified_at")


# -- source and parse stages ---------------------------------------------------------------

def topic_scan(spark: SparkSession, folder: str, topic: str = TOPIC,
               starting_offsets: str = "earliest", fail_on_data_loss: bool = False
               ) -> DataFrame:
    recs = subscribe(load(spark, folder, TOPIC_RECORDS), topic, starting_offsets,
                     fail_on_data_loss)
    return recs.select("partition", "offset", "timestamp")


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.decode_payload(topic_records(spark, folder), KEYS)


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    decoded = parsing.decode_payload(topic_records(spark, folder), KEYS)
    return parsing.parse_events(decoded, KEYS)


def corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.corrupt_records(parse_events(spark, folder))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.with_event_time(parse_events(spark, folder)).select(*KEYS, "event_timestamp")


def ingest_delay(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_events(spark, folder).select(*KEYS, "ingest_timestamp", "delay_seconds")


def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    timed = parsing.with_event_time(parse_events(spark, folder), keep_text=True)
    return quality.timestamp_parse_failures(timed)


def future_dated_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.future_dated_events(prepared_events(spark, folder))


# -- routing ---------------------------------------------------------------------------------

def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    return routing.valid_events(prepared_events(spark, folder)).select(*KEYS)


def invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    return routing.invalid_events(prepared_events(spark, folder)).select(*KEYS)


def on_time_events(spark: SparkSession, folder: str, threshold_seconds: int = 30) -> DataFrame:
    return routing.on_time_events(prepared_events(spark, folder), threshold_seconds).select(*KEYS)


def late_events(spark: SparkSession, folder: str, threshold_seconds: int = 30) -> DataFrame:
    return routing.late_events(prepared_events(spark, folder), threshold_seconds).select(*KEYS)


# -- quality reports -------------------------------------------------------------------------

def invalid_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_field_counts(prepared_events(spark, folder))


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delay_histogram(prepared_events(spark, folder))


def route_counts_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return quality.route_counts_by_minute(prepared_events(spark, folder))


def delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delay_quantiles(prepared_events(spark, folder))


def arrival_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.arrival_throughput(load(spark, folder, TOPIC_RECORDS))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.partition_load(load(spark, folder, TOPIC_RECORDS))


# -- windows and aggregates ------------------------------------------------------------------

def tumbling_window(spark: SparkSession, folder: str, duration: str = "1 minute") -> DataFrame:
    timed = parsing.with_event_time(parse_events(spark, folder))
    return windows.tumbling_window(timed, duration).select(*KEYS, "window")


def _aggregate(prepared: DataFrame, contract: EventContract, route: str) -> DataFrame:
    rows = prepared.filter(F.col("route") == route)
    return windows.windowed_metrics(rows, contract)


def windowed_metrics(spark: SparkSession, folder: str,
                     contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """Total, count and mean per minute, event, category and region over on-time events."""
    return _aggregate(prepared_events(spark, folder, contract), contract, "on_time")


def late_windowed_metrics(spark: SparkSession, folder: str,
                          contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """The same aggregate over the dead-lettered (valid, late) events."""
    return _aggregate(prepared_events(spark, folder, contract), contract, "late")


def windowed_metrics_five_minute(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_metrics(spark, folder, DEFAULT_CONTRACT.with_window("5 minutes", 120))


def upload_windowed_metrics(spark: SparkSession, folder: str,
                            contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    return _aggregate(prepared_uploads(spark, folder, contract), contract, "on_time")


def _arrival_batches(spark: SparkSession, folder: str, contract: EventContract) -> DataFrame:
    """Aggregation rows with their micro-batch: the arrival minute they came in."""
    from ingestline.functions.times import minute_floor

    rows = prepared_events(spark, folder, contract).filter(F.col("route") == "on_time")
    return rows.withColumn("arrival_batch", minute_floor("ingest_timestamp"))


def stream_watermark_drop(spark: SparkSession, folder: str,
                          contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """Per aggregation row: would the stream, fed one arrival minute per batch, drop it?"""
    rows = _arrival_batches(spark, folder, contract)
    return watermark_replay.mark_dropped(rows, "arrival_batch", contract).select(*KEYS, "dropped")


def watermark_drop_counts(spark: SparkSession, folder: str,
                          contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """Per arrival minute (one micro-batch): rows the watermark drops from the aggregate.

    Set against ``numRowsDroppedByWatermark`` in the progress records, or used to
    pick a lateness setting that drops less.
    """
    rows = _arrival_batches(spark, folder, contract)
    counts = watermark_replay.drops_by_batch(rows, "arrival_batch", contract)
    return counts.select(F.col("arrival_batch").alias("arrival_minute"), "watermark",
                         "aggregation_rows", "dropped_rows")


def expected_stream_windows(spark: SparkSession, folder: str,
                            contract: EventContract = DEFAULT_CONTRACT) -> DataFrame:
    """Windows the stream should emit when fed one arrival minute per micro-batch, worked out as a batch."""
    rows = _arrival_batches(spark, folder, contract)
    return watermark_replay.closed_windows(rows, "arrival_batch", contract)


# -- jobs with outputs -----------------------------------------------------------------------

def batch_backfill(spark: SparkSession, folder: str, start: str = "2026-03-02 08:00:00",
                   end: str = "2026-03-02 10:00:00", out_root: str | None = None) -> DataFrame:
    """Records per route of a range of arrival time, whose outputs are written again and replace the earlier ones."""
    root = out_root or f"{shared_folder(spark)}/backfill"
    return backfill(load(spark, folder, TOPIC_RECORDS), root, start, end)


def synthetic_events(spark: SparkSession, folder: str, topic: str = TOPIC, seed: int = 0,
                     null_probability: float = 0.05) -> DataFrame:
    """A synthetic twin of the topic: one generated payload per record, same keys and arrivals.

    Replaying it through the job measures parse and routing cost on payloads of
    known make-up, at exactly the topic's volume and arrival pattern.
    """
    envelopes = topic_records(spark, folder, topic).select("partition", "offset", "timestamp")
    return synthetic_payloads(envelopes, KEYS, "timestamp", seed, null_probability)


def inject_event_nulls(spark: SparkSession, folder: str, probability: float = 0.05,
                       seed: int = 7) -> DataFrame:
    parsed = parse_events(spark, folder).drop("timestamp", "corrupt_record")
    cols = ["user_id", "event", "product_id", "category", "region", "metadata.source"]
    return inject_nulls(parsed, cols, KEYS, probability, seed)


# -- progress reports ------------------------------------------------------------------------

def _progress(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, QUERY_PROGRESS)


def progress_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return progress.progress_metrics(_progress(spark, folder))


def lag_trend(spark: SparkSession, folder: str) -> DataFrame:
    return progress.lag_trend(_progress(spark, folder))


def lag_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return progress.lag_alerts(_progress(spark, folder))


def progress_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return progress.progress_run_summary(_progress(spark, folder))


def streaming_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    return progress.streaming_run_stats(_progress(spark, folder))


def falling_behind_batches(spark: SparkSession, folder: str) -> DataFrame:
    return progress.falling_behind_batches(_progress(spark, folder))


def batch_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return progress.batch_duration_quantiles(_progress(spark, folder))


