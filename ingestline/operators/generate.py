"""Synthetic click-stream events for load and validation runs.

Each row gets one JSON payload in the wire schema: UUID-shaped user and
product ids, an event, category, region and source drawn uniformly, a value
from 1 to 1500, and the row's arrival instant cut to the whole second as its
timestamp text, the way a producer stamps the current UTC second.  The
optional fields are nulled independently with ``null_probability`` (5% by
default); ``value`` and ``timestamp`` are never null.

Every draw is a hash of (seed, field, row key), so a payload does not depend on
how Spark splits the work, and generation is one narrow projection: no
shuffle, no Python, any number of rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ingestline.operators.nulls import inject_nulls

# The values a producer draws each categorical field from.
EVENTS = ("click", "view", "purchase")
CATEGORIES = ("electronics", "clothing", "books")
REGIONS = ("us-east-1", "us-west-2", "eu-central-1")
SOURCES = ("web", "mobile")
# Inclusive range of the measure.
VALUE_RANGE = (1, 1500)
# The fields a producer may leave null.
NULLABLE_FIELDS = ("user_id", "event", "product_id", "category", "region", "metadata.source")

_WIRE_TIME = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _key_hash(seed: int, name: str, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(name), *[F.col(k) for k in keys])


def uuid_like(seed: int, name: str, keys: Sequence[str]) -> Column:
    """A version-4-shaped UUID string drawn from the seed, a field name and the row key."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(name),
                          *[F.col(k).cast("string") for k in keys]))
    variant = F.substring(F.lit("89ab"), F.pmod(F.conv(F.substring(h, 17, 1), 16, 10)
                                                .cast("int"), F.lit(4)) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def uniform_choice(options: Sequence[str], seed: int, name: str, keys: Sequence[str]) -> Column:
    """One of ``options``, each equally likely, drawn from the row key."""
    pick = F.pmod(_key_hash(seed, name, keys), F.lit(len(options))).cast("int")
    return F.element_at(F.array(*[F.lit(o) for o in options]), pick + 1)


def uniform_int(lo: int, hi: int, seed: int, name: str, keys: Sequence[str]) -> Column:
    """An integer in ``[lo, hi]``, each equally likely, drawn from the row key."""
    return (F.pmod(_key_hash(seed, name, keys), F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def wire_time_text(arrival: Column) -> Column:
    """The instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(arrival, F.current_timezone()), _WIRE_TIME)


def synthetic_payloads(rows: DataFrame, keys: Sequence[str], arrival: str = "timestamp",
                       seed: int = 0, null_probability: float = 0.05,
                       payload: str = "value") -> DataFrame:
    """Add a JSON ``payload`` column (default ``value``) to each row.

    ``keys`` identify a row (equal keys give equal payloads); ``arrival`` is the
    instant the event is stamped with.  Null fields are written as JSON
    ``null``, as a producer serialising a dictionary does.
    """
    fields = rows.select(
        "*",
        wire_time_text(F.col(arrival)).alias("_timestamp"),
        uuid_like(seed, "user_id", keys).alias("_user_id"),
        uniform_choice(EVENTS, seed, "event", keys).alias("_event"),
        uniform_int(*VALUE_RANGE, seed, "value", keys).alias("_value"),
        uuid_like(seed, "product_id", keys).alias("_product_id"),
        uniform_choice(CATEGORIES, seed, "category", keys).alias("_category"),
        uniform_choice(REGIONS, seed, "region", keys).alias("_region"),
        F.struct(uniform_choice(SOURCES, seed, "source", keys).alias("source")).alias("_metadata"),
    )
    nullable = [f"_{name}" for name in NULLABLE_FIELDS]
    fields = inject_nulls(fields, nullable, keys, null_probability, seed)
    wire = F.struct(
        F.col("_timestamp").alias("timestamp"),
        F.col("_user_id").alias("user_id"),
        F.col("_event").alias("event"),
        F.col("_value").alias("value"),
        F.col("_product_id").alias("product_id"),
        F.col("_category").alias("category"),
        F.col("_region").alias("region"),
        F.col("_metadata").alias("metadata"),
    )
    helpers = ["_timestamp", "_user_id", "_event", "_value", "_product_id", "_category",
               "_region", "_metadata"]
    return (fields.withColumn(payload, F.to_json(wire, {"ignoreNullFields": "false"}))
            .drop(*helpers))


def generate_events(spark: SparkSession, count: int, start: str,
                    events_per_second: float = 10.0, seed: int = 0,
                    partitions: int | None = None, null_probability: float = 0.05
                    ) -> DataFrame:
    """``count`` events as ``id``, arrival ``timestamp`` and JSON ``value``.

    Event ``i`` arrives ``i / events_per_second`` seconds after ``start`` (a
    timestamp literal in the session time zone).  Rows come from
    ``spark.range`` split over ``partitions`` tasks (Spark's default
    parallelism if not given), so the work spreads over the cluster.
    """
    ids = spark.range(0, int(count), numPartitions=partitions)
    offset_us = (F.col("id") * F.lit(1_000_000.0 / float(events_per_second))).cast("long")
    arrivals = ids.withColumn(
        "timestamp",
        F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit(start))) + offset_us),
    )
    return synthetic_payloads(arrivals, ["id"], "timestamp", seed, null_probability)


def generate_event_stream(spark: SparkSession, rows_per_second: int, seed: int = 0,
                          null_probability: float = 0.05) -> DataFrame:
    """An unbounded stream of events from the ``rate`` source.

    Columns: ``id`` (the rate source's running count), arrival ``timestamp``
    and JSON ``value``; feed it to the ingest job to measure sustained rates.
    """
    ticks = (spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second))
             .load().withColumnRenamed("value", "id"))
    return synthetic_payloads(ticks, ["id"], "timestamp", seed, null_probability)
