"""What producers really send: every JSON key and value type, whether declared or not.

Payloads are read without a schema, as Spark's VARIANT type, so keys that the
declared schema leaves out or nulls show up with the time they came and went.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ingestline.functions.json_event import is_one_value
from ingestline.functions.payload import payload_text
from ingestline.settings import WIRE_SCHEMA

DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_key_wins(spark: SparkSession) -> Iterator[None]:
    """Inside this block a repeated key takes its last value instead of spoiling the payload."""
    before = spark.conf.get(DUPLICATE_KEYS, None)
    spark.conf.set(DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.unset(DUPLICATE_KEYS) if before is None else spark.conf.set(DUPLICATE_KEYS, before)


def json_type(value: Column) -> Column:
    """The JSON name of a VARIANT's type."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(name == "VOID", "null").when(name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(name))
            .otherwise("number"))


def _keys(rows: DataFrame, document: str, nested: bool) -> DataFrame:
    """One row per key of an object; arrays, scalars and nulls have none."""
    pairs = rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col(document).outer())).where("key is not null")
    return pairs.select(F.lit(nested).alias("in_metadata"), F.col("key").alias("json_key"), "value", "timestamp")


def key_types(records: DataFrame, path: str, schema: T.StructType = WIRE_SCHEMA, nested: str = "metadata") -> DataFrame:
    """Records per key and JSON type, for the keys of each payload and of its ``nested`` object.

    ``records`` has ``value`` (bytes or text) and ``timestamp``.  Payloads that are not one JSON
    object are left out.  The report has a row per key and type and is written to ``path``.
    """
    texts = records.select("timestamp", payload_text("value").alias("payload")).where(is_one_value("payload"))
    with last_key_wins(records.sparkSession):  # read when the column is resolved, and in the tasks
        _report(texts.select("timestamp", F.try_parse_json("payload").alias("document")), schema, nested).write.parquet(path)
    return records.sparkSession.read.parquet(path)


def _report(documents: DataFrame, schema: T.StructType, nested: str) -> DataFrame:
    outer = _keys(documents, "document", False)
    inner = _keys(outer.where(F.col("json_key") == nested).select("timestamp", F.col("value").alias("object")), "object", True)
    declared = {False: schema.fieldNames(), True: schema[nested].dataType.fieldNames()}
    known = F.when(F.col("in_metadata"), F.col("json_key").isin(declared[True])).otherwise(F.col("json_key").isin(declared[False]))
    return (outer.union(inner).groupBy("in_metadata", "json_key", json_type(F.col("value")).alias("json_type"))
              .agg(F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
              .select("in_metadata", "json_key", "json_type", known.alias("declared"), "records", "first_seen", "last_seen"))
