"""Kafka readers.

These build the Spark Kafka source with the job's options.  The connector jar
(``spark-sql-kafka-0-10``) must be on the classpath, e.g. through
``spark.jars.packages`` at submit time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class KafkaSettings:
    """Where and how to read the topic.

    ``fail_on_data_loss`` false (the default) means a partition whose requested
    offsets were already removed is read from its first retained offset instead
    of failing the query.
    """

    bootstrap_servers: str = "localhost:9092"
    topic: str = "events"
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    fail_on_data_loss: bool = False

    def options(self, streaming: bool = True) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if streaming and self.max_offsets_per_trigger is not None:
            opts["maxOffsetsPerTrigger"] = str(int(self.max_offsets_per_trigger))
        return opts


def read_kafka_stream(spark: SparkSession, settings: KafkaSettings = KafkaSettings()) -> DataFrame:
    """Streaming DataFrame in the Kafka source schema (key, value, topic, partition, ...)."""
    reader = spark.readStream.format("kafka")
    for k, v in settings.options(streaming=True).items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka_batch(spark: SparkSession, settings: KafkaSettings = KafkaSettings(),
                     ending_offsets: str = "latest") -> DataFrame:
    """Bounded read of the topic between the starting and ending offsets."""
    reader = spark.read.format("kafka")
    for k, v in settings.options(streaming=False).items():
        reader = reader.option(k, v)
    return reader.option("endingOffsets", ending_offsets).load()
