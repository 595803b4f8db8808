"""The options that decide what is read from a Kafka topic.  No broker is needed."""

from __future__ import annotations

from ingestline.sources.kafka import KafkaSettings, read_kafka_batch, read_kafka_stream


class Reader:
    """Stands in for a session and its readers, and keeps what it is asked for."""

    def __init__(self):
        self.asked = {}

    @property
    def read(self):
        return self

    readStream = read

    def format(self, name):
        self.asked["format"] = name
        return self

    def option(self, name, value):
        self.asked[name] = value
        return self

    def load(self):
        return self.asked


def test_lost_offsets_are_tolerated_unless_asked_otherwise():
    asked = read_kafka_stream(Reader())
    assert asked == {"format": "kafka", "kafka.bootstrap.servers": "localhost:9092", "subscribe": "events", "startingOffsets": "earliest", "failOnDataLoss": "false"}


def test_start_and_intake_cap_are_passed_on_and_a_batch_has_an_end_instead():
    settings = KafkaSettings("broker-7:9093", "clicks", '{"clicks": {"0": 5}}', max_offsets_per_trigger=1000, fail_on_data_loss=True)
    stream, batch = read_kafka_stream(Reader(), settings), read_kafka_batch(Reader(), settings)
    assert stream["maxOffsetsPerTrigger"] == "1000" and stream["failOnDataLoss"] == "true" and stream["startingOffsets"] == '{"clicks": {"0": 5}}'
    assert "maxOffsetsPerTrigger" not in batch and batch["endingOffsets"] == "latest" and batch["subscribe"] == "clicks"
