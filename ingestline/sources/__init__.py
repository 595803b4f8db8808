"""Record sources: Kafka, Kafka-export tables and device-uploaded JSON-lines files."""
