"""Event ingestion and windowed analytics on Spark.

The library turns Kafka-shaped records (or JSON-lines uploads) carrying JSON
click-stream events into parsed, validated and routed rows, and aggregates the
on-time rows into event-time tumbling windows.  Every transform is a plain
``DataFrame -> DataFrame`` function that works on batch tables and on streams.

Subpackages:

* ``functions``  column expressions (payload decode, JSON parse, event time, delay)
* ``sources``    Kafka stream/batch readers, Kafka-export tables, uploaded files
* ``operators``  parse, validate, route, aggregate, quality and progress reports
* ``streaming``  sinks, the four-output streaming job, stateful lag alerts
* ``plans``      batch jobs over a table folder (backfill, watermark model, reports)
"""

from ingestline.settings import EventContract, DEFAULT_CONTRACT

__all__ = ["EventContract", "DEFAULT_CONTRACT"]
