"""Structured Streaming: sinks, the four-output ingest job and stateful monitors."""
