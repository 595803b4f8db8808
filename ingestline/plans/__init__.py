"""Batch jobs over a folder of tables, and the micro-batch watermark model."""
