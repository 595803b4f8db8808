"""Loading the job's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestline.sources.topic_table import RECORD_SCHEMA
from ingestline.sources.uploads import LINE_SCHEMA

TOPIC_RECORDS = "event_messages"
UPLOAD_LINES = "upload_lines"
QUERY_PROGRESS = "query_progress"
OFFSET_COMMITS = "offset_commits"
UPLOAD_COMMITS = "upload_commits"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; the topic and upload tables get their declared schemas."""
    path = table_path(folder, name)
    if name == TOPIC_RECORDS:
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    if name == UPLOAD_LINES:
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return spark.read.parquet(path)
