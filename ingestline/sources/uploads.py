"""JSON-lines files uploaded by devices.

Each landed file becomes one row per line: ``file_path, modified_at, line_no,
value``.  ``modified_at`` (the landing time) is the ingest clock of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ingestline.sources.topic_table import stream_parquet

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


def _split_lines(files: DataFrame) -> DataFrame:
    """Whole-file rows -> one row per line, numbered from 1.

    A final newline ends the last line rather than starting an empty one; empty
    lines in the middle are kept (and later judged invalid).
    """
    parts = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(
        F.col("value").endswith("\n"), F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    ).otherwise(parts)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.posexplode(trimmed).alias("pos", "value"),
    ).select("file_path", "modified_at", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of every landed file in ``folder``."""
    return _split_lines(spark.read.option("wholetext", True).text(folder))


def stream_upload_files(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over ``folder``: each new file is read once, whole, then split."""
    reader = spark.readStream.option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _split_lines(reader.text(folder))


def stream_upload_lines(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of an already line-split upload table (Parquet with ``LINE_SCHEMA``)."""
    return stream_parquet(spark, path, LINE_SCHEMA, max_files_per_trigger)
