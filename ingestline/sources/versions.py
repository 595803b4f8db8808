"""Output folders that a rerun replaces, without ever removing what readers may be using.

Every run writes a complete new version beside the earlier ones and then adds one row to a small
table of versions.  Readers take the newest row, so a run that fails halfway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def new_version(path: str) -> str:
    """A folder for the outputs of this run; nobody reads it before it is committed."""
    return f"{path.rstrip('/')}/data/{uuid.uuid4().hex}"


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("number long, folder string").parquet(f"{path.rstrip('/')}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of all committed versions, oldest first: one for each run."""
    versions = _versions(spark, path)
    return [row["folder"] for row in versions.orderBy("number", "folder").collect()] if versions else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest committed version, if there is one."""
    folders = committed_versions(spark, path)
    return folders[-1] if folders else None


def commit_version(spark: SparkSession, path: str, folder: str) -> None:
    """Make a complete version the current one."""
    versions = _versions(spark, path)
    number = (versions.agg(F.max("number")).first()[0] or 0) + 1 if versions else 1
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/versions")


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table as the new version of the one at ``path``, and read it back."""
    folder = new_version(path)
    table.write.parquet(folder)
    commit_version(table.sparkSession, path, folder)
    return table.sparkSession.read.parquet(folder)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no version of {path} was ever committed")
    return spark.read.parquet(folder)
