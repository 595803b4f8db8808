"""Restart the ingest job from what an earlier run had committed, without that run's checkpoints.

As long as a job keeps its root folder, every query restarts from its own checkpoint and nothing here
is needed.  When the checkpoints are lost, or the job moves to other storage, the log of commits still says
how far each output had come.  The first start under a new root stores those positions there and reads on from
them.  Later starts under the same root use the stored positions and the new checkpoints, so a
record is neither lost nor written again.

Only an aggregate's own checkpoint holds its open windows: one that was open at the stop comes in two parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from ingestline.settings import DEFAULT_CONTRACT, EventContract
from ingestline.sources.versions import current_version, replace_table
from ingestline.streaming.job import OUTPUTS, READERS, JobFolders, run_ingest_job

ONCE = {"availableNow": True}
#: One row per topic partition; a table beyond this is not broadcast.
BROADCAST_ROWS = 500_000


def _first_positions(positions: DataFrame, path: str) -> DataFrame:
    """The positions that the first start under this path stored."""
    folder = current_version(positions.sparkSession, path)
    return positions.sparkSession.read.parquet(folder) if folder else replace_table(positions, path)


def restart_from_offsets(records: DataFrame, positions: DataFrame, root: str, contract: EventContract = DEFAULT_CONTRACT,
                         trigger: Mapping = ONCE, outputs: Sequence[str] = OUTPUTS) -> JobFolders:
    """Run the job so that each output reads on from its own offset in each topic partition.

    ``records`` is a stream of Kafka records and ``positions`` has ``sink``, ``topic``, ``partition`` and ``resume_offset``.
    A partition without a position is read from its start.  Each record is parsed once; the landing table names the outputs that need it.
    """
    by_partition = positions.groupBy("topic", "partition").agg(
        F.map_from_entries(F.collect_list(F.struct("sink", "resume_offset"))).alias("starts"))
    starts = _first_positions(by_partition, f"{root}/positions")
    starts = F.broadcast(starts) if starts.count() <= BROADCAST_ROWS else starts
    needed = F.filter(F.array(*map(F.lit, outputs)), lambda name: F.col("offset") >= F.coalesce(F.try_element_at("starts", name), F.lit(0)))
    unread = records.join(starts, ["topic", "partition"], "left").withColumn(READERS, needed).where(F.size(READERS) > 0)
    run_ingest_job(unread, root, ("topic", "partition", "offset", READERS), contract, trigger=trigger, outputs=outputs)
    return JobFolders(root)


def restart_from_files(lines: DataFrame, committed: DataFrame, root: str, contract: EventContract = DEFAULT_CONTRACT,
                       trigger: Mapping = ONCE, outputs: Sequence[str] = OUTPUTS) -> JobFolders:
    """Run the job over uploaded lines without those of the files in ``committed`` (``file_path``), whatever their times."""
    done = _first_positions(committed.select("file_path").distinct(), f"{root}/positions")
    run_ingest_job(lines.join(done, "file_path", "left_anti"), root, ("file_path", "line_no"), contract, "modified_at", trigger=trigger, outputs=outputs)
    return JobFolders(root)
