"""Restart positions of the job's sinks from their committed offsets."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ingestline.sources.topic_table import DataLossError

SINKS = ("raw", "invalid", "dead_letter", "aggregated")


def resume_offsets(records: DataFrame, commits: DataFrame, sinks: Sequence[str] = SINKS,
                   fail_on_data_loss: bool = False) -> DataFrame:
    """Per sink, topic and partition: the offset a restart reads from.

    That is the end offset of the sink's latest commit for the partition (latest
    ``committed_at``, ties to the larger offset).  With no commit, or one outside the
    retained range [first, last + 1], the sink restarts at the first retained offset.
    ``fail_on_data_loss`` makes a commit below that range an error instead.
    """
    bounds = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    latest = commits.groupBy("sink", "topic", "partition").agg(
        F.max_by("end_offset", F.struct("committed_at", "end_offset")).alias("committed")
    )
    grid = bounds.select(
        F.explode(F.array(*[F.lit(s) for s in sinks])).alias("sink"), "topic", "partition",
        "first_offset", "last_offset",
    )
    joined = grid.join(latest, ["sink", "topic", "partition"], "left")
    if fail_on_data_loss:
        lost = joined.filter("committed < first_offset").first()
        if lost:
            raise DataLossError(f"{lost['sink']} had read {lost['topic']}-{lost['partition']} up to {lost['committed']}, "
                                f"but records below {lost['first_offset']} were removed")
    retained = F.col("committed").between(F.col("first_offset"), F.col("last_offset") + 1)
    return joined.select("sink", "topic", "partition",
                         F.when(retained, F.col("committed")).otherwise(F.col("first_offset")).alias("resume_offset"))


def starting_offsets_json(resumes: DataFrame, sink: str) -> str:
    """Kafka ``startingOffsets`` JSON for one sink, from ``resume_offsets`` output.

    The table has one row per topic partition, so collecting it is bounded by
    the partition count, not by the data.
    """
    rows = resumes.filter(F.col("sink") == sink).select(
        "topic", "partition", "resume_offset"
    ).collect()
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["resume_offset"])
    return json.dumps(out, sort_keys=True)
