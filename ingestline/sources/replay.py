"""Replay a stored table as a stream, one segment per micro-batch.

A topic export (or an upload table) is written once as a *segment log*: a
Parquet folder partitioned by an integer ``segment`` column that fixes which
micro-batch each row belongs to.  The ``segment_log`` stream source then serves
the segments in ascending order, a fixed number per trigger, so a replay has
the micro-batch boundaries the caller chose:

* ``arrival_minute_segments``: one segment per arrival minute, as a stream that
  polls its source once a minute sees the data;
* ``offset_cap_segments``: at most ``cap`` records per segment, split across a
  topic's partitions in proportion to their offset ranges, as Kafka's
  ``maxOffsetsPerTrigger`` does; offsets never go back within a partition.

Rows are read on the executors, one task per Parquet file of the planned
segments, as Arrow batches.  The reader keeps the last segment it read in a
small position file next to the query's checkpoint, so a restarted query
continues after the batches already in its checkpoint.  The position moves only
when Spark reads a batch, which it does after logging it, so a restart repeats
the logged batch and never joins two segments into one.
"""

from __future__ import annotations

import json
import sys
from bisect import bisect_right
from dataclasses import dataclass
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SEGMENT = "segment"
SOURCE_NAME = "segment_log"
#: A file is read by one task, so this bounds what a task reads of a large segment.
RECORDS_PER_FILE = 1_000_000


def ship_by_value(module_name: str) -> None:
    """Send a module's code to the Python workers with the function that uses it.

    Workers then need only PySpark and PyArrow, not this package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# -- writing a segment log -------------------------------------------------------------------

def arrival_minute_segments(arrival: str = "timestamp") -> Column:
    """Segment number = the arrival instant's minute since the epoch."""
    return F.floor(F.unix_seconds(F.col(arrival)) / F.lit(60)).cast("long")


def offset_cap_segments(records: DataFrame, cap: int,
                        group: Sequence[str] = ("topic", "partition"),
                        offset: str = "offset") -> DataFrame:
    """Add ``segment`` so that no segment holds more than ``cap`` records.

    Each partition p gets a share ``c_p = 1 + floor((cap - P) * span_p / span)``
    of the cap (P partitions, ``span_p`` its offset range), so the shares sum
    to at most ``cap``; a record's segment is ``(offset - first_p) div c_p``.
    With more partitions than the cap, partitions take turns, one record each.
    Only a per-partition summary (one row per partition) is computed and
    broadcast, so no partition's records gather in one task.
    """
    keys = list(group)
    bounds = records.groupBy(*keys).agg(
        F.min(offset).alias("_first"), (F.max(offset) - F.min(offset) + 1).alias("_span")
    )
    parts = bounds.count()
    turns = max(1, -(-parts // cap))
    total = F.sum("_span").over(Window.partitionBy())
    share = (F.lit(1) + F.floor(F.lit(max(0, cap - parts)) * F.col("_span") / total)).cast("long")
    turn = (F.row_number().over(Window.orderBy(*keys)) - 1) % turns
    shares = bounds.select(*keys, "_first", share.alias("_share"), turn.alias("_turn"))
    step = F.floor((F.col(offset) - F.col("_first")) / F.col("_share")).cast("long")
    return (records.join(F.broadcast(shares), keys)
            .withColumn(SEGMENT, step * turns + F.col("_turn")).drop("_first", "_share", "_turn"))


def write_segment_log(frame: DataFrame, path: str, segment: Column | None = None,
                      mode: str = "errorifexists", logs: Sequence[str] = ()) -> None:
    """Write ``frame`` as a segment log (``segment`` given, or already a column).

    Rows are dealt by segment and rebalanced by size, so each segment lands in few
    files while a very large one is split across tasks.  ``frame`` is worked out once.
    ``mode="append"`` may only add segments after those that are there.  Each value of the columns ``logs``
    gets a log of its own, in a folder like ``path/column=value``.
    """
    out = frame if segment is None else frame.withColumn(SEGMENT, segment.cast("long"))
    (out.hint("rebalance", F.col(SEGMENT)).write.mode(mode)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).partitionBy(*logs, SEGMENT).parquet(path))


# -- the stream source -----------------------------------------------------------------------

class _FilePart(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


def _fs_and_path(uri: str):
    from pyarrow import fs

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _uri(base: str, relative: str) -> str:
    return f"{base.rstrip('/')}/{relative}"


class _SegmentLogReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.base = options["path"].rstrip("/")
        self.position = options.get("positionfile") or options.get("positionFile")
        self.step = int(options.get("segmentspertrigger", options.get("segmentsPerTrigger", 1)))
        self.columns = [f.name for f in schema.fields]
        self.schema = schema
        self.last: int | None = None
        self.listed: list[int] = []

    # segment listing and position file, on the driver
    def _segments(self) -> list[int]:
        from pyarrow import fs

        filesystem, root = _fs_and_path(self.base)
        found = []
        for info in filesystem.get_file_info(fs.FileSelector(root)):
            name = info.base_name
            if info.type == fs.FileType.Directory and name.startswith(f"{SEGMENT}="):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def _load_position(self) -> int | None:
        if not self.position:
            return None
        filesystem, p = _fs_and_path(self.position)
        from pyarrow import fs

        if filesystem.get_file_info(p).type != fs.FileType.File:
            return None
        with filesystem.open_input_stream(p) as f:
            return int(json.loads(f.read().decode())["segment"])

    def _save_position(self, segment: int) -> None:
        if not self.position:
            return
        filesystem, p = _fs_and_path(self.position)
        parent = p.rsplit("/", 1)[0]
        filesystem.create_dir(parent, recursive=True)
        with filesystem.open_output_stream(p) as f:
            f.write(json.dumps({"segment": int(segment)}).encode())

    def initialOffset(self) -> dict:
        return {SEGMENT: -1}

    def latestOffset(self) -> dict:
        if self.last is None:
            saved = self._load_position()
            self.last = -1 if saved is None else saved
        if not self.listed or self.listed[-1] <= self.last:  # all that was listed is read
            self.listed = self._segments()
        at = bisect_right(self.listed, self.last)
        ahead = self.listed[at : at + self.step]
        return {SEGMENT: ahead[-1] if ahead else self.last}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        from pyarrow import fs

        lo, hi = int(start[SEGMENT]), int(end[SEGMENT])
        if hi != self.last:
            self.last = hi
            self._save_position(hi)
        filesystem, root = _fs_and_path(self.base)
        parts: list[InputPartition] = []
        if not self.listed or self.listed[-1] < hi:  # a restart repeats a batch before it looks for new ones
            self.listed = self._segments()
        for s in self.listed[bisect_right(self.listed, lo) : bisect_right(self.listed, hi)]:
            sel = fs.FileSelector(f"{root}/{SEGMENT}={s}", allow_not_found=True)
            for info in filesystem.get_file_info(sel):
                if info.type == fs.FileType.File and info.base_name.endswith(".parquet"):
                    parts.append(_FilePart(_uri(self.base, f"{SEGMENT}={s}/{info.base_name}")))
        return parts

    def read(self, partition: _FilePart) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        filesystem, p = _fs_and_path(partition.path)
        target = to_arrow_schema(self.schema)
        with pq.ParquetFile(p, filesystem=filesystem) as file:
            for batch in file.iter_batches(columns=self.columns):
                yield from pa.Table.from_batches([batch]).select(self.columns).cast(target).to_batches()

    def commit(self, end: dict) -> None:
        return None


class SegmentLogSource(DataSource):
    """``spark.readStream.format("segment_log").schema(s).option("path", folder)``.

    Options: ``path`` (the segment log), ``positionFile`` (where the reader
    keeps its position; give each query its own), ``segmentsPerTrigger``.
    """

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        raise ValueError("the segment_log source needs an explicit schema")

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return _SegmentLogReader(dict(self.options), schema)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme: one without is on the cluster's default storage, as for Spark's own readers."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def stream_segment_log(spark: SparkSession, path: str, schema: T.StructType,
                       position_file: str, segments_per_trigger: int = 1) -> DataFrame:
    """The segment log as a streaming DataFrame with ``schema`` (``segment`` not included)."""
    ship_by_value(__name__)
    spark.dataSource.register(SegmentLogSource)
    path, position_file = qualified(spark, path), qualified(spark, position_file)
    return (spark.readStream.format(SOURCE_NAME).schema(schema)
            .option("path", path).option("positionFile", position_file)
            .option("segmentsPerTrigger", str(int(segments_per_trigger))).load())


@dataclass(frozen=True)
class Replay:
    """A segment log and the folder of the run that replays it."""

    spark: SparkSession
    log: str
    root: str
    schema: object

    def stream(self, reader: str, segments_per_trigger: int = 1) -> DataFrame:
        """A stream of the log for one query; ``reader`` names its position file."""
        return stream_segment_log(self.spark, self.log, self.schema,
                                  f"{self.root}/positions/{reader}.json", segments_per_trigger)
