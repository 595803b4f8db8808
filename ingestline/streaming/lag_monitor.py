"""Live rising-lag alerts from a stream of progress records.

Per query id, the state holds only the last record's ordering key and lag, so
the state size is one row per query however long the history.  Within a
micro-batch, a query's new records are de-duplicated and ordered by batch id,
batch start time and run id, then each is compared with its predecessor (the
state's last record for the first one).  A record that sorts at or before the
last one already seen is a logged copy and emits nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ingestline.functions.times import iso_instant
from ingestline.operators.progress import consumer_lag
from ingestline.sources.replay import ship_by_value

ALERT_SCHEMA = "query_id string, run_id string, batch_id long, change double, lag double"
STATE_SCHEMA = "batch_id long, started_us long, ts string, run_id string, lag double"

_ORDER = ["batch_id", "started_us", "timestamp", "run_id"]


def progress_order() -> list[Column]:
    """The order in which a query's progress records must reach the stream."""
    return [F.col("batchId"), F.unix_micros(iso_instant("timestamp")), F.col("timestamp"), F.col("runId")]


def _key(batch_id, started_us, ts, run_id) -> tuple:
    # Nulls sort first, as in the batch report's window ordering.
    return (
        (batch_id is not None, batch_id if batch_id is not None else 0),
        (started_us is not None, started_us if started_us is not None else 0),
        (ts is not None, ts or ""),
        (run_id is not None, run_id or ""),
    )


def _alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
            ) -> Iterator[pd.DataFrame]:
    recs = pd.concat(list(batches), ignore_index=True)
    recs = recs.drop_duplicates(subset=["run_id", "batch_id"])
    recs = recs.sort_values(_ORDER, na_position="first", kind="stable")
    last = state.get if state.exists else None
    last_key = _key(last[0], last[1], last[2], last[3]) if last else None
    prev_lag = last[4] if last else None
    out = []
    for r in recs.itertuples(index=False):
        started = None if pd.isna(r.started_us) else int(r.started_us)
        k = _key(int(r.batch_id), started, r.timestamp, r.run_id)
        if last_key is not None and k <= last_key:
            continue
        lag = float(r.lag)
        if prev_lag is not None and lag - prev_lag > 0:
            out.append((key[0], r.run_id, int(r.batch_id), lag - prev_lag, lag))
        prev_lag, last_key = lag, k
        last = (int(r.batch_id), started, r.timestamp, r.run_id, lag)
    if last is not None:
        state.update(last)
    yield pd.DataFrame(out, columns=["query_id", "run_id", "batch_id", "change", "lag"])


def lag_alert_stream(progress: DataFrame) -> DataFrame:
    """Streaming alerts: one row per record whose lag rose since the query's previous one."""
    ship_by_value(__name__)
    recs = progress.select(
        F.col("id").alias("query_id"),
        F.col("runId").alias("run_id"),
        F.col("batchId").alias("batch_id"),
        "timestamp",
        F.unix_micros(iso_instant("timestamp")).alias("started_us"),
        consumer_lag().alias("lag"),
    )
    return recs.groupBy("query_id").applyInPandasWithState(
        _alerts, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
