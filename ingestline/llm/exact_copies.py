"""Exact deduplication as a stream with keyed state on disk.

The digests of all texts stream into a running aggregate that never expires.  Its state, kept by
RocksDB on the executors' disks and in the checkpoint, holds for each digest the id of the row that
stays, which also locates the content, and the number of rows.  Each micro-batch is combined
before the shuffle, so a text that fills a third of all rows sends one row per task.
Equal digests are then confirmed on the full bytes; a text whose digest no other row has is left out
before that shuffle.  A state folder that is kept lets later deliveries be compared with all earlier
ones without reading their documents again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ingestline.plans.workspace import run_folder
from ingestline.sources.versions import commit_version, committed_versions

#: State on the executors' disks; files are not allocated ahead, as there is one store per partition.
#: A store is closed with its task: left open, the stores of all partitions would hold memory long after the query.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _with_settings(spark: SparkSession, settings: dict[str, str], run):
    """Run with these session settings, and put the session's own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return run()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _with_disk_state(spark: SparkSession, start):
    """Start a query whose state lives on disk, whatever the session's own store is."""
    return _with_settings(spark, STATE_SETTINGS, start)


def _filter_before_shuffle(keys: int) -> dict[str, str]:
    """Settings that let Spark drop rows before a join's shuffle, with a Bloom filter of the other side's ``keys``.

    By default Spark does so only for some sizes of the two sides.  The filter has a byte for each key, up to Spark's
    limit of 8 MB; with more keys it lets more rows through, which the join then drops.
    """
    name = "spark.sql.optimizer.runtime.bloomFilter"
    return {f"{name}.enabled": "true", f"{name}.applicationSideScanSizeThreshold": "0", f"{name}.creationSideThreshold": "1p",
            f"{name}.expectedNumItems": str(keys), f"{name}.maxNumItems": str(keys), f"{name}.numBits": str(8 * keys)}


def find_exact_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", digest=text_digest,
                      state: str | None = None, delivery: str = "all") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Texts are equal when identical; a null text counts as empty.  The row with the largest id
    stays.  Rows that share both id and text are one document with several rows: each has the same
    answer.  A null id never stays unless all ids of its group are null; then ``kept`` is null-safe true.
    ``digest`` may be any function of the text: texts that only share a digest are told apart.

    ``state`` is a folder on shared storage that outlives the call.  With it, ``docs`` is one ``delivery`` of many, and is compared
    with all earlier ones too: ``keep_id`` and ``group_size`` cover every delivery so far, and an earlier document gives way to a
    larger id.  Give each delivery a name of its own.  A call that failed is repeated with the same name and rows, and counts once.
    """
    spark = docs.sparkSession
    folder = state.rstrip("/") if state else run_folder(spark, "exact-copies")
    value = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), value.alias("text"), digest(value).alias("digest"))
    # Each task sends a text once, however many copies it has.
    contents = texts.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))

    # What a failed call left behind is never committed, so nobody reads it.
    landed = committed_versions(spark, f"{folder}/deliveries") if state else []
    attempt = next((name for name in landed if name.rpartition("/")[0] == delivery), None)
    if attempt is None:
        attempt = f"{delivery}/{uuid.uuid4().hex}"
        texts.select("doc_id", "digest", F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{folder}/digests")
        if state:
            contents.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{folder}/contents")
            commit_version(spark, f"{folder}/deliveries", attempt)
        landed = [*landed, attempt]
    arrived = F.col("attempt").isin(landed)
    digests = spark.read.parquet(f"{folder}/digests")

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch_id}")

    stream = (spark.readStream.schema(digests.schema).parquet(f"{folder}/digests").where(arrived)
              .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    query = _with_disk_state(spark, lambda: stream.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
                          .option("checkpointLocation", f"{folder}/state").start())
    query.awaitTermination()
    # Every batch repeats the groups it changed; both values only rise.
    saved = spark.read.schema(f"digest binary, keep_id {dict(digests.dtypes)['doc_id']}, group_size long, batch int").parquet(f"{folder}/groups")
    groups = saved.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    here = digests.where(F.col("attempt") == attempt).drop("attempt")
    found = here.join(groups, "digest")

    if state:
        contents = (spark.read.parquet(f"{folder}/contents").where(arrived).join(here, "digest", "left_semi")
                    .groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    # Different texts can clash only where several rows share a digest.
    shared = saved.where("group_size > 1").select("digest")
    clashes = (contents.join(shared, "digest", "left_semi")
               .groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"))
    n_shared = shared.count()
    if n_shared and not _with_settings(spark, _filter_before_shuffle(n_shared), clashes.isEmpty):
        apart = texts.join(clashes, "digest", "left_semi").join(contents, ["digest", "text"]).drop("text")
        found = found.join(clashes, "digest", "left_anti").unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    kept = find_exact_copies(docs, doc_id=doc_id, text=text).where("kept").select(F.col("doc_id").alias("kept_id"), "digest")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), text_digest(F.coalesce(F.col(text), F.lit(""))).alias("digest"))
    stay = rows.join(kept, rows["id"].eqNullSafe(kept["kept_id"]) & (rows["digest"] == kept["digest"]), "left_semi")
    return stay.dropDuplicates(["id", "digest"]).select("row.*")
