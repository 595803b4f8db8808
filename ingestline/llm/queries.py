"""Each operator applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ingestline.llm.benchmark_overlap import find_overlap
from ingestline.llm.byte_bpe import Tokenizer
from ingestline.llm.centroids import cluster_vectors
from ingestline.llm.exact_copies import find_exact_copies
from ingestline.llm.language import identify_language
from ingestline.llm.near_copies import find_near_copies
from ingestline.llm.near_vectors import link_near_vectors
from ingestline.llm.page_text import extract_text
from ingestline.llm.repeats import remove_repeats
from ingestline.llm.sharding import assign_shards
from ingestline.llm.warc import read_archives, write_archives
from ingestline.plans.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and which items."""
    found = find_overlap(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The number and digest of each document's token ids, and the digest of the bytes they decode to."""
    tokenizer = Tokenizer(spark)
    ids = _table(spark, folder, "documents").select("doc_id", tokenizer.encode("text").alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of identical texts."""
    found = find_exact_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of them stays."""
    return find_near_copies(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that repeat, and the digest of the rest."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document: equal row counts, equal texts together."""
    placed = assign_shards(_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """What the records say of each page, once all pages are archived and read back."""
    archives = f"{run_folder(spark, 'archives')}/warc"
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select(
        F.substring_index("record_id", ":", -1).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.substring_index("refers_to", ":", -1).cast("long").alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from its text, the language it declares and its source."""
    return identify_language(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"), host=F.col("source"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from its text, its markup, and the suffix and host of its address."""
    host = F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/:?#]+)", 1))
    pages = _table(spark, folder, "pages").select(
        "page_id", extract_text("html").alias("text"), F.lower(F.nullif(F.regexp_extract("html", "(?i)<html[^>]*\\blang=[\"']?([a-z]+)", 1), F.lit(""))).alias("lang"),
        host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))
    found = identify_language(pages, doc_id="page_id", host=F.col("host"), suffix=F.col("suffix"))
    return found.withColumnRenamed("doc_id", "page_id")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, its distance to the centroid, and how tight the clusters are."""
    found = cluster_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of a label are near copies of each other, and which one of them stays."""
    return link_near_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
