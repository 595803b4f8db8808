"""Language identification that weighs the text against what its source says.

Bayesian evidence fusion: the likelihood of the text's letter trigrams is combined with the language the
markup declares, the suffix of the address, and a prior for the host.  How far a declaration, a
suffix or a host can be trusted is counted over all documents.  Counts of a small host lean on its suffix, and
those on the whole corpus, so a host seen once decides nothing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ingestline.llm.words import LETTERS, binary_texts, release_memory
from ingestline.plans.workspace import run_folder

#: The text model is fitted on about this many documents of each declared language, or on all if there are fewer.
FIT_DOCUMENTS = 1000
#: The share of each language's probability that is spread over all trigrams, seen or not.  It is the same for all,
#: so a language with few documents is neither favoured nor shut out by what they lack.
UNSEEN = 0.005
#: A character that can tell a language.
LETTER = r"[A-Za-z\x{80}-\x{10FFFF}]"
#: Neighbouring trigrams overlap, so each counts for a third; a text counts for at most this many.
TRIGRAM_WEIGHT = 1 / 3
TRIGRAM_LIMIT = 60.0
#: Rows that the level above is worth when counts are smoothed.
SMOOTHING = 10.0
CONFIDENCE = 0.5
BINS = 1 << 16
#: With at most this many languages, what their declarations are worth is sent to every task.
BROADCAST_LANGUAGES = 10_000


def _trigrams(text: bytes) -> np.ndarray:
    """The bin of each letter trigram; runs of other characters count as one space."""
    letters = np.frombuffer(b" " + b" ".join(text.translate(LETTERS.table.translate(_NO_DIGITS)).split()) + b" ", np.uint8).astype(np.uint32)
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


_NO_DIGITS = bytes(0x20 if 0x30 <= b < 0x3A else b for b in range(256))


def _count_trigrams(texts: pa.Array) -> pa.Array:
    """The trigram bins of each text and how often each occurs."""
    rows = []
    for text in binary_texts(texts):
        bins, times = np.unique(_trigrams(text or b""), return_counts=True)
        rows.append([{"bin": b, "times": n} for b, n in zip(bins.tolist(), times.tolist())])
    return pa.array(rows, pa.list_(pa.struct([("bin", pa.int32()), ("times", pa.int64())])))


def language_code(label: Column) -> Column:
    """The language of a tag like ``de``, ``DE`` or ``de-AT``: its first letters in lower case; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(label.cast("string"), r"^\s*([A-Za-z]+)", 1)), F.lit(""))


def fit_text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and for each trigram bin its log probability in each of them, from rows of ``id``, ``language`` and ``text``.

    Every language that a text with letters declares is known, however rare it is and however long its texts are.
    """
    labelled = labelled.where(F.col("language").isNotNull() & F.col("text").rlike(LETTER))
    documents = {row["language"]: row["count"] for row in labelled.groupBy("language").count().collect()}
    names = sorted(documents)
    counts = np.zeros((BINS, len(names)))
    if names:
        share = F.element_at(F.create_map(*(F.lit(x) for name in names for x in (name, FIT_DOCUMENTS / documents[name]))), F.col("language"))
        draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) / (1 << 20)  # the same rows, however they are dealt
        found = (labelled.where(draw < share)
                 .select("language", F.explode(F.arrow_udf(_count_trigrams, "array<struct<bin: int, times: bigint>>")("text")).alias("found"))
                 .groupBy("language", "found.bin").agg(F.sum("found.times").alias("times")).toArrow())
        place = {name: i for i, name in enumerate(names)}
        counts[found["bin"].to_numpy(), [place[name] for name in found["language"].to_pylist()]] = found["times"].to_numpy()
    share = counts / np.maximum(1, counts.sum(axis=0))
    return names, np.log((1 - UNSEEN) * share + UNSEEN / BINS).astype(np.float32)


def _scorer(model, size: int):
    def score(texts: pa.Array) -> pa.Array:
        """Log likelihood of each language, the best at 0; null for a text without letters."""
        table, out = model.value, []
        for text in binary_texts(texts):
            bins = _trigrams(text or b"")
            if not size or not len(bins) or not (text or b"").translate(LETTERS.table.translate(_NO_DIGITS)).strip():
                out.append(None)
                continue
            total = sum(table[bins[i : i + (1 << 20)]].sum(axis=0, dtype=np.float64) for i in range(0, len(bins), 1 << 20))
            out.append((total - total.max()) * min(TRIGRAM_WEIGHT, TRIGRAM_LIMIT / len(bins)))
        release_memory()
        return pa.array(out, pa.list_(pa.float64()))

    return score


def _shares(rows: DataFrame, keys: list[str], size: int, above: DataFrame | None = None) -> DataFrame:
    """Smoothed log share of each language among the rows of a key, as an array ``_p`` beside the keys."""
    counts = rows.groupBy(*keys).agg(F.array(*(F.count(F.when(F.col("guess") == i, 1)) for i in range(size))).alias("_n"))
    if above is None:
        return counts.withColumn("_p", F.transform("_n", lambda n: F.log((n + 1) / (F.aggregate("_n", F.lit(0.0), lambda a, b: a + b) + size)))).drop("_n")
    total = F.aggregate("_n", F.lit(0.0), lambda a, b: a + b)
    joined = counts.join(above, [k for k in keys if k in above.columns]) if set(keys) & set(above.columns) else counts.crossJoin(F.broadcast(above))
    return joined.withColumn("_p", F.zip_with("_n", "_p", lambda n, p: F.log((n + SMOOTHING * F.exp(p)) / (total + SMOOTHING)))).drop("_n")


def identify_language(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", declared: str = "lang",
                      host: Column | None = None, suffix: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``language``, ``confidence``, ``kept``.

    The languages known are all that ``declared`` names for a text with letters, by their codes in lower case without a region.  ``host`` and ``suffix`` are what the address tells, if anything.
    ``kept`` is false, and ``language`` null, where the text has no letters or no language reaches a probability of
    ``CONFIDENCE``.  A null declaration, host or suffix is a value like any other: its rows are counted together.  If no
    document declares a language, nothing can be told and all rows have a null language and ``kept`` false.
    """
    spark = docs.sparkSession
    names, table = fit_text_model(docs.select(F.col(doc_id).alias("id"), language_code(F.col(declared)).alias("language"), F.col(text).alias("text")))
    size = len(names)
    score = F.arrow_udf(_scorer(spark.sparkContext.broadcast(table), size), "array<double>")
    known = F.lit("")
    path = f"{run_folder(spark, 'language')}/scores"
    docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(language_code(F.col(declared)), known).alias("declared"),
                F.coalesce(host if host is not None else known, known).alias("host"),
                F.coalesce(suffix if suffix is not None else known, known).alias("suffix"),
                score(text).alias("scores")).write.parquet(path)
    scores = spark.read.parquet(path)
    if not size:
        return scores.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))

    guessed = scores.where("scores is not null").withColumn("guess", F.array_position("scores", F.lit(0.0)) - 1)
    overall = _shares(guessed, [], size)
    suffixes = _shares(guessed, ["suffix"], size, overall)
    hosts = _shares(guessed, ["suffix", "host"], size, suffixes).withColumnRenamed("_p", "prior")
    # How often documents of each language carry a declaration, relative to all documents.
    declarations = _shares(guessed, ["declared"], size, overall).crossJoin(F.broadcast(overall.withColumnRenamed("_p", "_all"))).select(
        "declared", F.zip_with("_p", "_all", lambda p, q: p - q).alias("claim"))
    declarations = F.broadcast(declarations) if size <= BROADCAST_LANGUAGES else declarations  # a row for each language, and one for none
    joined = scores.join(declarations, "declared", "left").join(hosts, ["suffix", "host"], "left")
    total = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), map(F.col, ("scores", "claim", "prior")))
    odds = joined.withColumn("total", total).withColumn("top", F.array_max("total"))
    confidence = 1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return (odds.withColumn("confidence", F.coalesce(confidence, F.lit(0.0))).withColumn("kept", F.col("confidence") >= CONFIDENCE)
            .select("doc_id", F.when(F.col("kept"), F.element_at(F.array(*map(F.lit, names)), F.array_position("total", F.col("top")).cast("int"))).alias("language"),
                    "confidence", "kept"))


def drop_unidentified(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", declared: str = "lang",
                      host: Column | None = None, suffix: Column | None = None) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with all their columns.

    Each row is judged by its own text and evidence, also where ids are null or repeat.
    """
    # All that the decision rests on, so rows with equal keys are judged alike.
    parts = [F.col(doc_id), F.sha2(F.col(text).cast("binary"), 256), F.col(declared), *(c for c in (host, suffix) if c is not None)]
    keyed = docs.withColumn("_judged", F.struct(*(part.alias(f"part{i}") for i, part in enumerate(parts))))
    rejected = identify_language(keyed, doc_id="_judged", text=text, declared=declared, host=host, suffix=suffix).where("not kept")
    return keyed.join(rejected.select(F.col("doc_id").alias("_judged")).distinct(), "_judged", "left_anti").drop("_judged")
