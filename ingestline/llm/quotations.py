"""Conversations from mail-like messages, by linking quotations to the messages they quote.

Quote levels are parsed from leading ``>`` marks.  A reply's passages, with one mark taken off, are hashed and joined
to the messages that wrote them.  Each reply hangs on one message, so a passage that thousands wrote
costs one row a reply, not all pairs.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ingestline.plans.workspace import run_folder

MARKS = re.compile(r">(?: ?>)*")
#: Mail programs put a space before a line of their own that starts like a quotation.
STUFFED = re.compile(r" +>")
#: The end of a line that announces a quotation, in the languages mail programs write it.
ANNOUNCES = re.compile(r"\b(?:wrote|schrieb|écrit|escribió)\s?:$")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Runs of lines with the same number of quote marks: (level, lines without the marks).

    Only a line feed ends a line.  A line that itself starts with ``>`` is no quotation if it was sent with a space before it;
    that space is taken off again.
    """
    runs: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        rest = line[marks.end() :].removeprefix(" ") if marks else line
        rest = rest[1:] if STUFFED.match(rest) else rest
        if not runs or runs[-1][0] != level:
            runs.append((level, []))
        runs[-1][1].append(rest)
    return [(level, "\n".join(lines)) for level, lines in runs]


def _chains(runs: list[tuple[int, str]], level: int) -> list[str]:
    """Digests of a level with all that it quotes, and of its first 2, 4, 8, ... runs, in case a reply quotes no more.

    The digest runs on from level to level, so a long chain is read once.
    """
    digest, found, count, last = blake2b(digest_size=16), [], 0, None
    for depth, text in runs:
        if depth < level or not (words := text.lower().split()):
            continue
        if depth != last:
            if count > 1 and count & (count - 1) == 0:
                found.append(digest.hexdigest())
            count, last = count + 1, depth
            digest.update(f"\n{depth - level}>".encode())
        digest.update(" ".join(["", *words]).encode())
    if count > 1 and count & (count - 1) == 0:
        found.append(digest.hexdigest())
    digest.update(b"\n")
    return [*found, digest.hexdigest()] if count else []


def _passages(runs: list[tuple[int, str]], level: int) -> list[str]:
    """What may link two messages: each normalised paragraph of a level, and the level with what it quotes."""
    own = [part for depth, text in runs if depth == level for part in re.split(r"\n\s*\n", text)]
    found = {" ".join(part.lower().split()) for part in own}
    return sorted(found - {""}) + _chains(runs, level)


def _parse(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        runs = quote_levels(text.as_py() or "")
        own = []
        for i, (level, part) in enumerate(runs):
            if level == 0 and i + 1 < len(runs) and ANNOUNCES.search((lead := part.rstrip().rpartition("\n"))[2]):
                part = lead[0]  # the line that announces the quotation
            if level == 0 and part.strip():
                own.append((0, part.strip("\n")))
        quoted = [run for run in runs if run[0]]
        rows.append({"text": "\n".join(part for _, part in own), "wrote": _passages([*own, *quoted], 0), "quotes": _passages(quoted, 1)})
    return pa.array(rows, pa.struct([("text", pa.string()), ("wrote", pa.list_(pa.string())), ("quotes", pa.list_(pa.string()))]))


def build_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: ``thread_id``, ``depth``, ``sent_at``, ``message_id``, ``reply_to``, ``role``, ``text``.

    ``messages`` has ``message_id``, ``sent_at``, ``role`` and ``text``; ids are unique.  Sorted by ``thread_id``, ``depth`` and ``sent_at``, messages
    come before their replies.  ``text`` is what the message adds, without quotations and the lines that announce them.

    A message replies to the one whose passage it quotes, if that was sent earlier; of several passages the one that the fewest messages wrote
    decides, and of several messages that wrote it the first.  Passages are compared in lower case with single spaces.  Messages
    without a known quotation, a null text among them, start a thread of their own; their ``reply_to`` is null.
    """
    spark, folder = messages.sparkSession, run_folder(messages.sparkSession, "conversations")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    parsed = messages.select("message_id", "sent_at", "role", F.arrow_udf(_parse, "text string, wrote array<string>, quotes array<string>")("text").alias("parsed")) \
        .select("message_id", "sent_at", "role", "parsed.*")
    parsed = written(parsed.withColumns({name: F.transform(name, lambda p: F.xxhash64(p)) for name in ("wrote", "quotes")}), "messages")
    when = F.struct("sent_at", "message_id")
    wrote = parsed.select(F.explode("wrote").alias("passage"), when.alias("source")).groupBy("passage").agg(F.min("source").alias("source"), F.count("*").alias("writers"))
    replies = (parsed.select("message_id", "sent_at", F.explode("quotes").alias("passage")).join(wrote, "passage").where("source.sent_at < sent_at")
               .groupBy("message_id").agg(F.min(F.struct("writers", "source")).alias("found")).select("message_id", F.col("found.source.message_id").alias("reply_to")))
    replies = written(replies, "replies")
    # Each pass doubles how far up the replies see that have not seen the start of their thread yet.  A start is no reply itself.
    below = replies.select("message_id", F.col("reply_to").alias("top"), F.lit(1).alias("depth"), F.lit(False).alias("done"))
    seen, passes = below.where("done"), 0
    while not below.isEmpty():
        above = seen.union(below).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("done").alias("last"))
        step = written(below.join(above, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("last", F.lit(True)).alias("done")), f"pass-{passes}")
        seen, below, passes = seen.union(step.where("done")), step.where("not done"), passes + 1
    threads = replies.join(seen, "message_id")
    return parsed.join(threads, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("thread_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent_at", "message_id", "reply_to", "role", "text")
