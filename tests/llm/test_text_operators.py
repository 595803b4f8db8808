"""Each operator over small rows made up for the test, against plain Python or an exact round trip."""

import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import DataFrame, functions as F

from ingestline.llm import exact_copies
from ingestline.llm.benchmark_overlap import find_overlap
from ingestline.llm.byte_bpe import Tokenizer
from ingestline.llm.exact_copies import drop_exact_copies, find_exact_copies, text_digest
from ingestline.llm.language import drop_unidentified, identify_language
from ingestline.llm.near_copies import find_near_copies, link_sets
from ingestline.llm.page_text import main_text
from ingestline.llm.quotations import build_conversations
from ingestline.llm.repeats import remove_repeats
from ingestline.llm.sharding import assign_shards
from ingestline.llm.warc import parse_record, read_archives, write_archives
from ingestline.llm.words import PLAIN, hash_words

LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [(1, LONG), (2, LONG), (3, LONG + " more"), (4, "Hi there"), (5, ""), (6, None), (7, "other words " + LONG[: len(LONG) // 2]), (8, "  \t ")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string")


def test_hashing_a_long_text_needs_little_memory_besides_it():
    text = (b"x" * 99 + b" ") * 50_000
    tracemalloc.start()
    try:
        words, _ = hash_words([text], PLAIN)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(words) == 50_000 and peak < 6 * len(text)


def test_exact_copies_keep_the_largest_id(docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_exact_copies(docs).collect()}
    assert got[1] == (2, 2, False) and got[2] == (2, 2, True) and got[5] == (6, 2, False) and got[3] == (3, 1, True)


def test_equal_digests_of_different_texts_are_told_apart(docs):
    got = find_exact_copies(docs, digest=lambda text: F.unhex(F.lit("00"))).collect()
    assert {r.doc_id for r in got if r.kept} == {2, 3, 4, 6, 7, 8}


@pytest.mark.parametrize("broadcast, step", [("-1", "might_contain"), ("10m", "BroadcastHashJoin")])
def test_texts_with_a_digest_of_their_own_are_left_out_before_the_shuffle(spark, monkeypatch, broadcast, step):
    plans, with_settings = [], exact_copies._with_settings

    def noted(session, settings, run):
        if isinstance(clashes := getattr(run, "__self__", None), DataFrame):
            with_settings(session, settings, lambda: plans.append(clashes._jdf.queryExecution().executedPlan().toString()))
        return with_settings(session, settings, run)

    monkeypatch.setattr(exact_copies, "_with_settings", noted)
    rows = [(1, "aa"), (2, "aa"), (3, "ab"), (4, "b"), (5, None), (5, None), (None, "aa"), (None, "c"), (6, "d"), (7, "d")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = find_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"), digest=lambda text: F.substring(text, 1, 1).cast("binary"))
        got = {(row.doc_id, bytes(row.digest)): (row.keep_id, row.group_size, row.kept) for row in found.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == {(1, b"a"): (2, 3, False), (2, b"a"): (2, 3, True), (None, b"a"): (2, 3, False), (3, b"a"): (3, 1, True), (4, b"b"): (4, 1, True),
                   (5, b""): (5, 2, True), (None, b"c"): (None, 1, True), (6, b"d"): (7, 2, False), (7, b"d"): (7, 2, True)}
    # A plan lists later steps first.
    assert plans[0].index(step) > re.search(r"hashpartitioning\(digest#\d+, text#\d+", plans[0]).start()


@pytest.mark.parametrize("digest", [text_digest, lambda text: F.unhex(F.lit("00"))])
def test_later_deliveries_are_compared_with_earlier_ones(spark, tmp_path, digest):
    def deliver(name, rows):
        found = find_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"), state=f"{tmp_path}/state", delivery=name, digest=digest)
        return sorted(tuple(row)[:4] for row in found.collect())

    assert deliver("monday", [(1, "a"), (2, "a"), (9, "b")]) == [(1, 2, 2, False), (2, 2, 2, True), (9, 9, 1, True)]
    for _ in range(2):  # a repeated call counts once
        assert deliver("tuesday", [(3, "a"), (4, "b"), (5, None), (5, None)]) == [(3, 3, 3, True), (4, 9, 2, False), (5, 5, 2, True), (5, 5, 2, True)]
    assert deliver("wednesday", []) == []
    assert deliver("thursday", [(6, "a"), (7, "c")]) == [(6, 6, 4, True), (7, 7, 1, True)]


def test_a_delivery_that_failed_is_not_counted(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")

    def fails(*_):
        raise OSError("made-up fault")

    with monkeypatch.context() as patch:
        patch.setattr(exact_copies, "commit_version", fails)
        with pytest.raises(OSError):
            find_exact_copies(docs, state=f"{tmp_path}/state", delivery="monday")
    found = find_exact_copies(docs, state=f"{tmp_path}/state", delivery="monday").collect()
    assert sorted((row.doc_id, row.keep_id, row.group_size) for row in found) == [(1, 2, 2), (2, 2, 2)]


def test_state_on_disk_is_closed_after_each_task(spark, docs, tmp_path, monkeypatch):
    queries, start = [], exact_copies._with_disk_state

    def noted(*args):
        queries.append(start(*args))
        return queries[-1]

    monkeypatch.setattr(exact_copies, "_with_disk_state", noted)
    find_exact_copies(docs, state=str(tmp_path)).collect()
    state, run = spark._jvm.org.apache.spark.sql.execution.streaming.state, spark._jvm.java.util.UUID.fromString(str(queries[0].runId))
    stores = [state.StateStoreId(f"file:{tmp_path}/state/state", 0, partition, "default") for partition in range(8)]
    assert not any(state.StateStore.isLoaded(state.StateStoreProviderId(store, run)) for store in stores)


def test_clashing_columns_and_repeated_rows_survive_deduplication(docs):
    rows = docs.union(docs).withColumn("digest", F.lit("mine"))
    got = drop_exact_copies(rows)
    assert got.columns == rows.columns and sorted(r.doc_id for r in got.collect()) == [2, 3, 4, 6, 7, 8]


def test_near_copies_are_linked_and_wordless_texts_stand_alone(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_copies(docs).collect()}
    assert got == {1: (56, 1), 2: (56, 1), 3: (57, 1), 4: (1, 4), 5: (0, 5), 6: (0, 6), 7: (got[7][0], 7), 8: (0, 8)}


def test_sets_are_linked_as_if_all_were_compared():
    draw = random.Random(7)
    for _ in range(30):
        sets = []
        for _ in range(50):
            base = draw.choice(sets) if sets and draw.random() < 0.7 else ()
            sets.append({x for x in base if draw.random() < 0.9} | {draw.randrange(60) for _ in range(draw.randint(1, 5 if base else 30))})
        least = list(range(50))
        for i, j in itertools.combinations(range(50), 2):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
        assert link_sets(list(range(50)), [np.array(sorted(s), np.uint64) for s in sets], 75) == dict(enumerate(least))


def test_a_large_group_of_near_copies_is_linked_in_one_pass():
    copies = [np.arange(start, start + 90, dtype=np.uint64) for start in range(0, 40_000, 2)]  # each near the next few
    assert set(link_sets(list(range(20_000)), copies, 75).values()) == {0}


def test_repeated_windows_are_cut_everywhere(docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got[1] == (60, 60, "") and got[3] == (61, 60, "more") and got[4] == (2, 0, "Hi there") and got[6] == (0, 0, "")


def test_benchmark_windows_and_short_items(spark, docs):
    items = spark.createDataFrame([(1, " ".join(f"Word{i}" for i in range(10, 30))), (2, "there"), (3, None)], "item_id long, text string")
    for block_words in (200_000, 5):
        got = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in find_overlap(docs, items, block_words=block_words).collect()}
        assert got[1] == (20, ["1"], True) and got[4] == (1, ["2"], True) and got[6] == (0, [], False)


def test_token_ids_decode_to_the_text(spark, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer(spark)
    for r in docs.select("text", tokenizer.decode(tokenizer.encode("text")).alias("back")).collect():
        assert bytes(r.back).decode() == (r.text or "")


def test_shards_have_equal_counts_and_gapless_slots(docs):
    rows = assign_shards(docs, shards=3).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(3)]
    assert sorted(map(len, slots)) == [2, 3, 3] and all(s == list(range(len(s))) for s in slots)


def test_a_large_group_does_not_cut_small_ones(spark):
    texts = ["same"] * 13_000 + [f"pair {i // 2}" for i in range(8_000)] + [f"single {i}" for i in range(19_000)]
    rows = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert len(shard) == 40_000 and {list(shard.values()).count(s) for s in range(8)} == {5_000}
    assert sum(shard[i] != shard[i + 1] for i in range(13_000, 21_000, 2)) == 0
    assert len({shard[i] for i in range(13_000)}) < 8


@pytest.mark.parametrize("limits", [{"archive_frames": 7}, {"archive_bytes": 2000, "archive_frames": 50}])
def test_archives_are_closed_at_their_limit(spark, tmp_path, limits):
    pages = spark.range(60).selectExpr("id page_id", "'http://a' url", "concat(repeat(sha2(string(id), 256), 9), sha2(string(-id), 512)) html").coalesce(1)
    write_archives(pages, f"{tmp_path}/archive", **limits)
    assert len(list((tmp_path / "archive").glob("part-*"))) > 5
    assert {(r.record_id, r.payload.decode()) for r in read_archives(spark, f"{tmp_path}/archive").collect()} == {(f"urn:page:{r.page_id}", r.html) for r in pages.collect()}


def test_a_payload_that_does_not_match_its_digest_is_refused():
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: 2000-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha256:00\r\n"
              b"Content-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n")  # a made-up fault
    with pytest.raises(ValueError, match="does not match its digest"):
        parse_record(record)


def test_languages_are_told_by_their_codes(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([
        ("the cat and the dog are in the house with the bird", "en"), ("der Hund und die Katze sind in dem Haus", "DE"), ("die Katze und der Vogel sind in dem Garten", "de-AT")] * 9)]
    got = identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id % 3: r.language for r in got} == {0: "en", 1: "de", 2: "de"}


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>" + "ä" * 60
    pages = spark.createDataFrame([(1, "http://a/ b", page), (2, None, page), (3, "http://c", None)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/archive")
    got = {r.record_id: (r.record_type, r.payload_bytes, r.refers_to) for r in read_archives(spark, f"{tmp_path}/archive").collect()}
    assert got == {"urn:page:1": ("response", 123, None), "urn:page:2": ("revisit", 123, "urn:page:1"), "urn:page:3": ("response", 0, None)}
    with pytest.raises(ValueError):
        parse_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")  # deliberately malformed


def test_main_text_leaves_out_what_surrounds_the_article():
    html = ("<nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>One, two &amp; three.<p>Last  one<script>'</p>'</script></article>"
            "<div class='comments'><p>I disagree, strongly, with all of this.</p></div><footer>End</footer>")
    assert main_text(html) == "Title\nOne, two & three.\nLast one" and main_text("") == ""


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class=widget-container", "form action=/"])
@pytest.mark.parametrize("content", ["article", "main", "div"])
def test_main_text_is_found_inside_wrappers_that_are_named_like_furniture(wrapper, content):
    text = "The old mill, built by the river, still turns when the water is high enough. " * 3
    html = (f"<body><{wrapper}><nav><a href=x>Menu</a></nav><{content}><p>{text}</p></{content}><div class=sidebar><p>Read more, often.</p></div>"
            f"</{wrapper.split()[0]}><footer>End</footer></body>")
    assert main_text(html) == text.strip()


PROSE = "The price rose, then fell, and in the end it stood where it had been a year before the merger was announced to anyone. "


@pytest.mark.parametrize("html, expected", [
    # Made-up pages whose parts are named or closed in misleading ways.
    (f"<article><h1>Title</h1><svg class=icon/><p>{PROSE}</p><math/><p>{PROSE}</p></article>", ["Title", PROSE, PROSE]),
    (f"<article><p>{PROSE}</p><iframe src=x><p>{PROSE}</p></article>", [PROSE, PROSE]),
    (f"<article><section class=related-work><p>{PROSE}</p></section><div class=share-price><p>{PROSE}</p></div>"
     "<div class=share><a href=x>Share this</a></div><div class=related><a href=y>Another article, just as long as this one, to read when you are done with it all</a></div></article>", [PROSE, PROSE]),
    (f"<body><header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header><p>{PROSE}</p><p>{PROSE}</p></div></body>", ["Title", PROSE, PROSE]),
])
def test_no_part_of_an_article_is_lost(html, expected):
    assert main_text(html) == "\n".join(text.strip() for text in expected)


def test_a_page_without_an_article_gives_no_text():
    assert main_text("<nav><a href=x>Menu</a></nav><footer><p>All rights reserved, everywhere.</p></footer>") == ""


def test_long_comments_do_not_replace_a_short_article():
    comments = "<article class=comment><p>I disagree, strongly, with all of this.</p></article>" * 30
    assert main_text(f"<body><div><p>The mill is closed, for now.</p></div><div id=comments>{comments}</div></body>") == "The mill is closed, for now."


def test_replies_hang_on_the_message_they_quote(spark):
    # Made-up mails.
    mails = spark.createDataFrame([(1, 1, "a", "Shall we?"), (2, 2, "b", "Yes.\nA wrote:\n> Shall we?"), (3, 3, "a", "Good.\n> Yes.\n>> Shall we?"), (4, 4, "c", None)],
                                  "message_id long, sent_at long, role string, text string")
    got = {r.message_id: (r.thread_id, r.depth, r.reply_to, r.text) for r in build_conversations(mails).collect()}
    assert got == {1: (1, 0, None, "Shall we?"), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Good."), 4: (4, 0, None, "")}


def test_the_whole_quoted_chain_tells_conversations_apart(spark):
    # Made-up mails: two conversations open differently and then share their next turns.
    turns = {conversation: [f"Hello from {conversation}.", "How can I help?", "It is broken.", "Since when?", f"Since {conversation}."] for conversation in (1, 2)}
    mails = [(10 * c + i, 10 * i + c, "a", "\n".join(f"{'>' * (i - j)} {texts[j]}" if j < i else texts[j] for j in range(i, -1, -1)))
             for c, texts in turns.items() for i in range(5)]
    got = {r.message_id: (r.thread_id, r.reply_to) for r in build_conversations(
        spark.createDataFrame(mails, "message_id long, sent_at long, role string, text string")).collect()}
    assert got == {10 * c + i: (10 * c, 10 * c + i - 1 if i else None) for c in turns for i in range(5)}


def test_language_of_held_out_texts(spark):
    words = {"en": "the house and the garden with their old trees ", "de": "das Haus und der Garten mit ihren alten Bäumen "}
    rows = [(i, words[lang] * 3, lang if i < 40 else None) for i, lang in enumerate(["en", "de"] * 25)] + [(99, None, "en")]
    got = {r.doc_id: (r.language, r.kept) for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got[99] == (None, False) and all(got[i] == (["en", "de"][i % 2], True) for i in range(50))


def test_rare_languages_and_texts_of_any_length_are_known(spark):
    words = {"en": "the house and the garden with their old trees ", "de": "das Haus und der Garten mit ihren alten Bäumen ",
             "fi": "talo ja puutarha vanhoine puineen ", "it": "la casa e il giardino con i loro vecchi alberi "}
    rows = [(i, words[lang] * 3, lang) for i, lang in enumerate(["en", "de"] * 3000)] + [(7000, words["fi"], "fi"), (7001, words["it"] * 200, "it")]
    got = {r.doc_id: r.language for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got == {i: lang for i, _, lang in rows}


def test_short_notes_alone_are_enough_to_tell_languages(spark):
    rows = [(i, ["the old house", "das alte Haus"][i % 2], ["en", "de"][i % 2]) for i in range(20)]
    got = identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.language for r in got} == {i: lang for i, _, lang in rows}


def test_a_rejected_text_takes_no_other_row_with_it(spark):
    rows = [(None, "the old house and the garden", "en"), (None, "", "en"), (None, None, None), (1, "das alte Haus und der Garten", "de"), (1, "123", "de")]
    docs = spark.createDataFrame(rows * 10, "doc_id long, text string, lang string")
    got = drop_unidentified(docs)
    assert got.columns == docs.columns and sorted(r.text for r in got.collect()) == [rows[3][1]] * 10 + [rows[0][1]] * 10
