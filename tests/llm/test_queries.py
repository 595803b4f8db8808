"""Every query over small tables made up for the test, against the plainest way to get the same answer."""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib

import pytest

from ingestline.llm import queries
from ingestline.llm.byte_bpe import SPLIT_PATTERN

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int"}


def _texts():
    draw = random.Random(5)
    vocabulary = ["the", "Haus", "été", "of", "x1", "naïve,", "Wind", "42", "日本", "a-b", "runs", "so"]
    passages = [" ".join(draw.choices(vocabulary, k=60)) for _ in range(3)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 90))) for _ in range(40)]
    texts += [f"{draw.choice(texts)} {draw.choice(passages)}\n{draw.choice(vocabulary)}" for _ in range(12)]
    texts += [text.replace("the", "The", 1) + " end" for text in texts[30:45]] + texts[3:9] + [None, "", " \t", "It's   42\r\n\r\n", passages[0] * 30]
    return passages, dict(enumerate(texts, 100))


PASSAGES, TEXTS = _texts()
ITEMS = {1: PASSAGES[1], 2: "Zebra", 3: None, 4: "the haus", 5: ""}
PAGE = "<article><p>" + "One, two. " * 20 + "</p></article>"
PAGES = {1: PAGE, 2: PAGE, 3: None, 4: "<p>hi", 5: "<p>hi", 6: PAGE + "ä"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = {"documents": [(i, t, ["en", "de", None][i % 3], f"s{i % 4}", len(t or "")) for i, t in TEXTS.items()], "benchmark": list(ITEMS.items()),
            "pages": [(i, f"http://a.de/{i}", html) for i, html in PAGES.items()], "embeddings": [(1, [0.5] * 64, 1), (2, [0.5] * 63 + [0.51], 1), (3, None, 1)]}
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name], schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def _rows(frame, columns):
    return sorted(map(tuple, frame.select(*columns.split()).collect()))


def _sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids_are_those_of_tiktoken(spark, folder):
    import tiktoken

    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    reference = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: reference.encode_ordinary(text or "") for i, text in TEXTS.items()}
    assert _rows(queries.byte_bpe_round_trip(spark, folder), "doc_id n_tokens ids_sha256 decoded_sha256") == [
        (i, len(found), _sha(b"".join(n.to_bytes(4, "little") for n in found)), _sha(TEXTS[i] or "")) for i, found in sorted(ids.items())]


def test_near_copies_equal_all_comparisons(spark, folder):
    sets = {}
    for i, text in TEXTS.items():
        words = WORDS.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i, j in itertools.combinations(sets, 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    assert _rows(queries.near_copies(spark, folder), "doc_id n_shingles component_id kept") == [(i, len(sets[i]), root[i], root[i] == i) for i in sorted(sets)]


def test_exact_copies_equal_a_grouping_by_text(spark, folder):
    groups = {}
    for i, text in TEXTS.items():
        groups.setdefault(text or "", []).append(i)
    assert _rows(queries.exact_copies(spark, folder), "doc_id keep_id group_size kept text_sha256") == sorted(
        (i, max(same), len(same), i == max(same), _sha(text)) for text, same in groups.items() for i in same)


def test_archived_pages_equal_a_grouping_by_payload(spark, folder):
    expected = []
    for i, html in PAGES.items():
        payload = (html or "").encode()
        first = min(j for j, other in PAGES.items() if other == html) if len(payload) >= 100 else i
        expected.append((i, len(payload), _sha(payload), "response" if first == i else "revisit", None if first == i else first))
    assert _rows(queries.archive_round_trip(spark, folder), "page_id payload_bytes payload_digest record_type refers_to") == expected


def test_repeated_passages_equal_a_count_of_all_windows(spark, folder):
    words = {i: WORDS.findall(text or "") for i, text in TEXTS.items()}
    places = {}
    for i, found in words.items():
        for at in range(len(found) - 34):
            places.setdefault(tuple(found[at : at + 35]), []).append((i, at))
    removed = {(i, at + k) for same in places.values() if len(same) > 1 for i, at in same for k in range(35)}
    expected = []
    for i, found in sorted(words.items()):
        kept = [word for at, word in enumerate(found) if (i, at) not in removed]
        expected.append((i, len(found), len(found) - len(kept), _sha(" ".join(kept))))
    assert any(n for _, _, n, _ in expected)
    assert _rows(queries.repeated_passages(spark, folder), "doc_id n_words n_removed kept_sha256") == expected


def test_benchmark_overlap_equals_a_search_for_each_window(spark, folder):
    windows = {}
    for item, text in ITEMS.items():
        words = ITEM_WORDS.findall((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(item))
    expected = []
    for i, text in sorted(TEXTS.items()):
        words, hit, items = ITEM_WORDS.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        expected.append((i, len(words), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)))
    assert _rows(queries.benchmark_overlap(spark, folder), "doc_id n_words n_hit n_items items_sha256 contaminated") == expected


def test_shards_are_even_and_their_slots_have_no_gaps(spark, folder):
    rows = queries.document_shards(spark, folder).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in sorted(TEXTS.items())]
    slots = [sorted(r.slot for r in rows if r.shard == shard) for shard in range(8)]
    assert all(found == list(range(len(found))) for found in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_pages_and_vectors_have_a_row_each(spark, folder):
    assert _rows(queries.page_text(spark, folder), "page_id n_chars")[:3] == [(1, 199), (2, 199), (3, 0)]
    assert _rows(queries.near_vectors(spark, folder), "vec_id n_links component_id kept") == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert _rows(queries.vector_clusters(spark, folder), "vec_id distance inertia") == [(1, 0, 0), (2, 0, 0)]
    assert {r.doc_id for r in queries.document_languages(spark, folder).collect()} == set(TEXTS)


def test_empty_tables_have_no_rows(spark, tmp_path):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    every = [queries.near_copies, queries.exact_copies, queries.archive_round_trip, queries.repeated_passages, queries.benchmark_overlap, queries.document_shards,
             queries.page_text, queries.near_vectors, queries.vector_clusters, queries.document_languages, queries.page_languages]
    every += [queries.byte_bpe_round_trip] if "TOKENIZER_DIR" in os.environ else []
    assert {query.__name__: query(spark, str(tmp_path)).count() for query in every} == {query.__name__: 0 for query in every}
