"""The prefix trie of small conversations made up for the test, against a trie built turn by turn."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ingestline.llm.prefix_trie import build_prefix_trie, number_turns
from ingestline.llm.tour import rank_list, running_totals
from ingestline.plans.workspace import run_folder


def _conversations():
    draw = random.Random(11)
    talks = {c: [(draw.choice(["user", "assistant"]), draw.choice(["hi", "yes é", ""])) for _ in range(draw.randrange(7))] for c in range(3000, 3120)}
    return talks | {5: [("user", "hi")] * 40, 6: [("user", "hi")] * 40, 7: []}


def _expected(talks):
    members, children, ends = {}, {}, {}
    for c, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
            if depth:
                children.setdefault(tuple(turns[: depth - 1]), set()).add(tuple(turns[:depth]))
        ends.setdefault(tuple(turns), []).append(str(c))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, ())
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below), leaves[node], saved[node],
                     hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("last_links", [50_000, 10])
def test_trie_equals_one_built_turn_by_turn(spark, last_links):
    talks = _conversations()
    rows = [(c, i + 1, *turn, "x") for c, turns in talks.items() for i, turn in enumerate(turns)] + [(c, None, None, None, "x") for c, turns in talks.items() if not turns]
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string, depth string").repartition(4)
    assert sorted(map(tuple, build_prefix_trie(turns, last_links=last_links).collect()), key=str) == _expected(talks)


def test_no_conversations_have_no_trie(spark):
    assert build_prefix_trie(spark.createDataFrame([], "conv_id long, position long, role string, text string")).count() == 0


def test_turns_are_numbered_nulls_first_and_ties_by_content(spark):
    rows = [(1, 9000, "b", "z"), (1, None, None, None), (1, 3, "b", "a"), (1, 3, "a", "a"), (1, 3, "a", "a"), (None, 1, "a", "a"), (2, -5, "a", "a")]
    got = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "position").collect()
    assert [tuple(r)[:4] for r in got] == [(1, "", "", 1), (1, "a", "a", 2), (1, "a", "a", 3), (1, "b", "a", 4), (1, "b", "z", 5), (2, "a", "a", 1)]


def test_lists_are_ranked_in_rounds(spark):
    order = list(range(500))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    got = rank_list(links, run_folder(spark, "ranking"), last_links=7).collect()
    assert {r.id: r.position for r in got} == {item: i for i, item in enumerate(order)}


def test_running_totals_cross_parts(spark):
    rows = spark.range(100).withColumn("value", F.col("id") * 3)
    got = running_totals(rows, [], F.floor(F.col("id") / 7), [F.col("id")], {"total": F.col("value")}).collect()
    assert {r.id: r.total for r in got} == {i: 3 * i * (i + 1) // 2 for i in range(100)}
