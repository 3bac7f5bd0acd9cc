"""The prefix tree of conversations against brute force. All chat turns are made up for the test."""

import hashlib
import random

import pytest

from epiframe.llm.conversation_trie import gather_turns, prefix_tree


def brute_force(conversations):
    prefixes = {}
    for i, turns in conversations:
        for d in range(len(turns) + 1):
            prefixes.setdefault(tuple(turns[:d]), []).append(i)
    children = {p: [q for q in prefixes if len(q) == len(p) + 1 and q[: len(p)] == p] for p in prefixes}

    def subtree(p):
        below = [subtree(q) for q in children[p]]
        own = (len(prefixes[p]) - 1) * len(p[-1][1].encode().split()) if p else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    rows = []
    for p, members in prefixes.items():
        ends = ",".join(str(i) for i in sorted(i for i, t in conversations if tuple(t) == p))
        parent = min(prefixes[p[:-1]]) if p else None
        rows.append((min(members), len(p), parent, len(members), len(children[p]), *subtree(p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_tree_equals_brute_force(spark, partitions):
    pick = random.Random(4)
    said = [("user", "hello there"), ("user", ""), ("assistant", "hello there"), ("assistant", " one\ttwo  three\n"), ("", "é x")]
    told = [(i, [pick.choice(said) for _ in range(pick.choice([0, 1, 2, 3, 6]))]) for i in range(-5, 150)]
    told += [(i, [said[0], said[2]] * 20) for i in range(500, 530)]
    rows = spark.createDataFrame([(i, t, "clash", 0) for i, t in told] + [(None, [said[0]], "", 0)],
                                 "conv_id long, turns array<struct<role string, text string>>, path string, n int")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(r) for r in prefix_tree(rows).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(found, key=str) == sorted(brute_force(told), key=str)


def test_turns_are_gathered_in_order(spark):
    turns = [(1, 2, "b", "x"), (1, None, None, None), (1, 1, "a", "y"), (None, 1, "a", "y"), (2, 1, "a", None)]
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: [("", ""), ("a", "y"), ("b", "x")], 2: [("a", "")]}


def test_no_conversations_have_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>")).count() == 0
