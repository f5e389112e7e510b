"""The conversation trie against a brute-force version; the chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from panenlake.llm import sketch
from panenlake.llm.prefixes import conversation_trie


def by_brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(own) if conversations[c] == node)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
                     sum(n not in inner for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations(seed):
    draw = random.Random(seed)
    texts = ["hi", "hello there", "a b  c\nd", "", "no break", "1:user"]
    found = {i: tuple((draw.choice(["user", "assistant"]), draw.choice(texts)) for _ in range(draw.randrange(6))) for i in range(-3, 120)}
    same = (("system", "be brief"), ("user", "x"))
    found |= {i: same for i in range(200, 260)} | {i: same + (("user", f"own {i}"),) for i in range(300, 330)}
    long = tuple(("user", f"turn {i % 7}") for i in range(700))
    return found | {400: long, 401: long[:650] + (("user", "new"),), 402: ()}


@pytest.mark.parametrize("partitions", [1, 8])
def test_equals_brute_force(spark, partitions):
    found = made_up_conversations(partitions)
    turns = [(c, i if i else None, r or None, t or None, "x") for c, own in found.items() for i, (r, t) in enumerate(own)]
    turns = spark.createDataFrame(turns + [(None, 0, "user", "nobody's", "x")], "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that long conversations lie in several tasks
    try:
        assert sorted(map(tuple, conversation_trie(turns, ids).collect()), key=str) == by_brute_force(found)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    found = made_up_conversations(3)
    turns = spark.createDataFrame([(c, i, r, t) for c, own in found.items() for i, (r, t) in enumerate(own)], "conv_id long, turn long, role string, text string")
    monkeypatch.setattr("panenlake.llm.prefixes.counted", lambda keys, n, least: np.full((2, 8192), 255, np.uint8))
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=str) == by_brute_force({c: own for c, own in found.items() if own})


def test_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(none).count() == 0
    two = spark.createDataFrame([(5,), (3,), (3,), (None,)], "conv_id long")
    assert list(map(tuple, conversation_trie(none, two).collect())) == by_brute_force({5: (), 3: ()})


def test_sketch_never_counts_too_few(spark):
    keys = spark.range(5000).selectExpr("id * 7919 as key").union(spark.range(100).selectExpr("id * 7919"))
    bits = sketch.counted(keys.repartition(6), 5100, 2)
    twice = sketch.may_hold(bits, np.arange(5000, dtype=np.int64) * 7919)
    assert twice[:100].all() and twice[100:].mean() < 0.05
    assert not sketch.may_hold(sketch.counted(keys.limit(0), 0, 1), np.arange(9)).any()
