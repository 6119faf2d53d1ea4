"""The prefix trie of conversations against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from streamledger.llm.conversations import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, part string, depth string"


def plain_trie(conversations: dict[int, list]) -> set:
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        found.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in below), saved, hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return found


def table(spark, conversations: dict[int, list]):
    rows = [(c, i, role, text, "mine", "mine") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_equals_plain_trie(spark):
    # Made-up turns from a small stock, so that conversations often open alike.
    draw = random.Random(7)
    stock = [("user", "a b"), ("user", "a  b c"), ("assistant", "a b"), ("user", ""), ("", "x")]
    conversations = {c: [draw.choice(stock[:3] if draw.random() < 0.8 else stock) for _ in range(draw.choice([1, 2, 2, 3, 5]))] for c in range(200)}
    conversations |= {-5: [], 1000: [], 1001: stock[:1] * 60, 1002: stock[:1] * 60, 1003: stock[:1] * 59}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(table(spark, conversations), ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)


def test_many_equal_conversations(spark):
    conversations = {c: [("user", "hello there"), ("assistant", "hi")] for c in range(3000)}
    assert {tuple(r) for r in prefix_trie(table(spark, conversations)).collect()} == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "b"), (1, 0, None, None), (1, 0, None, None), (2, 3, "user", "b"), (2, 4, "", ""), (2, 9, "", None),
        (None, 1, "user", "left out"), (3, 1, "user", "c " * 50_000),
    ]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA)).collect()}
    assert got == plain_trie({1: [("user", "b"), ("", ""), ("", "")], 2: [("user", "b"), ("", ""), ("", "")], 3: [("user", "c " * 50_000)]})


@pytest.mark.parametrize("ids, rows", [(None, 0), ([7, 8], 1)])
def test_no_turns(spark, ids, rows):
    ids = ids and spark.createDataFrame([(c,) for c in ids], "conv_id long")
    found = prefix_trie(spark.createDataFrame([], SCHEMA), ids).collect()
    assert len(found) == rows and all(r.n_convs == 2 and r.n_leaves == 1 for r in found)
