"""Benchmark passages in documents against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from streamledger.llm.contamination import cut, find_benchmark, n_hit, without_benchmark
from tests.llm.rows import odd_table, table

ITEMS = "item_id long, text string, found string"


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_finds(text, items, length=10):
    words, covered, ids = plain_words(text), set(), set()
    for item, item_text in items:
        row = plain_words(item_text)
        size = min(length, len(row))
        windows = {tuple(row[i : i + size]) for i in range(len(row) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                covered |= set(range(at, at + size))
                ids |= {str(item)} - {"None"}
    return len(words), len(covered), sorted(ids)


@pytest.fixture(scope="module")
def made_up():
    # Few distinct made-up words, so that windows meet often; items from 1 to 30 words, some equal.
    draw = random.Random(3)
    def prose(n, stock):
        return "".join(draw.choice(stock) + draw.choice([" ", " ", ", ", "\n", "—"]) for _ in range(n))
    few, many = ["Ab", "ab", "É", "é", "x1"], [f"w{i}" for i in range(300)]
    items = [(i, prose(draw.choice([1, 2, 4, 9, 10, 11, 30]), many)) for i in range(30)]
    items += [(30, prose(12, few)), (31, items[0][1]), (None, prose(11, many)), (33, None), (34, " .,")]
    texts = {i: prose(draw.randint(0, 60), few if i % 5 == 0 else many) for i in range(80)}
    for i in range(0, 80, 3):
        texts[i] += items[draw.randrange(33)][1].upper() + prose(5, many)
    return texts, items


@pytest.mark.parametrize("block_words", [500_000, 60])
def test_equals_plain_search(spark, made_up, block_words):
    texts, items = made_up
    benchmark = spark.createDataFrame([(*i, "mine") for i in items], ITEMS)
    found = find_benchmark(table(spark, texts), benchmark, block_words=block_words)
    rows = found.select("doc_id", "found.n_words", n_hit(found.found), "found.item_ids").collect()
    assert {r[0]: (r[1], r[2], list(r[3])) for r in rows} == {i: plain_finds(t, items) for i, t in texts.items()}


def test_cut_leaves_the_rest():
    assert cut("One two, THREE four. Five!", [1], [3]) == "One  four. Five!"
    assert cut("one two", [0], [2]) == "" and cut("a b c", [0, 2], [1, 3]) == " b "


def test_passages_are_cut_and_copies_go(spark):
    passage = " ".join(f"question{i}" for i in range(12))
    rest = " ".join(f"own{i}" for i in range(20))
    docs = table(spark, {1: f"{rest} {passage}.", 2: passage, 3: rest, 4: None})
    items = spark.createDataFrame([(1, passage, "")], ITEMS)
    assert {r.doc_id: r.text for r in without_benchmark(docs, items).collect()} == {1: f"{rest} .", 3: rest, 4: None}


def test_odd_rows(spark):
    docs, items = odd_table(spark), spark.createDataFrame([(1, "漢字 é", ""), (1, None, None)], ITEMS)
    found = find_benchmark(docs, items).collect()
    assert len(found) == 10 and [r.doc_id for r in found if r.found.item_ids] == []
    assert without_benchmark(docs, items.limit(0)).count() == 10
    assert without_benchmark(docs.limit(0), items).dtypes == docs.dtypes
    assert without_benchmark(docs.limit(0), items).collect() == []
