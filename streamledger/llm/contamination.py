"""Benchmark passages in training texts: finding them, and cutting them out.

The benchmark's windows of ten words are broadcast as a hash set, in blocks of
bounded size; every training text is scanned once per block. A window whose hash
is in the set is compared word for word before it counts. Words are numbered
within a block, so that a window is a row of integers and whole texts are scanned
with array operations.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.tables import read_documents, written

WINDOW = 10
# Words of benchmark texts per broadcast, about 100 MB in a worker.
BLOCK_WORDS = 500_000

# Words are runs of letters a-z in either case, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Each byte in lower case if it is part of a word, otherwise a space.
_LOWER = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_FOUND = "n_words long, starts array<long>, ends array<long>, item_ids array<string>"


def words(text: str | None) -> list[bytes]:
    """The words of a text, letters A-Z in lower case; none for null."""
    return (text or "").encode().translate(_LOWER).split()


class Windows:
    """The distinct windows of some benchmark items, each with the items that hold it."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        self.numbers: dict[bytes, int] = {}
        self.held: dict[int, dict[bytes, tuple]] = {}
        for item, text in items:
            row = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)], dtype=np.int32)
            size = min(length, len(row))
            held = self.held.setdefault(size, {}) if size else {}
            for at in range(len(row) - size + 1 if size else 0):
                window = row[at : at + size].tobytes()
                others = held.get(window, ())
                held[window] = others if item is None or item in others else (*others, item)
        self.factors = np.random.default_rng(length).integers(1, 2**63, length, dtype=np.uint64) | np.uint64(1)
        self.shift = np.uint64(64 - max(10, 3 + max(map(len, self.held.values()), default=1).bit_length()))
        self.hashes = {}
        for size, held in self.held.items():
            rows = np.frombuffer(b"".join(held), dtype=np.int32).reshape(-1, size).astype(np.uint64)
            self.hashes[size] = np.zeros(1 << int(64 - self.shift), dtype=bool)
            self.hashes[size][(rows * self.factors[:size]).sum(axis=1, dtype=np.uint64) >> self.shift] = True

    def _occurrences(self, row: np.ndarray) -> Iterator[tuple[int, int, tuple]]:
        # Place, length and items of every window that occurs in the row of word numbers.
        sums, wide = np.zeros(len(row), dtype=np.uint64), row.astype(np.uint64)
        for size in range(1, min(len(self.factors), len(row)) + 1):
            sums = sums[: len(row) - size + 1] + wide[size - 1 :] * self.factors[size - 1]
            if size in self.held:
                for at in np.flatnonzero(self.hashes[size][sums >> self.shift]).tolist():
                    items = self.held[size].get(row[at : at + size].tobytes())
                    if items is not None:
                        yield at, size, items

    def scan(self, text: str | None, starts=(), ends=(), item_ids=()) -> tuple[int, list[int], list[int], list[str]]:
        """Number of words, starts and ends of the hit stretches of words, and the items found.

        The last three arguments are such finds of other items, to be added.
        """
        found, items = words(text), set(item_ids)
        row = np.fromiter(map(self.numbers.get, found, repeat(0)), dtype=np.int32, count=len(found))
        edges = np.zeros(len(row) + 1, dtype=np.int64)
        np.add.at(edges, np.asarray(starts, dtype=np.int64), 1)
        np.add.at(edges, np.asarray(ends, dtype=np.int64), -1)
        for at, size, held in self._occurrences(row):
            edges[at] += 1
            edges[at + size] -= 1
            items.update(held)
        hit = np.concatenate([[False], np.cumsum(edges) > 0])
        changes = np.flatnonzero(hit[1:] != hit[:-1])
        return len(row), changes[::2].tolist(), changes[1::2].tolist(), sorted(items)


def _scanned(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    # ``docs`` with the finds of these few items added to its column ``found``.
    rows = [(r[0], r[1]) for r in items.select(F.col("item_id").cast("string"), "text").collect()]
    windows = docs.sparkSession.sparkContext.broadcast(Windows(rows, length))

    @F.pandas_udf(_FOUND)
    def scan(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            yield pd.DataFrame([windows.value.scan(*row) for row in zip(*columns)], columns=["n_words", "starts", "ends", "item_ids"])

    known = [F.col(f"found.{c}") for c in ("starts", "ends", "item_ids")]
    return docs.withColumn("found", scan("text", *known))


def find_benchmark(docs: DataFrame, items: DataFrame, length: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Adds to every document what it holds of the benchmark ``items``, as the struct column ``found``.

    ``items`` has ``item_id`` and ``text``. Every ``length`` consecutive words of
    an item are a window; an item of fewer words is one. ``found`` has the
    document's ``n_words``; ``starts`` and ``ends``, the stretches of words
    covered by windows, counted from 0, end exclusive; and ``item_ids``, the items
    with a window in the document, as sorted strings. A null text has no words.
    Items without words are never found, and those without an id cover words but
    are not listed. Equal rows get equal finds. One item has to fit into memory.
    """
    total = items.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_words))
    none = F.array().cast("array<long>")
    docs = docs.withColumn("found", F.struct(
        F.lit(0).cast("long").alias("n_words"), none.alias("starts"), none.alias("ends"), F.array().cast("array<string>").alias("item_ids")
    ))
    for block in range(blocks):
        # Written between blocks, so that a worker holds one of them at a time.
        docs = written(docs, "finds") if block else docs
        docs = _scanned(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), length)
    return docs


def n_hit(found: Column) -> Column:
    """Number of words in the stretches that were found."""
    widths = F.zip_with(found["ends"], found["starts"], lambda end, start: end - start)
    return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)


def cut(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without the given stretches of words and what stands between their words."""
    places = [m.span() for m in re.finditer(WORD, text)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join(kept) + text[at:]


def without_benchmark(docs: DataFrame, items: DataFrame, most_hit: float = 0.5) -> DataFrame:
    """The documents without passages of the benchmark ``items``, in the same columns.

    A document goes if more than the share ``most_hit`` of its words was found in
    the benchmark; from others the passages found are cut out. See
    ``find_benchmark`` for odd rows.
    """
    @F.pandas_udf("string")
    def rest(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([cut(*row) if len(row[1]) else row[0] for row in zip(*columns)], dtype=object)

    columns = docs.columns
    narrow = docs.select(F.struct("*").alias("row"), "text")
    found = find_benchmark(narrow, items).where(n_hit(F.col("found")) <= most_hit * F.col("found.n_words"))
    found = found.withColumn("rest", rest("text", "found.starts", "found.ends"))
    return found.select(*[F.col("rest").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns])


def benchmark_finds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in the benchmark, and in which of its items."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = find_benchmark(read_documents(spark, tables_dir).select("doc_id", "text"), items)
    ids, hit = F.col("found.item_ids"), n_hit(F.col("found"))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
