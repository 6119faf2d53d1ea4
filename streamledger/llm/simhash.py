"""Near copies by SimHash fingerprints at a small bit distance.

A fingerprint is embedded as the number of set bits in each of its segments. The
Manhattan distance of two such vectors never exceeds the bit distance of the
fingerprints, so it may be searched instead: cut the vector into more bands than
bits may differ, and two vectors within that distance agree on all the other
bands. Every choice of agreeing bands is a grid cell; fingerprints meet in the
cells they share, where the bit distance is checked exactly. Cells that hold
very many fingerprints are searched again on a finer grid, whose cells have a
fixed upper size. Within a cell only the links of a spanning tree are kept, so a
group of copies gives about as many links as it has members.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.llm.components import connected_components
from streamledger.llm.tables import WORD, read_documents, written

SHINGLE = 3
MAX_BITS = 3
SEED = 42
# Fingerprints in a cell beyond which it is searched on the fine grid.
DENSE_CELL = 2048

_WORD = re.compile(WORD)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    joined = " ".join(words).encode()
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if len(joined) == sum(map(len, words)) + len(words) - 1 else (
        np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
    )
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    n = max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)) :][:n] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 8192):
        bits = np.unpackbits(hashes[part : part + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text over its word shingles, repeats included."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def grid_cells(code: Column, max_bits: int, segment: int, bands: int) -> Column:
    """The grid cells of a fingerprint, as an array of hashes.

    ``segment`` bits are counted together; the counts are cut into ``bands``, and
    each choice of ``bands - max_bits`` of them is a cell.
    """
    counts = [
        F.bit_count(F.shiftrightunsigned(code, i).bitwiseAND(F.lit((1 << segment) - 1))) for i in range(0, 64, segment)
    ]
    edges = [round(i * len(counts) / bands) for i in range(bands + 1)]
    values = [F.xxhash64(F.lit(i), *counts[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    choices = combinations(range(bands), bands - max_bits)
    return F.array(*[F.xxhash64(F.lit(i), *[F.col("bands")[j] for j in c]) for i, c in enumerate(choices)]), F.array(*values)


def _cells(codes: DataFrame, max_bits: int, segment: int, bands: int) -> DataFrame:
    cells, values = grid_cells(F.col("code"), max_bits, segment, bands)
    return codes.withColumn("bands", values).select("code", F.explode(cells).alias("cell"))


def tree_links(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one cell as all pairs within ``max_bits`` would."""
    left, links = codes.astype(np.uint64), []
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            links += [(int(one.astype(np.int64)), int(x)) for x in left[near].astype(np.int64)]
            waiting += list(left[near])
            left = left[~near]
    return links


def _links_in_cells(cells: DataFrame, max_bits: int) -> DataFrame:
    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([tree_links(np.asarray(g, np.int64), max_bits) for g in groups])

    return cells.select(F.inline(links(F.col("codes"))))


def near_links(codes: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE_CELL) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    ``codes`` has the distinct fingerprints in ``code``. No pair is lost: links
    that are left out join fingerprints that others already connect.
    """
    bands = 2 * max_bits
    cells = _cells(codes, max_bits, 2, max(bands, max_bits + 1))
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("code").alias("only"))
    shared = written(sizes.where("n > 1").select("cell", "n"), "cells")
    met = cells.join(shared, "cell")
    small = met.where(F.col("n") <= dense).groupBy("cell").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    found = _links_in_cells(small, max_bits)
    if shared.where(F.col("n") > dense).isEmpty():
        return found
    # A cell of the fine grid fixes three quarters of the bits, so 65,536 fingerprints are the most it can hold.
    crowded = met.where(F.col("n") > dense).select("code").distinct()
    fine = _cells(crowded, max_bits, 1, 4 * max_bits).groupBy("cell").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    return found.unionByName(_links_in_cells(fine.where(F.size("codes") > 1), max_bits))


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    # ``code``, ``component`` (the same for all fingerprints that links connect) and the smallest ``component_id``.
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(near_links(codes.select("code"), max_bits))
    named = codes.join(groups, codes.code == groups.node, "left").select(
        "code", "first_doc", F.coalesce("component", "code").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return written(named.join(smallest, "component").select("code", "component", "component_id"), "components")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``code`` (the fingerprint) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits``
    differing bits lead to, the document itself included. Null and empty texts
    have fingerprint 0 and link like any other. A null ``doc_id`` takes part but
    never names a component.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("code")), "fingerprints")
    return prints.join(_components(prints, max_bits), "code").select("doc_id", "code", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; columns as in ``docs``.

    Groups are told apart by their texts alone, so documents without an id, or
    with one that others use too, stay unless their text has a near copy.
    """
    # Two hashes with different seeds, together as good as unique.
    a, b = F.xxhash64("doc_id", "text"), F.xxhash64(F.lit(1), "doc_id", "text")
    prints = docs.select("doc_id", a.alias("a"), b.alias("b"), fingerprint(F.col("text"), shingle).alias("code"))
    prints = written(prints, "fingerprints")
    named = prints.join(_components(prints, max_bits), "code")
    # Ids before none, then by key, so that the choice does not depend on the order of rows.
    first = named.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "a", "b")).alias("first"))
    kept = first.select("first.a", "first.b")
    # All columns of the documents stay in one struct, so none clashes with the keys.
    rows = docs.select(F.struct("*").alias("document"), a.alias("a"), b.alias("b")).join(kept.hint("shuffle_hash"), ["a", "b"])
    # Only rows with the same id and text have the same key.
    return rows.dropDuplicates(["a", "b"]).select(*[F.col("document")[c].alias(c) for c in docs.columns])


def near_copies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_copies(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
