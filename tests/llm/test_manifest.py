"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from streamledger.llm.manifest import folded, merkle_proofs, proof_digest, record_digest
from tests.llm.rows import odd_table


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node its siblings on the way up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def plain_proofs(groups: dict) -> dict:
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    return {
        (g, i, leaf): (trees[g][0], root, sha("".join(siblings + above[n])))
        for n, g in enumerate(names) for (i, leaf), siblings in zip(sorted(groups[g]), trees[g][1])
    }


# Group sizes around the edges of runs, of blocks, and of eight blocks.
SIZES = {None: 1, "": 8, "a": 9, "é": 512, "Z": 513, "b": 700, "c": 4097, "d": 5700, "e": 65, "f": 1, "g": 2}


def test_equals_plain_tree(spark):
    groups = {g: [(i * 7 - 3, sha(f"{g}{i}")) for i in range(n)] for g, n in SIZES.items()}
    rows = [(i, g, leaf, "mine", "mine") for g, leaves in groups.items() for i, leaf in leaves]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, part string, block string")
    found = merkle_proofs(leaves, "lang", "doc_id").withColumn("ok", folded(F.col("leaf"), F.col("path")) == F.col("root"))
    rows = found.select("lang", "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), "ok").collect()
    assert len(rows) == sum(SIZES.values()) and all(r.ok for r in rows)
    assert {tuple(r[:3]): tuple(r[3:6]) for r in rows} == plain_proofs(groups)


def test_altered_rows_lead_elsewhere(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.col("id").cast("string").alias("text"))
    leaves = docs.select("doc_id", "lang", record_digest("doc_id", "text").alias("leaf"))
    leaves = leaves.withColumn("received", F.when(F.col("doc_id") == 42, record_digest("doc_id", F.lit("x"))).otherwise(F.col("leaf")))
    found = merkle_proofs(leaves, "lang", "doc_id").where(folded(F.col("received"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [42]


def test_record_digest(spark):
    row = spark.range(1).select(record_digest(F.lit(-12), F.lit("é:"), F.lit(None), F.lit(""))).first()[0]
    assert row == sha("3:-123:é:-0:")


@pytest.mark.parametrize("rows", [0, 10])
def test_odd_rows(spark, rows):
    docs = odd_table(spark).limit(rows)
    leaves = docs.select("doc_id", "lang", "row", record_digest(*docs.columns).alias("leaf"))
    found = merkle_proofs(leaves, "lang", "doc_id").collect()
    assert len(found) == rows and len({r.root for r in found}) == min(rows, 1)
