"""A Merkle tree over the documents of a corpus, with the proof of each document.

Every eight consecutive nodes of a level are hashed into one of the next. Leaves
are kept in blocks of 512, each of which hashes its own subtree. Blocks then
exchange roots round by round: first the eight neighbours under one node, then
blocks with eight times the distance, and so on. Each block hashes its own
ancestors from what it receives, so after the last round it holds the siblings on
its whole way up and no hashes have to be handed down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.llm.ranges import in_ranges, running_sum
from streamledger.llm.tables import written

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

_STEP = "array<struct<before: string, after: string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values in turn, as lower-case hex digits.

    Each value is written as its length in UTF-8 bytes, a colon and itself, and null as ``-``,
    so that different records never look alike.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _parents(nodes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
    return F.transform(starts, lambda at: _digest(F.slice(nodes, at, F.lit(FANOUT))))


def _siblings(nodes: Column, at: Column) -> Column:
    # The hashes before and after the node at this place (from 0) among those with the same parent.
    place = (at % FANOUT).cast("int")
    first = (at - place + 1).cast("int")
    return F.struct(
        F.array_join(F.slice(nodes, first, place), "").alias("before"),
        F.array_join(F.slice(nodes, first + place + 1, F.lit(FANOUT - 1) - place), "").alias("after"),
    )


def _exchange(blocks: DataFrame, level: int) -> DataFrame:
    """One round: every block learns the other roots under its next ancestor, and hashes that.

    At the right edge a subtree may have fewer blocks than its sibling; its blocks
    then take turns in sending to the sibling's. In trees that are whole already,
    blocks only keep what they have.
    """
    stride = FANOUT**level
    subtree, count = F.expr(f"block div {stride}"), F.expr(f"(blocks + {stride - 1}) div {stride}")
    size = lambda t: F.least(F.lit(stride), F.col("blocks") - t * stride)
    low, own = F.col("block") % stride, size(subtree)
    first = subtree - subtree % FANOUT
    siblings = F.sequence(first, F.least(first + FANOUT, count) - 1)
    places = lambda t: F.when(low < size(t), F.sequence(low, F.greatest(low, size(t) - 1), own)).otherwise(F.array().cast("array<long>"))
    receivers = F.flatten(F.transform(siblings, lambda t: F.transform(places(t), lambda x: t * stride + x)))
    sent = blocks.select(
        "tree", F.explode(F.when(count > 1, receivers).otherwise(F.array("block"))).alias("to"),
        F.struct(subtree.alias("place"), "root").alias("node"),
        F.struct("block", "blocks", "root", "path").alias("self"),
    )
    sent = sent.withColumn("self", F.when(F.col("to") == F.col("self.block"), F.col("self")))
    met = sent.groupBy("tree", "to").agg(F.sort_array(F.collect_list("node")).alias("nodes"), F.max("self").alias("self"))
    roots = F.col("nodes.root")
    grown = F.size("nodes") > 1
    whole = F.expr(f"self.blocks <= {stride}")
    step = F.array(_siblings(roots, F.expr(f"self.block div {stride}") % FANOUT))
    return met.select(
        "tree", "self.block", "self.blocks",
        F.when(whole, F.col("self.root")).otherwise(_digest(roots)).alias("root"),
        F.when(whole, F.col("self.path")).otherwise(F.concat("self.path", step)).alias("path"),
    )


def _with_levels(blocks: DataFrame) -> tuple[DataFrame, list[Column]]:
    # Adds the levels of each block's subtree as columns; also, per level, whether its nodes were hashed into the next.
    hashed = []
    blocks = blocks.withColumn("level0", F.col("leaves.row.leaf"))
    for i in range(BLOCK_LEVELS):
        below = F.col(f"level{i}")
        # Only a tree of one block can be whole before the block's last level.
        hashed.append((F.col("block") > 0) | (F.size(below) > 1))
        blocks = blocks.withColumn(f"level{i + 1}", F.when(hashed[-1], _parents(below)).otherwise(below))
    return blocks, hashed


def _blocks(leaves: DataFrame, order: str) -> DataFrame:
    # Leaves numbered within their tree and gathered in blocks of consecutive ones.
    carried = [c for c in leaves.columns if c != "tree"]
    rows = in_ranges(leaves.withColumn("key", F.col(order)), "tree", ["key", "leaf"], "leaves")
    rows = running_sum(rows, "tree", ["key", "leaf"], place=F.lit(1).cast("long"))
    block = F.expr(f"(place - 1) div {BLOCK}").alias("block")
    row = F.struct("place", F.struct(*carried).alias("row"))
    return written(rows.groupBy("tree", block).agg(F.sort_array(F.collect_list(row)).alias("leaves")), "blocks")


def _ancestors(blocks: DataFrame) -> DataFrame:
    # The root of every block's tree, and the path there from the block.
    own = _with_levels(blocks)[0].select("tree", "block", F.col(f"level{BLOCK_LEVELS}")[0].alias("root"), F.array().cast(_STEP).alias("path"))
    counts = blocks.groupBy("tree").agg(F.count(F.lit(1)).alias("blocks"))
    most = counts.agg(F.max("blocks")).first()[0] or 1
    known, level = own.join(counts, "tree").select("tree", "block", "blocks", "root", "path"), 0
    while FANOUT**level < most:
        known, level = _exchange(known, level), level + 1
    return written(known, "ancestors")


def _proofs(blocks: DataFrame, ancestors: DataFrame) -> DataFrame:
    # Every leaf with what its block knows of its ancestors.
    known, hashed = _with_levels(blocks.join(ancestors, ["tree", "block"]))
    levels = [F.col(f"level{i}") for i in range(BLOCK_LEVELS)]
    kept = [c for c in ancestors.columns if c not in ("block", "blocks")]
    rows = known.select(*kept, *levels, *[h.alias(f"hashed{i}") for i, h in enumerate(hashed)], F.posexplode("leaves").alias("at", "leaf_row"))
    steps = [
        F.when(F.col(f"hashed{i}"), F.array(_siblings(level, F.expr(f"at div {FANOUT**i}")))).otherwise(F.array().cast(_STEP))
        for i, level in enumerate(levels)
    ]
    return rows.select("leaf_row.row.*", *[F.concat(*steps, "path").alias("path") if c == "path" else c for c in kept])


def merkle_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Adds to every leaf its group's hash ``subroot``, the hash ``root`` of all, and its ``path`` there.

    ``leaves`` has the hash ``leaf`` of each row. Those of a ``group``, a text
    column, form a tree in ascending ``order``; the groups' roots, by the bytes of
    their names, form the tree above. Nulls come first in both, and leaves equal in
    ``order`` stand by hash. While a level has several nodes, every eight
    consecutive ones become the hash of their hashes, also the fewer ones at its
    end; a single node is the root. ``path`` has one entry a level: the joined
    hashes ``before`` and ``after`` the node among those with the same parent.
    Other columns are kept; they are gathered by the block, so keep them short.
    Without leaves there are no rows.
    """
    # A name starts with a space, so that null comes before the empty one.
    named = leaves.select(F.coalesce(F.concat(F.lit(" "), group), F.lit("")).alias("tree"), "*")
    blocks = _blocks(named, order)
    ancestors = _ancestors(blocks)
    groups = _blocks(ancestors.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf")), "name")
    top = _proofs(groups, _ancestors(groups)).select(F.col("name").alias("tree"), "root", F.col("path").alias("above"))
    ancestors = ancestors.withColumnRenamed("root", "subroot").join(top, "tree")
    ancestors = ancestors.select("tree", "block", "subroot", "root", F.concat("path", "above").alias("path"))
    return _proofs(blocks, ancestors).select(*leaves.columns, "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; equal to the true one only if the leaf is the one proven."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One hash for all siblings on a path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
