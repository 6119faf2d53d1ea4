"""The prefix trie of conversations: which openings they share, and what caching them would save.

Conversations with the same turns collapse into one weighted sequence, which
keeps the list of conversations that it stands for. Sequences that only begin
others are told apart by an anti join; the rest end in the leaves of the trie.
Prefixes are then summed over sequences instead of over conversations.

A prefix is named by 128 bits: the exclusive or of a hash of each turn with its
position. Such names can be computed range by range, so that a conversation of
any length spreads over tasks, and no prefix is ever spelled out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.ranges import in_ranges, remaining_sum, running_sum, running_xor
from streamledger.llm.tables import WORD, written

NODE = ["depth", "high", "low"]
# Conversation ids joined into one string before they are hashed in turn.
IDS_A_PIECE = 512


def _prefixes(turns: DataFrame) -> DataFrame:
    # One row per turn: the prefix that it ends, by depth and name, the one before it, and its words.
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    rows = in_ranges(narrow, "conv_id", ["turn", "digest"], "turns")
    rows = running_sum(rows, "conv_id", ["turn", "digest"], depth=F.lit(1).cast("long"))
    rows = rows.withColumns({
        "turn_high": F.xxhash64("depth", F.left("digest", F.lit(32))),
        "turn_low": F.xxhash64("depth", F.right("digest", F.lit(32))),
    })
    rows = running_xor(rows, "conv_id", ["depth"], high=F.col("turn_high"), low=F.col("turn_low"))
    return rows.select(
        "conv_id", "part", *NODE, "words",
        F.col("high").bitwiseXOR(F.col("turn_high")).alias("before_high"),
        F.col("low").bitwiseXOR(F.col("turn_low")).alias("before_low"),
    )


def _ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's conversation ids, ascending and joined by commas.

    The digest needs the ids one after the other; they arrive in long pieces, of
    which only one batch is held at a time.
    """
    named = ends.withColumn("sequence", F.concat_ws("/", *NODE))
    ids = running_sum(in_ranges(named, "sequence", ["conv_id"], "ends"), "sequence", ["conv_id"], place=F.lit(1).cast("long"))
    pieces = ids.groupBy(*NODE, F.expr(f"(place - 1) div {IDS_A_PIECE}").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(batch.depth, batch.high, batch.low, batch.ids):
                if node == now:
                    state.update(b"," + ids.encode())
                    continue
                if now:
                    done.append([*now, state.hexdigest()])
                now, state = node, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if now:
            yield pd.DataFrame([[*now, state.hexdigest()]], columns=[*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return ordered.mapInPandas(digests, "depth long, high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``, down from the empty one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id``s, which have no turns and count for the empty
    opening only. Of an opening of ``depth`` turns: ``conv_id``, the smallest
    conversation that starts with it; ``parent_conv_id``, that of the opening one
    turn shorter (null for the empty one); ``n_convs``, how many start with it;
    ``n_children``, in how many ways they go on; ``n_leaves``, how many distinct
    conversations without continuation lie below; ``saved_tokens``, the words not
    read again if each turn below, its own included, is read once for all
    conversations that share it; ``ends_sha256``, the digest of the ids that end
    here.

    Turns are ordered by ``turn``, null first, equal ones by their content. Null
    roles and texts count as empty. Repeated rows are turns of their own. Rows
    without ``conv_id`` are left out. Without conversations there are no rows.
    Other columns are ignored.
    """
    rows = written(_prefixes(turns), "prefixes")
    known = rows.select("conv_id").distinct()
    if conversations is not None:
        known = known.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    empty = known.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE])
    ends = rows.select("conv_id", *NODE).unionByName(empty).groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    ends = written(ends.select("conv_id", "end.*"), "conversation-ends")

    # Whole conversations collapse; the smallest id stands for the sequence.
    sequences = written(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")), "sequences")
    one = sequences.select("conv_id", "weight", F.col("depth").alias("turns"))
    paths = written(rows.join(one, "conv_id"), "paths")
    zero = F.lit(0).cast("long")
    begun = paths.where("depth < turns").select(*NODE)
    begun = begun.unionByName(paths.where("depth = 1").select(*[zero.alias(c) for c in NODE])).distinct()
    leaves = sequences.join(begun, NODE, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))

    tops = one.select(
        "conv_id", F.lit(-1).alias("part"), *[zero.alias(c) for c in [*NODE, "words", "before_high", "before_low"]], "weight", "turns"
    )
    paths = paths.unionByName(tops).join(leaves, "conv_id", "left")
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        *[F.max(c).alias(c) for c in ("words", "before_high", "before_low")],
    )
    nodes = written(nodes, "nodes")

    # Each node's saving is booked once, on the path of its smallest conversation, and summed from the path's end.
    booked = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saving"))
    paths = paths.select("conv_id", "part", *NODE).join(booked, ["conv_id", "depth"], "left")
    saved = remaining_sum(paths, "conv_id", ["depth"], saved_tokens=F.coalesce("saving", zero)).select(*NODE, "saved_tokens")
    children = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("before_high").alias("high"), F.col("before_low").alias("low"),
        F.lit(1).cast("long").alias("child"),
    )
    parts = nodes.unionByName(saved, True).unionByName(children, True).unionByName(_ids_digest(ends), True)
    whole = parts.groupBy(*NODE).agg(
        *[F.max(c).alias(c) for c in ("conv_id", "n_convs", "n_leaves", "before_high", "before_low")],
        F.coalesce(F.sum("child"), zero).alias("n_children"), F.sum("saved_tokens").alias("saved_tokens"),
        F.coalesce(F.max("ends_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("high").alias("before_high"), F.col("low").alias("before_low"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    return whole.join(parents, ["depth", "before_high", "before_low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
