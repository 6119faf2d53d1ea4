"""Mixing sources to target weights over the course of a training run.

Every source has a weight, which sets how many of its words the run takes, and a
ramp, which moves those words towards the start or the end of the run. The rate
at which a source is read at time ``t`` (0 to 1) is ``1 + ramp * (2t - 1)``; its
integral, ``(1 - ramp) * t + ramp * t^2``, is the share of the source's words
taken by then. Inverting it at the point a document has in its source's demand
gives the document's training position, and sorting by position gives the run.

A source's documents stand in the order of a hash, cut into slots, so that a
running total never needs a whole source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.llm.tables import WORD, read_documents, written

# Slots that the documents of one source are cut into for running totals.
SLOTS = 1024

# Weights given to sources in turn, with the ramp of each: the heaviest sources lead, the lightest close.
WEIGHT_CYCLE = ((5.0, -0.5), (2.0, 0.0), (1.0, 0.5))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle=WEIGHT_CYCLE) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights of ``cycle`` in turn.

    ``sources`` has one row per source; only those few rows are ordered in one task.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle) + 1
    table = F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(r).alias("ramp")) for w, r in cycle])
    return sources.withColumn("_w", F.element_at(table, place)).select("*", "_w.weight", "_w.ramp").drop("_w")


def with_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target``: each source's share of all words by weight, at most ``max_repeats`` times its own.

    What sources at that limit leave over is shared among the others by weight,
    until none is above. ``sources`` has ``source_size`` and a positive ``weight``.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    if not total:
        return sources.withColumn("target", F.lit(0.0))
    level = total / weights
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        fixed, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        raised = (total - (fixed or 0.0)) / free
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def _position(share: Column, ramp: Column) -> Column:
    # The time by which ``share`` of a source's words is taken: the root of ramp*t^2 + (1-ramp)*t = share.
    b = 1 - ramp
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / (b + F.sqrt(b * b + 4 * ramp * share)))


def mix_plan(
    docs: DataFrame, keep: list[str] | None = None, weights=cycled_weights, max_repeats: int = 3, slots: int = SLOTS
) -> DataFrame:
    """One row per document: how much of it the run takes, and where.

    ``docs`` has ``doc_id``, ``source`` and ``text``. The columns ``keep`` (all by
    default) come back in the struct ``document``; leave the text out where only
    the plan is wanted. Added: ``size`` (words), ``source_size``, ``target``
    (words that the run takes of the source), ``taken`` (words it takes of the
    document, repeats counted) and ``uses``, an array of ``position`` (0 to 1)
    and ``words``, one for each time the document is read. Only the document at
    which a source's demand ends is read in part, so the words taken of each
    source add up to its target. Null texts have no words; documents without
    words are read as often as their neighbours, with 0 words. Null is a source
    of its own. Equal rows count each on their own.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns])
    rows = docs.select(
        document.alias("document"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "source").alias("place"),
    ).withColumn("slot", F.pmod(F.shiftright("place", 20), F.lit(slots)).cast("int"))
    sums = written(rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "slots")
    sources = sums.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    sources = with_targets(written(weights(sources), "sources"), max_repeats)
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "slot", F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("slot_start"))
    starts = starts.join(sources, starts.source.eqNullSafe(sources.source)).drop(sources.source)

    within = Window.partitionBy("source", "slot").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("size").over(within)).alias("r")
    starts = starts.alias("s")
    same = F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.slot") == F.col("s.slot"))
    placed = rows.join(starts, same).select(
        "r.document", "r.source", "r.place", "r.size", "s.source_size", "s.target", "s.ramp",
        (F.col("slot_start") + F.col("upto") - F.col("size")).alias("start"), F.round("target").cast("long").alias("demand"),
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("demand") / F.col("source_size"))).otherwise(F.lit(1)).cast("long")
    rest = F.col("demand") - whole * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    reads = whole + (last > 0).cast("long")
    placed = placed.withColumns({"taken": whole * F.col("size") + last, "whole": whole, "last": last, "reads": reads})

    def use(i: Column) -> Column:
        words = F.when(i < F.col("whole"), F.col("size")).otherwise(F.col("last"))
        share = (i * F.col("source_size") + F.col("start") + words / 2) / F.greatest(F.col("demand"), F.lit(1))
        return F.struct(_position(F.least(share, F.lit(1.0)), F.col("ramp")).alias("position"), words.alias("words"))

    uses = F.when(F.col("reads") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("reads") - 1), use))
    return placed.select(
        "document", "source", "size", "source_size", "target", "taken", "place",
        F.coalesce(uses, F.array().cast("array<struct<position:double,words:bigint>>")).alias("uses"),
    )


def _first_words(text: Column, n: Column) -> Column:
    # The text up to the end of its n-th word.
    after_word = "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"
    rest = F.get(F.split(text, after_word, (n + 1).cast("int")), n.cast("int"))
    return F.when(rest.isNull(), text).otherwise(F.left(text, F.length(text) - F.length(rest)))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents as the run reads them: repeated to their weights and sorted by position.

    Columns are those of ``docs``. The one document per source that is read in
    part keeps its first words only, and ``n_chars``, where there is one, follows.
    """
    plan = mix_plan(docs, **options)
    runs = plan.select("document", "size", "place", F.explode("uses").alias("use"))
    runs = runs.orderBy(F.col("use.position"), F.col("place"))
    cut = F.col("use.words") < F.col("size")
    text = F.when(cut, _first_words(F.col("document.text"), F.col("use.words"))).otherwise(F.col("document.text"))
    columns = {c: F.col("document").getField(c) for c in docs.columns}
    columns["text"] = text
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(cut, F.length(text).cast(kind)).otherwise(columns["n_chars"])
    return runs.select(*[c.alias(n) for n, c in columns.items()])


def mixed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by the weight cycle, at most three reads each, sorted by first position."""
    plan = mix_plan(read_documents(spark, tables_dir), keep=["doc_id"])
    position = F.get("uses", F.lit(0))["position"]
    return plan.select(
        F.col("document.doc_id").alias("doc_id"), "size", "source_size", "target", "taken",
        position.alias("position"), F.size("uses").alias("reads"), "place",
    ).orderBy(F.col("position").asc_nulls_last(), "place").drop("place")
