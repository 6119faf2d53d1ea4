"""How many tokens a corpus holds under every context limit.

Documents are encoded and counted by length: the histogram is exact and has one
row per distinct length, far fewer than there are documents. Sums from the
longest length down answer, for a context limit equal to any length, how many
documents exceed it, how many tokens remain when longer documents are cut there,
and which share of documents fits whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamledger.llm import tokens
from streamledger.llm.tables import read_documents, written

# Lengths per range when summing the histogram, so that no task needs every length.
RANGE = 4096


def token_count(text: Column, path: str) -> Column:
    """Number of token ids of a text; 0 for null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = tokens.piece_ids(path)
        for texts in batches:
            yield pd.Series([len(tokens.encode(t, pieces)) // 4 for t in texts], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Number of documents per encoded length: ``n_tokens``, ``documents``.

    Null and empty texts have length 0. Repeated rows count each.
    """
    lengths = docs.select(token_count(F.col("text"), tokens.tokenizer_path(path)).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """Totals for every context limit that is a length of the histogram.

    For the limit ``n_tokens``: ``documents`` of exactly that length,
    ``documents_over`` and ``tokens_over`` longer than it, ``tokens_within`` when
    longer documents are cut at the limit, and ``share_whole``, the share of
    documents no longer than it (the limit is that quantile of the lengths). An
    empty histogram gives no rows.
    """
    rows = histogram.withColumn("range", F.floor(F.col("n_tokens") / RANGE))
    rows = rows.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    ranges = rows.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    above = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("range").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(ranges, "range").withColumns({
        "documents_over": F.col("d_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0)),
        "tokens_over": F.col("t_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)),
    })
    return rows.select(
        "n_tokens", "documents", "documents_over", "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over") + F.col("n_tokens") * F.col("documents_over")).alias("tokens_within"),
        (1 - F.col("documents_over") / F.col("all_documents")).alias("share_whole"),
    )


def context_limits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all documents for every context limit, by the word tokenizer."""
    histogram = length_histogram(read_documents(spark, tables_dir))
    return limit_totals(written(histogram, "lengths"))
