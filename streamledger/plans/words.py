"""Word count: lower-case each line, split on single spaces, count tokens per word.

Copies of a record count once; producer retries (new offsets) count again; null
lines are rejected. ``word_count`` is a partially-aggregated ``groupBy`` (hot
words are combined before the shuffle); the per-record changelog uses the
bucketed running sum so that a frequent word is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binary import int64_be, utf8
from ..operators.running import running_aggregates
from ..session import new_work_dir
from ..sources.logs import LOG_ORDER, dedup_copies, log_range, task_count, ts_median, ts_midpoint, up_to
from ..sources.tables import TEXT_LINES, read_table



def line_records(lines: DataFrame) -> DataFrame:
    """Text records, copies once, null lines left out."""
    return dedup_copies(lines.filter(F.col("value").isNotNull()).select("_partition", "_offset", "_ts", "value"))


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: the line's ``_partition``, ``_offset``, 0-based ``pos`` and ``word``."""
    from ..functions.text import word_tokens

    return line_records(lines).select(
        "_partition", "_offset", "_ts", F.posexplode(word_tokens(F.col("value"))).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def word_count(lines: DataFrame) -> DataFrame:
    """One row per distinct token: ``word`` and ``count``."""
    from ..functions.text import word_tokens

    tokens = line_records(lines).select(F.explode(word_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def text_line_rejects(lines: DataFrame) -> DataFrame:
    """Records word count cannot process (null lines), copies once."""
    return dedup_copies(lines.filter(F.col("value").isNull()).select("_partition", "_offset", "_ts", "key")).withColumn(
        "reason", F.lit("null_value")
    )


def word_count_changelog(lines: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """After each record (log order ``_ts, _partition, _offset``), the running count of each of its words.

    Tokens are shuffled once, by (word, time range): copies of a line (equal
    tokens at equal positions) are dropped there, the running count runs there,
    and the count after a record is its last token's, all without another shuffle.
    """
    from ..functions.text import word_tokens

    lines = lines.filter(F.col("value").isNotNull())
    # Sized on tokens, the records a range holds, not on lines.
    weight = F.size(word_tokens(F.col("value")))
    place = log_range(lines, bucket_seconds, weight=weight)
    tokens = lines.withColumn("_range", place).select(
        "_partition", "_offset", "_ts", "_range", F.posexplode(word_tokens(F.col("value"))).alias("pos", "word")
    )
    running = running_aggregates(
        tokens,
        keys=["word"],
        order=[*LOG_ORDER, "pos"],
        bucket=["_range"],
        specs=[("count", "sum", F.lit(1).cast("long"))],
        record_id=["_partition", "_offset", "pos"],
        tasks=task_count(lines, weight),
    )
    # Grouped within the (word, range) partitioning, so no shuffle.
    after = running.groupBy("word", "_range", "_partition", "_offset").agg(F.max("count").alias("count"))
    return after.select("_partition", "_offset", "word", "count")


def merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new counts into a stored table by word: counts of the same word add up."""
    return stored.unionByName(new).groupBy("word").agg(F.sum("count").alias("count"))


def encode_word_counts(counts: DataFrame) -> DataFrame:
    """Records as the output topic holds them: UTF-8 word as key, count as 8 big-endian bytes."""
    return counts.select(utf8(F.col("word")).alias("key"), int64_be(F.col("count")).alias("value"))


# --- runners ---------------------------------------------------------------------------


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "text_lines")


def word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_lines(spark, tables_dir))


def tokenize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(_lines(spark, tables_dir)).drop("_ts")


def text_line_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_line_rejects(_lines(spark, tables_dir))


def word_count_changelog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_changelog(_lines(spark, tables_dir))


def word_count_as_of_query(spark: SparkSession, tables_dir: str, instant=None) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return word_count(up_to(lines, instant or ts_midpoint(lines)))


def word_count_merge_query(spark: SparkSession, tables_dir: str, cut=None) -> DataFrame:
    """Store the counts of lines before the cut, then merge in the counts of the rest."""
    lines = _lines(spark, tables_dir)
    cut = cut or ts_median(lines)
    before = F.col("_ts") < F.lit(cut).cast("timestamp")
    stored_dir = new_work_dir(spark, "word_counts")
    word_count(lines.filter(before)).write.parquet(stored_dir)
    stored = spark.read.schema("word string, count bigint").parquet(stored_dir)
    return merge_counts(stored, word_count(lines.filter(~before)))


def encode_word_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_word_counts(word_count(_lines(spark, tables_dir)))


def write_word_count(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The batch job: counts keyed by word, and rejected lines."""
    lines = spark.read.schema(TEXT_LINES).parquet(f"{tables_dir}/text_lines.parquet")
    word_count(lines).repartition("word").write.mode("overwrite").parquet(f"{out_dir}/word_counts")
    text_line_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
