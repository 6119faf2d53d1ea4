"""The streaming jobs: word count, colour tally, balances, users, cleaned votes, enrichment, decoding.

Each ``start_*`` function starts its queries with ``availableNow`` and returns
them; run it again with the same folders to resume where the last run stopped.
State (running counts, latest vote per user, stretches of seen offsets) lives in the
state store; RocksDB keeps it on local disk with changelog checkpoints, so state
larger than memory is fine.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.amounts import is_amount
from ..functions.text import vote_colour, vote_reason, vote_user, word_tokens
from ..plans import ledger, records, users as user_plans
from ..sources.tables import read_log_stream
from ..sources.logs import RECORD_ID
from .seen import once
from .sinks import UPDATES, available_now, exists, read_table, run_to_end, upsert_sink, write_batch
from .tally import tally_deltas

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: it never expires here, so it must be able to outgrow memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


# --- word count ---------------------------------------------------------------------------


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Streaming word counts: every record once, null lines skipped, counted per word."""
    records_ = once(lines.select("_partition", "_offset", "value")).filter(F.col("value").isNotNull())
    return records_.select(F.explode(word_tokens(F.col("value"))).alias("word")).groupBy("word").count()


def start_word_count(spark: SparkSession, input_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Counts per word upserted per micro-batch into ``output/updates``; null lines to ``output/rejects``."""
    use_rocksdb(spark)
    lines = read_log_stream(spark, input_path, "text_lines", max_files_per_trigger)
    counts = word_count_updates(lines).writeStream.outputMode("update").foreachBatch(upsert_sink(f"{output}/{UPDATES}"))
    rejects = (
        once(lines.filter(F.col("value").isNull()))
        .select("_partition", "_offset", "_ts", "key", F.lit("null_value").alias("reason"))
        .writeStream.format("parquet").option("path", f"{output}/rejects")
    )
    return [
        available_now(counts, f"{checkpoint}/counts", "word_count").start(),
        available_now(rejects, f"{checkpoint}/rejects", "word_count_rejects").start(),
    ]


# --- favourite colour ----------------------------------------------------------------------


def clean_vote_stream(lines: DataFrame) -> DataFrame:
    return lines.filter(vote_reason(F.col("value")).isNull()).select(
        "_partition", "_offset", "_ts", vote_user(F.col("value")).alias("user"), vote_colour(F.col("value")).alias("colour")
    )


def start_tally(spark: SparkSession, input_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Colour counts (with retractions) into ``output/updates``; cleaned votes to ``output/clean_votes``;
    rejected lines to ``output/rejects``."""
    use_rocksdb(spark)
    lines = read_log_stream(spark, input_path, "vote_lines", max_files_per_trigger)
    counts = (
        tally_deltas(clean_vote_stream(lines))
        .groupBy("colour").agg(F.sum("weight").alias("count"))
        .writeStream.outputMode("update").foreachBatch(upsert_sink(f"{output}/{UPDATES}"))
    )
    return [available_now(counts, f"{checkpoint}/tally", "tally").start(), *start_clean_votes(spark, input_path, output, checkpoint, max_files_per_trigger)]


def start_clean_votes(spark: SparkSession, input_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """The cleaned vote log (``output/clean_votes``) and rejected lines (``output/rejects``), appended."""
    use_rocksdb(spark)
    lines = read_log_stream(spark, input_path, "vote_lines", max_files_per_trigger)

    def classified() -> DataFrame:
        # One ``once`` a query: Spark changes its Python function's settings as a query starts, and these two start together.
        return once(lines.select("_partition", "_offset", "_ts", "value")).withColumn("reason", vote_reason(F.col("value")))

    clean = classified().filter(F.col("reason").isNull()).select(
        "_partition", "_offset", "_ts", vote_user(F.col("value")).alias("user"), vote_colour(F.col("value")).alias("colour")
    )
    rejects = classified().filter(F.col("reason").isNotNull()).select("_partition", "_offset", "value", "reason")
    return [
        available_now(clean.writeStream.format("parquet").option("path", f"{output}/clean_votes"), f"{checkpoint}/clean", "clean_votes").start(),
        available_now(rejects.writeStream.format("parquet").option("path", f"{output}/rejects"), f"{checkpoint}/rejects", "vote_rejects").start(),
    ]


# --- account balance -----------------------------------------------------------------------


def balance_state(money: DataFrame) -> DataFrame:
    """Running sums per customer over a stream of deposit records without copies."""
    return ledger.deposit_rows(money).groupBy("key").agg(*ledger.status_sums())


def status_columns(df: DataFrame) -> DataFrame:
    return df.select("key", *ledger.status_columns())


def start_balance(spark: SparkSession, input_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Account statuses upserted per micro-batch into ``output/updates``; bad deposits to ``output/rejects``."""
    use_rocksdb(spark)
    money = read_log_stream(spark, input_path, "money_transactions", max_files_per_trigger)
    deposits = once(ledger.deposit_rows(money).select("key", "value", "kind", "timestamp", "_partition", "_offset"))
    statuses = balance_state(deposits).writeStream.outputMode("update").foreachBatch(
        upsert_sink(f"{output}/{UPDATES}", status_columns)
    )
    reason = F.when(F.col("key").isNull(), "null_key").when(~is_amount(F.col("value")), "bad_amount")
    rejects = (
        money.filter(F.col("kind") == ledger.DEPOSIT_KIND).withColumn("reason", reason).filter(F.col("reason").isNotNull())
        .dropDuplicates(RECORD_ID)
        .select("_partition", "_offset", "key", "value", "kind", "reason")
        .writeStream.format("parquet").option("path", f"{output}/rejects")
    )
    return [
        available_now(statuses, f"{checkpoint}/balance", "balance").start(),
        available_now(rejects, f"{checkpoint}/rejects", "balance_rejects").start(),
    ]


# --- users table ---------------------------------------------------------------------------


def latest_users(log: DataFrame) -> DataFrame:
    """Per key the record with the greatest offset, deletions marked, over a stream of user records.

    An older record arriving later never wins, because the state keeps the
    greatest ``_offset`` seen, whatever the arrival order.
    """
    latest = log.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.max_by(F.struct("id", "name", "last_updated", F.col("id").isNull().alias("_deleted")), F.col("_offset")).alias("u")
    )
    return latest.select("key", "u.id", "u.name", "u.last_updated", "u._deleted")


def start_user_table(spark: SparkSession, input_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """The users table kept current in ``output/updates`` (see ``latest_users``)."""
    use_rocksdb(spark)
    users = latest_users(read_log_stream(spark, input_path, "user_log", max_files_per_trigger))
    q = users.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{output}/{UPDATES}"))
    return [available_now(q, f"{checkpoint}/users", "user_table").start()]


USERS_TABLE = "key long, id long, name string, last_updated timestamp"


def users_for_batch(spark: SparkSession, updates: str, output: str, batch_id: int, refresh: Callable[[], list[StreamingQuery]]) -> DataFrame:
    """The users table as of the first run of micro-batch ``batch_id``.

    ``refresh`` starts the streams that bring the update log of users up to date.
    The last update batch then in it is recorded, so a retried micro-batch skips the
    refresh and sees the same users. Without any user record yet, the table is empty.
    """
    record = f"{output}/_table_version/batch_id={batch_id}"
    if not exists(spark, f"{record}/_SUCCESS"):
        run_to_end(*refresh())
        last = spark.read.parquet(updates).agg(F.max("batch_id")).first()[0] if exists(spark, updates) else None
        upto = -1 if last is None else int(last)
        spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("overwrite").parquet(record)
    upto = spark.read.parquet(record).first().upto
    if upto < 0:
        return spark.createDataFrame([], USERS_TABLE)
    return read_table(spark, updates, ["key"], deleted="_deleted", upto_batch=upto)


# --- enrichment ----------------------------------------------------------------------------


def start_enrich(spark: SparkSession, transactions_path: str, users_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """One read of the transaction stream feeding two outputs, ``output/inner`` and ``output/left``.

    The users table is kept from the users log by its own stream (``output/users``,
    see ``start_user_table``), which every micro-batch of transactions first runs to
    the end of the log, so users that change during a run are seen. A retried batch
    sees the same users, and earlier output is never revised.
    The left join runs once and the inner output is its matched subset.
    """
    use_rocksdb(spark)
    users_out = f"{output}/users"
    transactions = once(read_log_stream(spark, transactions_path, "user_transactions", max_files_per_trigger))

    def run(batch: DataFrame, batch_id: int) -> None:
        refresh = lambda: start_user_table(spark, users_path, users_out, f"{checkpoint}/users")
        users = users_for_batch(spark, f"{users_out}/{UPDATES}", output, batch_id, refresh)
        joined = user_plans.enrich(batch, users, "left", flag=True).persist()
        write_batch(joined.drop("matched"), f"{output}/left", batch_id)
        write_batch(joined.filter("matched").drop("matched"), f"{output}/inner", batch_id)
        joined.unpersist()

    q = transactions.writeStream.foreachBatch(run)
    return [available_now(q, f"{checkpoint}/enrich", "enrich").start()]


# --- raw topics ----------------------------------------------------------------------------


def start_decode(spark: SparkSession, input_path: str, registry: DataFrame, output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Raw topic records decoded into one typed table per topic, ``output/<topic>``, and a
    quarantine, ``output/quarantine``; each batch is written whole under its batch id."""
    use_rocksdb(spark)
    raw = once(read_log_stream(spark, input_path, "topic_records", max_files_per_trigger), records.TOPIC_ID)
    registry = records.local_registry(registry)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        text = records.decode_text_topics(batch)
        write_batch(text.filter(F.col("reason").isNull()).drop("reason"), f"{output}/text", batch_id)
        decoded = records.decode_avro_topics(batch, registry, list(records.AVRO_TOPICS)).persist()
        for topic in records.AVRO_TOPICS:
            write_batch(records.of_avro_topic(decoded, topic), f"{output}/{topic}", batch_id)
        other = batch.filter(~F.col("topic").isin(records.TEXT_TOPICS + list(records.AVRO_TOPICS))).withColumn("reason", F.lit("unknown_topic"))
        rejected = [df.select(*records.TOPIC_ID, "reason").filter(F.col("reason").isNotNull()) for df in (text, decoded, other)]
        write_batch(reduce(DataFrame.unionByName, rejected), f"{output}/quarantine", batch_id)
        decoded.unpersist()
        batch.unpersist()

    q = raw.writeStream.foreachBatch(run)
    return [available_now(q, f"{checkpoint}/decode", "decode").start()]
