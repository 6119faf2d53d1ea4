"""Reading back what the jobs publish: counts, account statuses and enriched transactions.

A published table is a topic whose last readable record per key counts, the one
with the greatest offset; a null value means the key has no row. Records that cannot
be read change nothing and are listed by ``published_rejects``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.amounts import amount_fraction, amount_whole, is_amount
from ..functions.text import vote_reason
from ..session import finished, new_work_dir
from ..sources.tables import read_table
from . import ledger, records, votes, words
from .records import INNER_TOPIC, LEFT_TOPIC, MONEY_TOPIC, STATUS_TOPIC

COUNT_TOPICS = ["word-counts", "colour-counts"]
WORD_APPLICATION, COLOUR_APPLICATION, BALANCE_APPLICATION = "word-count", "colour", "balance"


def _newest() -> Column:
    """Where a record stands among those of its key: later ones replace earlier ones."""
    return F.struct("_offset", "_partition")


def _count_records(output_records: DataFrame) -> DataFrame:
    """Records of the count topics as stored, with ``reason`` null or why they cannot be read."""
    reason = F.when(F.col("key").isNull() | ~F.is_valid_utf8(F.col("key").cast("string")), "bad_key").when(
        F.length("value") != 8, "bad_count"
    )
    return records.raw_records(output_records, COUNT_TOPICS).withColumn("reason", reason)


def _status_records(output_records: DataFrame, registry: DataFrame) -> DataFrame:
    return records.decode_avro_topic(output_records, registry, STATUS_TOPIC, keep_raw=True)


def published_counts(output_records: DataFrame) -> DataFrame:
    """The current count of every word and colour: ``topic, key, count``."""
    readable = _count_records(output_records).filter(F.col("reason").isNull())
    latest = readable.groupBy("topic", "key").agg(F.max_by("value", _newest()).alias("value"))
    return latest.filter(F.col("value").isNotNull()).select(
        "topic", F.col("key").cast("string").alias("key"), F.conv(F.hex("value"), 16, -10).cast("long").alias("count")
    )


def published_statuses(output_records: DataFrame, registry: DataFrame) -> DataFrame:
    """The current account status of every customer, in the columns of the stored table."""
    readable = _status_records(output_records, registry).filter(F.col("reason").isNull())
    status = F.struct(*ledger.STATUS_COLUMNS, F.col("raw_value").isNull().alias("gone"))
    latest = readable.groupBy("key").agg(F.max_by(status, _newest()).alias("s"))
    return latest.filter(~F.col("s.gone")).select(F.col("key").alias("customer"), *[f"s.{c}" for c in ledger.STATUS_COLUMNS])


def published_transactions(output_records: DataFrame, registry: DataFrame) -> DataFrame:
    """Every enriched transaction record of both join outputs, typed."""
    both = [records.decode_avro_topic(output_records, registry, topic) for topic in (INNER_TOPIC, LEFT_TOPIC)]
    return reduce(DataFrame.unionByName, both).filter(F.col("reason").isNull()).drop("_ts", "schema_id", "reason")


def published_rejects(output_records: DataFrame, registry: DataFrame) -> DataFrame:
    """Published records that cannot be read back, as stored, with the reason."""
    avro = [records.decode_avro_topic(output_records, registry, t, keep_raw=True) for t in (STATUS_TOPIC, INNER_TOPIC, LEFT_TOPIC)]
    stored = [d.select("topic", "_partition", "_offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason") for d in avro]
    counts = _count_records(output_records).select("topic", "_partition", "_offset", "key", "value", "reason")
    return reduce(DataFrame.unionByName, stored, counts).filter(F.col("reason").isNotNull())


def _same_amount(a: Column, b: Column) -> Column:
    """Equal as amounts (``5.0`` and ``5.00``), or as text where one is not an amount."""
    equal = (amount_whole(a) == amount_whole(b)) & (amount_fraction(a) == amount_fraction(b))
    return F.when(is_amount(a) & is_amount(b), equal).otherwise(a == b)


def reconcile_account_status(output_records: DataFrame, stored: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare the stored statuses with the last published ones, customer by customer."""
    p, s = published_statuses(output_records, registry).alias("p"), stored.alias("s")
    same = (
        (F.col("p.number_of_deposits") == F.col("s.number_of_deposits"))
        & (F.unix_millis("p.last_transaction_timestamp") == F.unix_millis("s.last_transaction_timestamp"))
        & _same_amount(F.col("p.balance"), F.col("s.balance"))
    )
    outcome = (
        F.when(F.col("s.customer").isNull(), "only_published").when(F.col("p.customer").isNull(), "only_stored")
        .when(same, "same").otherwise("different")
    )
    return p.join(s, F.col("p.customer") == F.col("s.customer"), "full").select(
        F.coalesce("p.customer", "s.customer").alias("customer"),
        outcome.alias("outcome"),
        F.col("p.balance").alias("published_balance"),
        F.col("s.balance").alias("stored_balance"),
        F.col("p.number_of_deposits").alias("published_deposits"),
        F.col("s.number_of_deposits").alias("stored_deposits"),
    )


def compact_topics(output_records: DataFrame, registry: DataFrame) -> DataFrame:
    """The published log with only the last readable record per key of its tables.

    Last records stay even when their value is null, so that late readers learn of
    deletions. Unreadable records and the topics of events stay whole.
    """
    columns = ["topic", "key", "value", "_partition", "_offset", "_ts"]
    status = _status_records(output_records, registry).drop("key").withColumnsRenamed({"raw_key": "key", "raw_value": "value"})
    tables = status.select(*columns, "reason").unionByName(_count_records(output_records).select(*columns, "reason"))
    last = tables.filter(F.col("reason").isNull()).groupBy("topic", "key").agg(
        F.max_by(F.struct("value", "_partition", "_offset", "_ts"), _newest()).alias("r")
    )
    events = output_records.filter(~F.col("topic").isin(STATUS_TOPIC, *COUNT_TOPICS))
    return (
        last.select("topic", "key", "r.*")
        .unionByName(tables.filter(F.col("reason").isNotNull()).select(*columns))
        .unionByName(records.dedup_copies(events, records.TOPIC_ID).select(*columns))
        .select(*columns)
    )


def write_compacted(output_records: DataFrame, registry: DataFrame, folder: str) -> None:
    """Write the compacted log to ``folder/records`` and the positions it covers to ``folder/ends``.

    The log itself is left alone; ``read_compacted`` adds what was appended since.
    """
    # Ends first: a record appended between the two writes is then read twice, never lost.
    output_records.groupBy("topic", "_partition").agg(F.max("_offset").alias("end")).write.parquet(f"{folder}/ends")
    compact_topics(output_records, registry).write.parquet(f"{folder}/records")


def read_compacted(spark: SparkSession, folder: str, output_records: DataFrame) -> DataFrame:
    """The compacted log followed by the records of the log past the positions it covers."""
    later = output_records.join(spark.read.parquet(f"{folder}/ends"), ["topic", "_partition"], "left").filter(
        F.col("end").isNull() | (F.col("_offset") > F.col("end"))
    )
    both = spark.read.parquet(f"{folder}/records").unionByName(later.drop("end"))
    return records.dedup_copies(both, records.TOPIC_ID)


def _with_read(topic_records: DataFrame, commits: DataFrame, application: str, topic: str) -> DataFrame:
    """Raw records of a topic, and whether ``application`` had ``read`` them: those before its committed position."""
    positions = commits.filter((F.col("application") == application) & (F.col("topic") == topic)).groupBy("_partition").agg(
        F.max("committed_offset").alias("_next")
    )
    records_ = topic_records.filter(F.col("topic") == topic).join(positions, "_partition", "left")
    return records_.withColumn("read", F.coalesce(F.col("_offset") < F.col("_next"), F.lit(False))).drop("_next")


def unread_records(topic_records: DataFrame, commits: DataFrame, application: str, topic: str) -> DataFrame:
    """Raw records of a topic at or past the position that ``application`` committed in their partition."""
    return _with_read(topic_records, commits, application, topic).filter(~F.col("read")).drop("read")


def take_over_counts(output_records: DataFrame, topic_records: DataFrame, commits: DataFrame) -> DataFrame:
    """The published word and colour counts, brought up to date with what the earlier deployment had not read.

    Words of unread lines are added. A colour changes by what the unread votes
    change in the tally of latest votes. Published counts stay, also at 0; others
    have a row only if they changed. Computed from the published counts each time,
    so a later run over grown topics counts nothing twice.
    """
    lines = records.decode_text_records(unread_records(topic_records, commits, WORD_APPLICATION, "text-lines"))
    words_ = words.word_count(lines).select(F.lit("word-counts").alias("topic"), F.col("word").alias("key"), "count")
    ballots = _with_read(topic_records, commits, COLOUR_APPLICATION, "votes")
    tally = lambda raw, sign: votes.latest_choice_tally(records.decode_text_records(raw)).select(
        F.lit("colour-counts").alias("topic"), F.col("colour").alias("key"), (F.col("count") * sign).alias("count")
    )
    changes = words_.unionByName(tally(ballots, 1)).unionByName(tally(ballots.filter("read"), -1)).withColumn("stored", F.lit(False))
    both = published_counts(output_records).withColumn("stored", F.lit(True)).unionByName(changes)
    summed = both.groupBy("topic", "key").agg(F.sum("count").alias("count"), F.max("stored").alias("stored"))
    return summed.filter(F.col("stored") | (F.col("count") != 0)).drop("stored")


def write_counts_takeover(
    spark: SparkSession, folder: str, output_records: DataFrame, topic_records: DataFrame, commits: DataFrame
) -> DataFrame:
    """Write what a new deployment starts from, and return the ``counts``.

    Beside them lie each user's ``latest_votes``, the positions after the last
    record used (``positions``), and the records that could not be used (``quarantine``).
    """
    text = records.decode_text_topics(topic_records)
    ballots = text.filter((F.col("topic") == "votes") & F.col("reason").isNull())
    votes.latest_vote_per_user(votes.vote_rows(ballots)).write.mode("overwrite").parquet(f"{folder}/latest_votes")
    used = topic_records.filter(F.col("topic").isin(records.TEXT_TOPICS))
    used.groupBy("topic", "_partition").agg((F.max("_offset") + 1).alias("next_offset")).write.mode("overwrite").parquet(f"{folder}/positions")
    why = F.when(F.col("topic") == "votes", vote_reason(F.col("value"))).when(F.col("value").isNull(), "null_value")
    bad = text.withColumn("reason", F.coalesce("reason", why)).filter(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    take_over_counts(output_records, topic_records, commits).write.mode("overwrite").parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def take_over_balances(
    spark: SparkSession, table_dir: str, output_records: DataFrame, topic_records: DataFrame, commits: DataFrame, registry: DataFrame
) -> DataFrame:
    """Start a status table from what an earlier deployment published and apply what it had not read.

    Run it again when the topic has grown: the table remembers which records it
    holds (see ``ledger.upsert_account_status``), and only later ones are applied.
    Customers whose published balance is not a valid amount keep it. What cannot be
    read goes to ``quarantine`` in the table's folder: statuses, and deposits with
    the bad amounts among them.
    """
    if not finished(spark, table_dir, "v"):
        ledger.init_versioned(spark, table_dir, published_statuses(output_records, registry))
    unread = unread_records(topic_records, commits, BALANCE_APPLICATION, MONEY_TOPIC)
    deposits = records.balance_rejects(records.decode_avro_topic(unread, registry, MONEY_TOPIC, keep_raw=True))
    statuses = _status_records(output_records, registry).filter(F.col("reason").isNotNull())
    bad = statuses.select("topic", "_partition", "_offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason")
    bad = bad.unionByName(deposits.withColumn("topic", F.lit(MONEY_TOPIC)))
    bad.write.mode("overwrite").parquet(f"{table_dir}/quarantine")
    return ledger.upsert_account_status(spark, table_dir, records.decode_money_records(unread, registry), MONEY_TOPIC)


# --- runners over a folder of tables -------------------------------------------------


def _output(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "output_records"), read_table(spark, tables_dir, "schema_registry")


def published_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_counts(read_table(spark, tables_dir, "output_records"))


def published_transactions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_transactions(*_output(spark, tables_dir))


def published_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_rejects(*_output(spark, tables_dir))


def reconcile_account_status_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, registry = _output(spark, tables_dir)
    return reconcile_account_status(log, read_table(spark, tables_dir, "account_status"), registry)


def compact_output_topics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the compacted log, then read it with whatever was appended since."""
    log, registry = _output(spark, tables_dir)
    folder = new_work_dir(spark, "compacted")
    write_compacted(log, registry, folder)
    return read_compacted(spark, folder, read_table(spark, tables_dir, "output_records"))


def balance_takeover_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, registry = _output(spark, tables_dir)
    topic_records, commits = read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "committed_offsets")
    return take_over_balances(spark, new_work_dir(spark, "takeover"), log, topic_records, commits, registry)


def counts_takeover_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, name) for name in ("output_records", "topic_records", "committed_offsets")]
    return write_counts_takeover(spark, new_work_dir(spark, "counts"), *tables)
