"""The four jobs from topics to topics: any stream of records in, any sink for records out.

Records come as a stream with ``topic, key, value, _partition, _offset, _ts``, from
a broker (``sources.kafka``) or from files (``sources.tables``). Results leave as
``topic, key, value`` through a sink, a function that takes a micro-batch's
records, the name of the job and the batch's number. Everything a job publishes in
a micro-batch goes through one call, so a stop never leaves one of its topics
ahead of another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.amounts import is_amount
from ..functions.binary import int64_be, utf8
from ..functions.text import vote_colour, vote_reason, vote_user, word_tokens
from ..plans import ledger, records, users as user_plans
from . import jobs
from .seen import once
from .sinks import available_now, exists, upsert_sink, write_batch

WORD_TOPIC, VOTE_TOPIC = "text-lines", "votes"
WORD_COUNTS, COLOUR_COUNTS, CLEAN_VOTES = "word-counts", "colour-counts", "clean-votes"
# Topics that are tables, of which the last record per key counts; the others are logs.
TABLE_TOPICS = [WORD_COUNTS, COLOUR_COUNTS, records.STATUS_TOPIC]
# Records that a job cannot process: the key says which record and why, the value is the record's own.
REJECTED = "rejected-records"

Sink = Callable[[DataFrame, str, int], None]


# --- what each job makes of a stream of records -------------------------------------------


def of_topic(raw: DataFrame, topic: str) -> DataFrame:
    """The records of one topic, without copies."""
    return once(raw.filter(F.col("topic") == topic), records.TOPIC_ID)


def text_reason(value_reason: Column | None = None) -> Column:
    """Why a decoded text record cannot be processed, or null."""
    return F.coalesce(F.col("reason"), F.when(F.col("value").isNull(), "null_value") if value_reason is None else value_reason)


def word_counts(lines: DataFrame) -> DataFrame:
    """Encoded running counts of the words in decoded text records."""
    good = lines.filter(text_reason().isNull())
    counts = good.select(F.explode(word_tokens(F.col("value"))).alias("word")).groupBy("word").count()
    return counts.select(utf8(F.col("word")).alias("key"), int64_be(F.col("count")).alias("value"))


def valid_votes(lines: DataFrame) -> DataFrame:
    """User and colour of the decoded vote records that are valid."""
    return lines.filter(text_reason(vote_reason(F.col("value"))).isNull()).select(
        "_partition", "_offset", "_ts", vote_user(F.col("value")).alias("user"), vote_colour(F.col("value")).alias("colour")
    )


def colour_counts(votes: DataFrame) -> DataFrame:
    """Running number of users per colour, each counting for the latest vote."""
    return jobs.tally_deltas(votes).groupBy("colour").agg(F.sum("weight").alias("count"))


def encoded_votes(votes: DataFrame) -> DataFrame:
    return votes.select("_partition", "_offset", utf8(F.col("user")).alias("key"), utf8(F.col("colour")).alias("value"))


def _rejects(raw: DataFrame, registry: DataFrame) -> DataFrame:
    # Of a static batch: every record that some job cannot process.
    text = records.decode_text_topics(raw)
    votes = F.col("topic") == VOTE_TOPIC
    reason = text_reason(F.when(votes, vote_reason(F.col("value"))).when(F.col("value").isNull(), "null_value"))
    found = text.withColumn("reason", reason).select(*records.TOPIC_ID, "reason")
    decoded = records.decode_avro_topics(raw, registry, list(records.AVRO_TOPICS))
    bad_amount = (F.col("kind") == ledger.DEPOSIT_KIND) & ~is_amount(F.col("value"))
    found = found.unionByName(decoded.select(*records.TOPIC_ID, F.coalesce("reason", F.when(bad_amount, "bad_amount")).alias("reason")))
    name = F.concat(F.concat_ws("/", *records.TOPIC_ID), F.lit(" "), "reason")
    return raw.join(found.filter(F.col("reason").isNotNull()), records.TOPIC_ID).select(
        F.lit(REJECTED).alias("topic"), utf8(name).alias("key"), "value"
    )


# --- sinks ----------------------------------------------------------------------------------


def file_sink(path: str) -> Sink:
    """Records as files, a folder per job and micro-batch; a repeated batch replaces its own folder."""
    return lambda batch, job, batch_id: write_batch(batch, f"{path}/job={job}", batch_id)


def broker_sink(servers: str, **options: str) -> Sink:
    """Records to the topics of a message broker; needs the spark-sql-kafka package. See ``committed``."""
    return lambda batch, job, batch_id: batch.write.format("kafka").options(**{"kafka.bootstrap.servers": servers, **options}).save()


def committed(sink: Sink, folder: str) -> Sink:
    """A sink that does not repeat a batch it has finished, for sinks that would append it again.

    Finished batches are marked in ``folder``. Only a stop within a write repeats
    records, which changes no table topic.
    """
    def run(batch: DataFrame, job: str, batch_id: int) -> None:
        spark, mark = batch.sparkSession, f"{folder}/job={job}/batch_id={batch_id}"
        if not exists(spark, f"{mark}/_SUCCESS"):
            sink(batch, job, batch_id)
            spark.range(0).write.mode("overwrite").parquet(mark)

    return run


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """What the topics of a ``file_sink`` hold: ``topic, key, value``, of tables the last record per key."""
    stored = spark.read.schema("topic string, key binary, value binary, job string, batch_id long").parquet(path)
    table = F.col("topic").isin(TABLE_TOPICS)
    last = stored.filter(table).groupBy("topic", "key").agg(F.max_by("value", "batch_id").alias("value"))
    return last.unionByName(stored.filter(~table).select("topic", "key", "value"))


# --- running them -----------------------------------------------------------------------------


def start_jobs(raw: DataFrame, registry: DataFrame, sink: Sink, checkpoint: str) -> list[StreamingQuery]:
    """Start all four jobs on a stream of records; they end when they have processed what there is.

    Run it again with the same ``checkpoint`` to carry on. On the first run the
    stream has to start at the earliest record. Records that a job cannot process
    go to the topic ``rejected-records``.
    """
    spark = raw.sparkSession
    jobs.use_rocksdb(spark)
    registry = records.local_registry(registry)

    def start(name: str, rows: DataFrame, publish: Callable[[DataFrame, int], DataFrame], in_parts: bool = False) -> StreamingQuery:
        def run(batch: DataFrame, batch_id: int) -> None:
            if in_parts:
                # Each part that is published would read the source and the state of the stream anew.
                batch.persist(StorageLevel.DISK_ONLY)
            try:
                sink(publish(batch, batch_id), name, batch_id)
            finally:
                batch.unpersist()

        # Only the aggregates know this mode; for other rows it is the same as appending.
        return available_now(rows.writeStream.outputMode("update").foreachBatch(run), f"{checkpoint}/{name}", name).start()

    to = lambda topic: lambda batch, _: batch.select(F.lit(topic).alias("topic"), "key", "value")
    text = lambda topic: records.decode_text_topics(of_topic(raw, topic), [topic])
    # A vote that comes again changes nothing in the tally, so it needs no memory of records.
    votes = valid_votes(records.decode_text_topics(raw, [VOTE_TOPIC]))
    colours = colour_counts(votes).select(utf8(F.col("colour")).alias("key"), int64_be(F.col("count")).alias("value"))
    money = records.decode_avro_topic(of_topic(raw, records.MONEY_TOPIC), registry, records.MONEY_TOPIC)
    statuses = jobs.balance_state(money.filter(F.col("reason").isNull()))

    def status_records(batch: DataFrame, _: int) -> DataFrame:
        return to(records.STATUS_TOPIC)(records.encode_account_status(jobs.status_columns(batch), registry), _)

    def single_records(batch: DataFrame, _: int) -> DataFrame:
        clean = encoded_votes(valid_votes(records.decode_text_topics(batch, [VOTE_TOPIC])))
        return to(CLEAN_VOTES)(clean, _).unionByName(_rejects(batch, registry))

    def refresh_users() -> list[StreamingQuery]:
        log = records.decode_avro_topic(raw, registry, records.USERS_TOPIC).filter(F.col("reason").isNull())
        sink_ = jobs.latest_users(log).writeStream.outputMode("update").foreachBatch(upsert_sink(f"{checkpoint}/users/updates"))
        return [available_now(sink_, f"{checkpoint}/users/checkpoint", "users").start()]

    def joined_records(batch: DataFrame, batch_id: int) -> DataFrame:
        users = jobs.users_for_batch(spark, f"{checkpoint}/users/updates", f"{checkpoint}/users", batch_id, refresh_users)
        decoded = records.decode_avro_topic(batch, registry, records.TRANSACTIONS_TOPIC, keep_raw=True)
        joined = user_plans.enrich(decoded.filter(F.col("reason").isNull()), users, "left", flag=True, carry=["raw_key"])
        topics = F.when(F.col("matched"), F.array(F.lit(records.INNER_TOPIC), F.lit(records.LEFT_TOPIC)))
        value = records.enriched_value(registry)
        return joined.select(
            F.explode(topics.otherwise(F.array(F.lit(records.LEFT_TOPIC)))).alias("topic"), F.col("raw_key").alias("key"), value.alias("value")
        )

    return [
        start("word-counts", word_counts(text(WORD_TOPIC)), to(WORD_COUNTS)),
        start("colour-counts", colours, to(COLOUR_COUNTS)),
        start("account-status", statuses, status_records),
        start("single-records", once(raw, records.TOPIC_ID), single_records, in_parts=True),
        start("joined-transactions", of_topic(raw, records.TRANSACTIONS_TOPIC), joined_records),
    ]
