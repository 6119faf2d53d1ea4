"""The four jobs as deployed: raw topic records in, encoded records out.

Each app takes an application id (which names its checkpoint and so decides
where a restart resumes), the input folder of raw topic records, the registry
table, and output and checkpoint folders. On the first run it reads from the
earliest record; later runs carry on from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import vote_reason
from ..plans import records, users as user_plans
from ..sources.logs import RECORD_ID
from ..sources.tables import read_log_stream
from . import jobs
from .sinks import available_now, upsert_sink, write_batch
from .topics import VOTE_TOPIC, WORD_TOPIC, colour_counts, encoded_votes, of_topic, text_reason, valid_votes, word_counts

def _small(spark: SparkSession, registry: DataFrame) -> DataFrame:
    """The registry as a local table, so a stream does not rescan it."""
    return records.local_registry(registry)


def _few(rejects: DataFrame) -> DataFrame:
    """Rejected records without copies: so few that each may have its own state entry."""
    return rejects.dropDuplicates(records.TOPIC_ID)


def start_word_count_app(spark: SparkSession, application_id: str, input_path: str, output: str, checkpoint: str, max_files_per_trigger=None) -> list[StreamingQuery]:
    """Text topic in; count updates appended to ``output/records`` as (UTF-8 word, 8-byte count)."""
    jobs.use_rocksdb(spark)
    ckpt = f"{checkpoint}/{application_id}"
    raw = read_log_stream(spark, input_path, "topic_records", max_files_per_trigger)
    counts = word_counts(records.decode_text_topics(of_topic(raw, WORD_TOPIC), [WORD_TOPIC]))
    rejects = records.decode_text_topics(raw, [WORD_TOPIC]).withColumn("reason", text_reason()).filter(F.col("reason").isNotNull())
    q1 = counts.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{output}/records"))
    q2 = _few(rejects.select(*records.TOPIC_ID, "reason")).writeStream.format("parquet").option("path", f"{output}/quarantine")
    return [available_now(q1, f"{ckpt}/counts", f"{application_id}-counts").start(),
            available_now(q2, f"{ckpt}/quarantine", f"{application_id}-quarantine").start()]


def start_colour_app(spark: SparkSession, application_id: str, input_path: str, output: str, checkpoint: str, max_files_per_trigger=None) -> list[StreamingQuery]:
    """Votes topic in; cleaned votes to ``output/clean_votes`` (UTF-8 user and colour),
    colour counts upserted into ``output/updates``, bad records to ``output/quarantine``."""
    jobs.use_rocksdb(spark)
    ckpt = f"{checkpoint}/{application_id}"
    raw = read_log_stream(spark, input_path, "topic_records", max_files_per_trigger)
    decoded = records.decode_text_topics(raw, [VOTE_TOPIC])
    # A vote that comes again changes nothing in the tally, so only the published votes need their copies removed.
    counts = colour_counts(valid_votes(decoded))
    intermediate = encoded_votes(valid_votes(records.decode_text_topics(of_topic(raw, VOTE_TOPIC), [VOTE_TOPIC])))
    rejects = decoded.withColumn("reason", text_reason(vote_reason(F.col("value")))).filter(F.col("reason").isNotNull())
    quarantine = _few(rejects.select(*records.TOPIC_ID, "value", "reason"))
    return [
        available_now(counts.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{output}/updates")), f"{ckpt}/tally", f"{application_id}-tally").start(),
        available_now(intermediate.writeStream.format("parquet").option("path", f"{output}/clean_votes"), f"{ckpt}/clean", f"{application_id}-clean").start(),
        available_now(quarantine.writeStream.format("parquet").option("path", f"{output}/quarantine"), f"{ckpt}/quarantine", f"{application_id}-quarantine").start(),
    ]


def start_balance_app(spark: SparkSession, application_id: str, input_path: str, registry: DataFrame, output: str, checkpoint: str, max_files_per_trigger=None) -> list[StreamingQuery]:
    """Framed Avro deposits in; framed Avro account statuses (registry subject
    ``account-status-value``) upserted per micro-batch into ``output/records``; records it
    cannot apply, as stored and with the reason, to ``output/quarantine``."""
    jobs.use_rocksdb(spark)
    ckpt = f"{checkpoint}/{application_id}"
    registry = _small(spark, registry)
    raw = read_log_stream(spark, input_path, "topic_records", max_files_per_trigger)
    good = records.decode_avro_topic(of_topic(raw, records.MONEY_TOPIC), registry, records.MONEY_TOPIC).filter(F.col("reason").isNull())
    ledger_state = jobs.balance_state(good)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(records.encode_account_status(jobs.status_columns(batch), registry), f"{output}/records", batch_id)

    decoded = records.decode_avro_topic(raw, registry, records.MONEY_TOPIC, keep_raw=True)
    quarantine = records.balance_rejects(decoded).dropDuplicates(RECORD_ID)
    return [
        available_now(ledger_state.writeStream.outputMode("update").foreachBatch(publish), f"{ckpt}/balance", f"{application_id}-balance").start(),
        available_now(quarantine.writeStream.format("parquet").option("path", f"{output}/quarantine"), f"{ckpt}/quarantine", f"{application_id}-quarantine").start(),
    ]


def start_enrich_app(spark: SparkSession, application_id: str, input_path: str, registry: DataFrame, output: str, checkpoint: str, max_files_per_trigger=None) -> list[StreamingQuery]:
    """Users and transactions topics in; two encoded outputs, ``output/inner`` and ``output/left``.

    Before each micro-batch of transactions, the users topic is read to its end
    into ``output/users`` (the latest record per key, deletions marked), so the
    table is complete and current. A retried batch sees the same users, and earlier
    output is never revised. Undecodable transactions go to ``output/quarantine``,
    undecodable user records to ``output/user_quarantine``.
    """
    jobs.use_rocksdb(spark)
    ckpt = f"{checkpoint}/{application_id}"
    registry = _small(spark, registry)
    users_out = f"{output}/users"
    raw = read_log_stream(spark, input_path, "topic_records", max_files_per_trigger)
    user_records = records.decode_avro_topic(raw, registry, records.USERS_TOPIC)

    def refresh() -> list[StreamingQuery]:
        users = jobs.latest_users(user_records.filter(F.col("reason").isNull()))
        rejects = _few(user_records.filter(F.col("reason").isNotNull()).select(*records.TOPIC_ID, "reason"))
        return [
            available_now(users.writeStream.outputMode("update").foreachBatch(upsert_sink(f"{users_out}/updates")), f"{ckpt}/users", f"{application_id}-users").start(),
            available_now(rejects.writeStream.format("parquet").option("path", f"{output}/user_quarantine"), f"{ckpt}/user_quarantine", f"{application_id}-user-quarantine").start(),
        ]

    transactions = records.decode_avro_topic(of_topic(raw, records.TRANSACTIONS_TOPIC), registry, records.TRANSACTIONS_TOPIC, keep_raw=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        users = jobs.users_for_batch(spark, f"{users_out}/updates", output, batch_id, refresh)
        batch.persist()
        joined = user_plans.enrich(batch.filter(F.col("reason").isNull()), users, "left", flag=True, carry=["raw_key"]).persist()
        for name, rows in [("left", joined), ("inner", joined.filter("matched"))]:
            write_batch(records.encode_enriched(rows, registry, F.col("raw_key")), f"{output}/{name}", batch_id)
        write_batch(batch.filter(F.col("reason").isNotNull()).select(*records.TOPIC_ID, "reason"), f"{output}/quarantine", batch_id)
        joined.unpersist()
        batch.unpersist()

    tx_query = available_now(transactions.writeStream.foreachBatch(run), f"{ckpt}/enrich", f"{application_id}-enrich").start()
    return [tx_query]
