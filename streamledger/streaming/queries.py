"""Stream jobs run over a folder of tables: each run starts fresh folders under the shared
checkpoint folder, processes every record with ``availableNow`` and reads the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_log_stream, read_table as read_source, table_path
from . import apps, jobs, topics, versions
from .sinks import UPDATES, read_table, read_updates, run_to_end


def _run(spark: SparkSession, name: str, start, *inputs) -> str:
    work = new_work_dir(spark, name)
    run_to_end(*start(spark, *inputs, f"{work}/out", f"{work}/checkpoint"))
    return f"{work}/out"


def stream_word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_word_count", jobs.start_word_count, table_path(tables_dir, "text_lines"))
    return read_table(spark, f"{out}/{UPDATES}", ["word"])


def stream_word_count_updates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_word_count", jobs.start_word_count, table_path(tables_dir, "text_lines"))
    return read_updates(spark, f"{out}/{UPDATES}")


def stream_tally_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_tally", jobs.start_tally, table_path(tables_dir, "vote_lines"))
    return read_table(spark, f"{out}/{UPDATES}", ["colour"])


def stream_tally_updates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_tally", jobs.start_tally, table_path(tables_dir, "vote_lines"))
    return read_updates(spark, f"{out}/{UPDATES}")


def stream_clean_votes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_clean_votes", jobs.start_clean_votes, table_path(tables_dir, "vote_lines"))
    return spark.read.parquet(f"{out}/clean_votes")


def stream_balance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_balance", jobs.start_balance, table_path(tables_dir, "money_transactions"))
    return read_table(spark, f"{out}/{UPDATES}", ["key"])


def stream_balance_updates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_balance", jobs.start_balance, table_path(tables_dir, "money_transactions"))
    return read_updates(spark, f"{out}/{UPDATES}")


def stream_user_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_user_table", jobs.start_user_table, table_path(tables_dir, "user_log"))
    return read_table(spark, f"{out}/{UPDATES}", ["key"], deleted="_deleted")


def stream_enrich_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(
        spark, "stream_enrich", jobs.start_enrich, table_path(tables_dir, "user_transactions"), table_path(tables_dir, "user_log")
    )
    return enriched_outputs(spark, out)


def enriched_outputs(spark: SparkSession, out: str) -> DataFrame:
    inner = spark.read.parquet(f"{out}/inner").drop("batch_id").withColumn("output", F.lit("inner"))
    left = spark.read.parquet(f"{out}/left").drop("batch_id").withColumn("output", F.lit("left"))
    return inner.unionByName(left).select("output", *[c for c in inner.columns if c != "output"])


def _enrich_two_streams(spark: SparkSession, tables_dir: str) -> str:
    logs = [read_log_stream(spark, table_path(tables_dir, name), name) for name in ("user_transactions", "user_log")]
    work = new_work_dir(spark, "enrich_two_streams")
    run_to_end(*versions.start_enrich_two_streams(*logs, f"{work}/out", f"{work}/checkpoint"))
    return f"{work}/out"


def enrich_two_streams_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tables of transactions with the user current at their arrival, from two streams."""
    return versions.read_enriched(spark, _enrich_two_streams(spark, tables_dir))


def stream_enrich_changing_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer that the enrichment gave while users changed, with its micro-batch."""
    return read_updates(spark, f"{_enrich_two_streams(spark, tables_dir)}/left")


def stream_decode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_source(spark, tables_dir, "schema_registry")
    out = _run(spark, "stream_decode", lambda s, i, o, c: jobs.start_decode(s, i, registry, o, c), table_path(tables_dir, "topic_records"))
    return decode_outcomes(spark, out)


def decode_outcomes(spark: SparkSession, out: str) -> DataFrame:
    from ..plans.records import AVRO_TOPICS

    parts = [
        spark.read.parquet(f"{out}/text").groupBy("topic").agg(F.count(F.lit(1)).alias("records")).withColumn("outcome", F.lit("decoded"))
    ]
    for topic in AVRO_TOPICS:
        parts.append(
            spark.read.parquet(f"{out}/{topic}").agg(F.count(F.lit(1)).alias("records"))
            .withColumn("topic", F.lit(topic)).withColumn("outcome", F.lit("decoded"))
        )
    parts.append(
        spark.read.parquet(f"{out}/quarantine").groupBy("topic").agg(F.count(F.lit(1)).alias("records")).withColumn("outcome", F.lit("rejected"))
    )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.filter(F.col("records") > 0).select("topic", "outcome", "records")


def word_count_app_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "word_count_app", lambda s, i, o, c: apps.start_word_count_app(s, "word-count", i, o, c), table_path(tables_dir, "topic_records"))
    return read_table(spark, f"{out}/records", ["key"])


def colour_app_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "colour_app", lambda s, i, o, c: apps.start_colour_app(s, "favourite-colour", i, o, c), table_path(tables_dir, "topic_records"))
    return read_table(spark, f"{out}/updates", ["colour"])


def balance_app_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_source(spark, tables_dir, "schema_registry")
    out = _run(spark, "balance_app", lambda s, i, o, c: apps.start_balance_app(s, "account-balance", i, registry, o, c), table_path(tables_dir, "topic_records"))
    return read_table(spark, f"{out}/records", ["key"])


def enrich_app_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = read_source(spark, tables_dir, "schema_registry")
    out = _run(spark, "enrich_app", lambda s, i, o, c: apps.start_enrich_app(s, "enrichment", i, registry, o, c), table_path(tables_dir, "topic_records"))
    inner = spark.read.parquet(f"{out}/inner").drop("batch_id").withColumn("output", F.lit("inner"))
    left = spark.read.parquet(f"{out}/left").drop("batch_id").withColumn("output", F.lit("left"))
    return inner.unionByName(left).select("output", "_partition", "_offset", "key", "value")


def all_jobs_on_topics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all four jobs on the raw topics and read back what their output topics hold."""
    work = new_work_dir(spark, "all_jobs")
    raw = read_log_stream(spark, table_path(tables_dir, "topic_records"), "topic_records")
    run_to_end(*topics.start_jobs(raw, read_source(spark, tables_dir, "schema_registry"), topics.file_sink(f"{work}/out"), f"{work}/checkpoint"))
    return topics.read_topics(spark, f"{work}/out").filter(F.col("topic") != topics.REJECTED)
