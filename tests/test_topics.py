"""All jobs from topics to topics equal the batch jobs, also after a stop and with a sink that fails."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamledger.plans import ledger, records, users, votes, words
from streamledger.sources.tables import read_log_stream, read_table
from streamledger.streaming import topics
from streamledger.streaming.sinks import run_to_end

from .compare import spark_rows


def expected_records(spark, folder):
    """What the output topics should hold, from the batch jobs over the decoded topics."""
    raw, registry = read_table(spark, folder, "topic_records"), read_table(spark, folder, "schema_registry")
    text = lambda topic: records.decode_text_records(raw).filter(F.col("topic") == topic).select("key", "value", "_partition", "_offset", "_ts")
    tx = records.decode_avro_topic(raw, registry, records.TRANSACTIONS_TOPIC, keep_raw=True).filter(F.col("reason").isNull())
    table = users.latest_user_table(records.decode_user_records(raw, registry))
    tally = votes.latest_choice_tally(text("votes"))
    found = {
        "word-counts": words.encode_word_counts(words.word_count(text("text-lines"))),
        "colour-counts": tally.select(topics.utf8(F.col("colour")), topics.int64_be(F.col("count"))),
        "account-status": records.encode_account_status(ledger.account_balance(records.decode_money_records(raw, registry)), registry),
        "clean-votes": topics.encoded_votes(votes.clean_votes(text("votes"))).select("key", "value"),
    }
    for how in ("inner", "left"):
        joined = users.enrich(tx, table, how, carry=["raw_key"])
        found[f"{how}-joined-transactions"] = records.encode_enriched(joined, registry, F.col("raw_key")).select("key", "value")
    return {topic: spark_rows(df) for topic, df in found.items()}


def test_all_jobs_after_a_stop_within_a_sink(spark, odd, tmp_path):
    raw, registry = read_table(spark, odd, "topic_records"), read_table(spark, odd, "schema_registry")
    source, out, failed = str(tmp_path / "in"), str(tmp_path / "out"), []
    sink = topics.file_sink(out)

    def failing(batch, job, batch_id):
        sink(batch, job, batch_id)
        # Each job once ends after its records were written and before Spark notes the batch as done.
        if batch_id == 1 and job not in failed:
            failed.append(job)
            raise RuntimeError("stopped")

    def run():
        stream = read_log_stream(spark, source, "topic_records", max_files_per_trigger=1)
        for query in topics.start_jobs(stream, registry, failing, str(tmp_path / "checkpoint")):
            try:
                run_to_end(query)
            except Exception:
                assert query.name in failed

    # All users arrive before the first run ends, as the joined topics want their whole table.
    early = (F.col("topic") == records.USERS_TOPIC) | (F.col("_offset") % 2 == 0)
    for part in (early, ~early):
        raw.filter(part).repartition(2).write.mode("append").parquet(source)
        run()
    run()
    assert len(failed) == 5
    stored = topics.read_topics(spark, out)
    for topic, rows in expected_records(spark, odd).items():
        assert rows and spark_rows(stored.filter(F.col("topic") == topic).select("key", "value")) == rows, topic
    bad = stored.filter(F.col("topic") == topics.REJECTED).select(F.split(F.col("key").cast("string"), " ")[0].alias("id"))
    undecodable = records.record_decode_rejects(raw, registry).filter("reason != 'unknown_topic'").select(F.concat_ws("/", *records.TOPIC_ID).alias("id"))
    assert undecodable.exceptAll(bad).count() == 0 and bad.distinct().count() == bad.count()


def test_a_finished_batch_is_not_repeated(spark, tmp_path):
    sent = []
    sink = topics.committed(lambda batch, job, batch_id: sent.append((job, batch_id)), str(tmp_path))
    for batch_id in (0, 0, 1):
        sink(spark.range(1), "counts", batch_id)
    assert sent == [("counts", 0), ("counts", 1)]


def test_records_published_in_parts_are_read_from_the_stream_once(spark, odd, tmp_path):
    source, plans = str(tmp_path / "in"), {}
    read_table(spark, odd, "topic_records").limit(50).write.parquet(source)

    def sink(batch, job, batch_id):
        plans[job] = batch._jdf.queryExecution().optimizedPlan().toString()
        batch.write.format("noop").mode("overwrite").save()

    stream = read_log_stream(spark, source, "topic_records")
    run_to_end(*topics.start_jobs(stream, read_table(spark, odd, "schema_registry"), sink, str(tmp_path / "checkpoint")))
    # Every part reads the kept batch.
    kept = [line for line in plans["single-records"].splitlines() if "LogicalRDD" in line]
    assert "InMemoryRelation" in plans["single-records"] and not kept
