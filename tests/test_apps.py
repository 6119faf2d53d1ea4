"""The deployed apps and the decode stream equal the batch jobs over the decoded topics."""

from pyspark.sql import functions as F

from streamledger.plans import ledger, records, users, votes, words
from streamledger.sources.tables import read_table, table_path
from streamledger.streaming import apps, jobs
from streamledger.streaming.queries import decode_outcomes
from streamledger.streaming.sinks import read_table as read_output, run_to_end

from .compare import spark_rows
from .test_streaming import run_in_two_goes


def as_text_log(decoded):
    return decoded.select("key", "value", "_partition", "_offset", "_ts")


def test_word_count_app(spark, odd, tmp_path):
    raw = read_table(spark, odd, "topic_records")
    out, _, _ = run_in_two_goes(spark, raw, tmp_path, lambda s, i, o, c, **k: apps.start_word_count_app(s, "wc", i, o, c, **k))
    text = records.decode_text_records(raw).filter(F.col("topic") == "text-lines")
    expected = words.encode_word_counts(words.word_count(as_text_log(text)))
    assert spark_rows(read_output(spark, f"{out}/records", ["key"])) == spark_rows(expected)


def test_colour_app(spark, odd, tmp_path):
    raw = read_table(spark, odd, "topic_records")
    out, _, _ = run_in_two_goes(spark, raw, tmp_path, lambda s, i, o, c, **k: apps.start_colour_app(s, "colour", i, o, c, **k))
    text = records.decode_text_records(raw).filter(F.col("topic") == "votes")
    expected = votes.latest_choice_tally(as_text_log(text))
    assert spark_rows(read_output(spark, f"{out}/updates", ["colour"])) == spark_rows(expected)
    assert spark.read.parquet(f"{out}/clean_votes").count() == votes.clean_votes(as_text_log(text)).count()


def test_balance_app(spark, odd, tmp_path):
    raw, registry = read_table(spark, odd, "topic_records"), read_table(spark, odd, "schema_registry")
    out, _, _ = run_in_two_goes(spark, raw, tmp_path, lambda s, i, o, c, **k: apps.start_balance_app(s, "balance", i, registry, o, c, **k))
    money = records.decode_money_records(raw, registry)
    expected = records.encode_account_status(ledger.account_balance(money), registry)
    assert spark_rows(read_output(spark, f"{out}/records", ["key"])) == spark_rows(expected)


def test_enrich_app(spark, odd, tmp_path):
    raw, registry = read_table(spark, odd, "topic_records"), read_table(spark, odd, "schema_registry")
    out = str(tmp_path / "out")
    run_to_end(*apps.start_enrich_app(spark, "enrich", table_path(odd, "topic_records"), registry, out, str(tmp_path / "ckpt")))
    bad_users = records.record_decode_rejects(raw, registry).filter(F.col("topic") == records.USERS_TOPIC)
    assert spark.read.parquet(f"{out}/user_quarantine").count() == bad_users.count() > 0
    tx = records.decode_avro_topic(raw, registry, records.TRANSACTIONS_TOPIC, keep_raw=True).filter(F.col("reason").isNull())
    user_log = records.decode_user_records(raw, registry)
    for how in ("left", "inner"):
        enriched = users.enrich(tx, users.latest_user_table(user_log), how).join(tx.select("_partition", "_offset", "raw_key"), ["_partition", "_offset"])
        expected = records.encode_enriched(enriched, registry, F.col("raw_key"))
        assert spark_rows(spark.read.parquet(f"{out}/{how}").drop("batch_id")) == spark_rows(expected)


def test_decode_stream(spark, odd, tmp_path):
    raw, registry = read_table(spark, odd, "topic_records"), read_table(spark, odd, "schema_registry")
    out, _, _ = run_in_two_goes(spark, raw, tmp_path, lambda s, i, o, c, **k: jobs.start_decode(s, i, registry, o, c, **k))
    got = {(r.topic, r.outcome): r.records for r in decode_outcomes(spark, out).collect()}
    rejected = records.record_decode_rejects(raw, registry).groupBy("topic").count().collect()
    expected = {(r.topic, "rejected"): r["count"] for r in rejected}
    for topic, df in [("money-transactions", records.decode_money_records(raw, registry)),
                      ("users", records.decode_user_records(raw, registry)),
                      ("user-transactions", records.decode_transaction_records(raw, registry))]:
        expected[(topic, "decoded")] = df.count()
    for r in records.decode_text_records(raw).groupBy("topic").count().collect():
        expected[(r.topic, "decoded")] = r["count"]
    assert got == {k: v for k, v in expected.items() if v}
