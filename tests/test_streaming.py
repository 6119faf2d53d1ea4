"""Streams equal their batch twins however the input is cut, and survive restarts and retries."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamledger.plans import ledger, users, votes, words
from streamledger.sources.tables import read_table, table_path
from streamledger.streaming import jobs
from streamledger.streaming.queries import enriched_outputs
from streamledger.streaming.sinks import UPDATES, read_table as read_output, run_to_end

from .compare import spark_rows


def split_into_files(spark, df, folder, pieces, order="_ts"):
    """Write a log as ``pieces`` files by append time, as a producer would have appended them."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order, "_partition", "_offset")))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def run_in_two_goes(spark, df, tmp_path, start, pieces=6, **kw):
    """Append half the files, run; append the rest, run again (a stop and a restart)."""
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    staged = str(tmp_path / "staged")
    split_into_files(spark, df, staged, pieces)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(src)
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    run_to_end(*start(spark, src, out, ckpt, max_files_per_trigger=1, **kw))
    for f in files[half:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    run_to_end(*start(spark, src, out, ckpt, max_files_per_trigger=1, **kw))
    return out, ckpt, src


def test_word_count_stream_equals_batch(spark, odd, tmp_path):
    df = read_table(spark, odd, "text_lines")
    out, _, _ = run_in_two_goes(spark, df, tmp_path, jobs.start_word_count)
    assert spark_rows(read_output(spark, f"{out}/{UPDATES}", ["word"])) == spark_rows(words.word_count(df))
    assert spark.read.parquet(f"{out}/rejects").count() == words.text_line_rejects(df).count()


def test_balance_stream_survives_a_retried_batch(spark, odd, tmp_path):
    df = read_table(spark, odd, "money_transactions")
    out, ckpt, src = run_in_two_goes(spark, df, tmp_path, jobs.start_balance)
    # A failure after the output write but before the commit: the last batch runs again.
    commits = sorted(int(f) for f in os.listdir(f"{ckpt}/balance/commits") if f.isdigit())
    os.remove(f"{ckpt}/balance/commits/{commits[-1]}")
    if os.path.exists(f"{ckpt}/balance/commits/.{commits[-1]}.crc"):
        os.remove(f"{ckpt}/balance/commits/.{commits[-1]}.crc")
    run_to_end(*jobs.start_balance(spark, src, out, ckpt, max_files_per_trigger=1))
    assert spark_rows(read_output(spark, f"{out}/{UPDATES}", ["key"])) == spark_rows(ledger.account_balance(df))
    assert spark.read.parquet(f"{out}/rejects").count() == ledger.money_rejects(df).count()


def test_tally_stream_with_late_votes_equals_batch(spark, sf, tmp_path):
    df = read_table(spark, sf, "vote_lines")
    # Files arrive out of log order: later votes first, so older votes come late.
    out, _, _ = run_in_two_goes(spark, df.withColumn("_rev", -F.unix_micros("_ts")), tmp_path, lambda s, i, o, c, **k: jobs.start_tally(s, i, o, c, **k))
    assert spark_rows(read_output(spark, f"{out}/{UPDATES}", ["colour"])) == spark_rows(votes.latest_choice_tally(df))
    clean = spark.read.parquet(f"{out}/clean_votes")
    assert spark_rows(clean) == spark_rows(votes.clean_votes(df))


def test_user_table_stream_equals_batch(spark, odd, tmp_path):
    df = read_table(spark, odd, "user_log")
    out, _, _ = run_in_two_goes(spark, df, tmp_path, jobs.start_user_table)
    got = read_output(spark, f"{out}/{UPDATES}", ["key"], deleted="_deleted")
    assert spark_rows(got) == spark_rows(users.latest_user_table(df))


def test_enrich_stream_equals_batch_when_users_do_not_change(spark, sf, tmp_path):
    tx = read_table(spark, sf, "user_transactions")
    users_path = table_path(sf, "user_log")
    out, _, _ = run_in_two_goes(spark, tx, tmp_path, lambda s, i, o, c, **k: jobs.start_enrich(s, i, users_path, o, c, **k))
    both = enriched_outputs(spark, out)
    log = read_table(spark, sf, "user_log")
    assert spark_rows(both.filter("output = 'left'").drop("output")) == spark_rows(users.enrich_left(tx, log))
    assert spark_rows(both.filter("output = 'inner'").drop("output")) == spark_rows(users.enrich_inner(tx, log))


def test_users_are_refreshed_between_micro_batches(spark, tmp_path):
    log, out, ckpt = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def append(key, offset):
        row = "CAST({0} AS long) key, CAST({0} AS long) id, 'u{0}' name, now() last_updated, 0 _partition, CAST({1} AS long) _offset, now() _ts"
        spark.sql("SELECT " + row.format(key, offset)).write.mode("append").parquet(log)

    def users_seen(batch_id):
        refresh = lambda: jobs.start_user_table(spark, log, f"{out}/users", ckpt)
        return {r.key for r in jobs.users_for_batch(spark, f"{out}/users/{UPDATES}", out, batch_id, refresh).collect()}

    os.makedirs(log)
    assert users_seen(0) == set()
    append(1, 0)
    assert users_seen(1) == {1}
    append(2, 1)
    assert users_seen(2) == {1, 2}
    # A retried batch sees what it saw at first.
    assert users_seen(1) == {1} and users_seen(0) == set()


def test_ordered_fold_stream_equals_batch(spark, odd, tmp_path):
    from streamledger.operators.fold import fold_stream
    from streamledger.streaming.sinks import upsert_sink, available_now

    df = read_table(spark, odd, "money_transactions")
    deposits = ledger.valid_deposits(df).select("key", "_partition", "_offset", "value", F.unix_micros("timestamp").alias("ts_us"))
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Files in key order (_partition, _offset), as the log appends them.
    split_into_files(spark, deposits.withColumn("_ts", F.lit(None).cast("timestamp")), src, 4, order="_partition")

    def start(s):
        stream = s.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(src)
        folded = fold_stream(stream.drop("_ts"), ["key"], ["_partition", "_offset"], ledger.BALANCE_FOLD)
        return [available_now(folded.writeStream.outputMode("update").foreachBatch(upsert_sink(out)), str(tmp_path / "ckpt"), "fold").start()]

    run_to_end(*start(spark))
    got = ledger.fold_result_columns(read_output(spark, out, ["key"]))
    assert spark_rows(got) == spark_rows(ledger.account_balance(df))


def test_compacted_update_log_reads_the_same(spark, odd, tmp_path):
    from streamledger.streaming.sinks import compact

    df = read_table(spark, odd, "user_log")
    out, ckpt, src = run_in_two_goes(spark, df, tmp_path, jobs.start_user_table)
    updates = f"{out}/{UPDATES}"
    before = spark_rows(read_output(spark, updates, ["key"], deleted="_deleted"))
    assert compact(spark, updates, ["key"]) is not None
    assert spark_rows(read_output(spark, updates, ["key"], deleted="_deleted")) == before
    assert before == spark_rows(users.latest_user_table(df))
