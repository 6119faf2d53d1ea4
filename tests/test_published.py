"""Published topics read back: against plain Python over the same bytes, and by their laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamledger.plans import ledger, published, records, votes, words
from streamledger.sources.tables import read_table

from .compare import spark_rows


@pytest.fixture(params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def output(spark, folder):
    return read_table(spark, folder, "output_records"), read_table(spark, folder, "schema_registry")


def is_text(raw):
    try:
        return raw is not None and (bytes(raw).decode("utf-8") or True)
    except UnicodeDecodeError:
        return False


def test_counts_equal_plain_python(spark, folder):
    log, _ = output(spark, folder)
    last = {}
    for r in sorted(log.filter(F.col("topic").isin(published.COUNT_TOPICS)).collect(), key=lambda r: (r._offset, r._partition)):
        if is_text(r.key) and (r.value is None or len(r.value) == 8):
            last[r.topic, bytes(r.key).decode()] = r.value
    expected = {k: int.from_bytes(v, "big", signed=True) for k, v in last.items() if v is not None}
    got = {(r.topic, r.key): r["count"] for r in published.published_counts(log).collect()}
    assert got == expected and got


def test_transactions_encode_back_to_their_bytes(spark, sf):
    log, registry = output(spark, sf)
    typed = published.published_transactions(log, registry)
    stored = {(r.topic, r._partition, r._offset): bytes(r.value) for r in log.filter(F.col("value").isNotNull()).collect()}
    for topic in (records.INNER_TOPIC, records.LEFT_TOPIC):
        again = records.encode_enriched(typed.filter(F.col("topic") == topic), registry, F.lit(None)).collect()
        assert again and all(bytes(r.value) == stored[topic, r._partition, r._offset] for r in again)


def test_every_published_record_is_read_or_rejected(spark, folder):
    log, registry = output(spark, folder)
    joined = log.filter(F.col("topic").isin(records.INNER_TOPIC, records.LEFT_TOPIC)).dropDuplicates(records.TOPIC_ID)
    rejects = published.published_rejects(log, registry).filter(F.col("topic").isin(records.INNER_TOPIC, records.LEFT_TOPIC))
    assert published.published_transactions(log, registry).count() + rejects.count() == joined.count()


def test_compaction_keeps_every_table(spark, folder):
    log, registry = output(spark, folder)
    once = published.compact_topics(log, registry)
    assert spark_rows(published.compact_topics(once, registry)) == spark_rows(once)
    assert spark_rows(published.published_counts(once)) == spark_rows(published.published_counts(log))
    assert spark_rows(published.published_statuses(once, registry)) == spark_rows(published.published_statuses(log, registry))
    assert once.count() < log.dropDuplicates(records.TOPIC_ID).count()


def test_records_appended_after_compaction_are_read(spark, sf, tmp_path):
    log, registry = output(spark, sf)
    cut = log.agg(F.percentile_approx("_offset", 0.5)).first()[0]
    published.write_compacted(log.filter(F.col("_offset") <= cut), registry, str(tmp_path / "c"))
    whole = published.read_compacted(spark, str(tmp_path / "c"), log)
    assert spark_rows(published.published_counts(whole)) == spark_rows(published.published_counts(log))


def test_reconciliation(spark, sf):
    log, registry = output(spark, sf)
    statuses = published.published_statuses(log, registry)
    assert {r.outcome for r in published.reconcile_account_status(log, statuses, registry).collect()} == {"same"}
    # 5.0 and 5.00 are the same amount; another number of deposits is not the same status.
    padded = statuses.withColumn("balance", F.when(F.col("balance").contains("."), F.concat("balance", F.lit("0"))).otherwise(F.col("balance")))
    outcomes = {r.outcome for r in published.reconcile_account_status(log, padded.filter("length(balance) < 18"), registry).collect()}
    assert "different" not in outcomes
    more = statuses.withColumn("number_of_deposits", F.col("number_of_deposits") + 1)
    assert {r.outcome for r in published.reconcile_account_status(log, more, registry).collect()} == {"different"}


def test_takeover(spark, sf, tmp_path):
    log, registry = output(spark, sf)
    raw, commits = read_table(spark, sf, "topic_records"), read_table(spark, sf, "committed_offsets")
    money = records.decode_money_records(raw, registry)
    nobody = log.limit(0)
    # Nothing published and nothing committed: the balances of the whole log.
    fresh = published.take_over_balances(spark, str(tmp_path / "a"), nobody, raw, commits.limit(0), registry)
    assert spark_rows(fresh) == spark_rows(ledger.account_balance(money))
    # Everything committed: the published statuses.
    ends = raw.filter(F.col("topic") == records.MONEY_TOPIC).groupBy("topic", "_partition").agg((F.max("_offset") + 1).alias("committed_offset"))
    read = ends.withColumn("application", F.lit("balance"))
    same = published.take_over_balances(spark, str(tmp_path / "b"), log, raw, read, registry)
    assert spark_rows(same) == spark_rows(published.published_statuses(log, registry))


def test_takeover_goes_on_when_the_topic_has_grown(spark, sf, tmp_path):
    log, registry = output(spark, sf)
    raw, commits = read_table(spark, sf, "topic_records"), read_table(spark, sf, "committed_offsets")
    take_over = lambda folder, topic: spark_rows(published.take_over_balances(spark, str(tmp_path / folder), log, topic, commits, registry))
    first = take_over("grown", raw.filter("_offset % 3 = 0"))
    once = take_over("once", raw)
    assert take_over("grown", raw) == take_over("grown", raw) == once != first
    bad = spark.read.parquet(str(tmp_path / "once/quarantine"))
    assert {r.topic for r in bad.select("topic").distinct().collect()} == {"money-transactions", "account-status"}


def test_balance_rejects_match_the_decoders(spark, folder):
    raw, registry = read_table(spark, folder, "topic_records"), read_table(spark, folder, "schema_registry")
    got = records.balance_app_rejects({"a": raw}, registry)
    undecodable = records.record_decode_rejects(raw, registry).filter(F.col("topic") == records.MONEY_TOPIC)
    bad = ledger.money_rejects(records.decode_money_records(raw, registry))
    expected = undecodable.select("_partition", "_offset", "reason").unionByName(bad.select("_partition", "_offset", "reason"))
    assert spark_rows(got.select("_partition", "_offset", "reason")) == spark_rows(expected)


def test_counts_takeover(spark, folder, tmp_path):
    log, _ = output(spark, folder)
    raw, commits = read_table(spark, folder, "topic_records"), read_table(spark, folder, "committed_offsets")
    opening = {(r.topic, r.key): r["count"] for r in published.published_counts(log).collect()}
    next_offset = {}
    for r in commits.collect():
        at = (r.application, r.topic, r._partition)
        next_offset[at] = max(next_offset.get(at, 0), r.committed_offset)
    seen, expected, before, after = set(), Counter(opening), {}, {}
    for r in sorted(raw.filter(F.col("topic").isin("text-lines", "votes")).collect(), key=lambda r: (r._ts, r._partition, r._offset)):
        if (r.topic, r._partition, r._offset) in seen or r.value is None or not is_text(r.value) or not (r.key is None or is_text(r.key)):
            continue
        seen.add((r.topic, r._partition, r._offset))
        line, application = bytes(r.value).decode(), "word-count" if r.topic == "text-lines" else "colour"
        unread = r._offset >= next_offset.get((application, r.topic, r._partition), 0)
        if r.topic == "votes":
            for table in [after] if unread else [before, after]:
                table[line] = r
    # Words are split by the library's own rule, which has tests of its own.
    unread = published.unread_records(raw, commits, "word-count", "text-lines")
    for r in words.word_count(records.decode_text_records(unread)).collect():
        expected["word-counts", r.word] += r["count"]
    for lines, sign in ((after, 1), (before, -1)):
        ballots = spark.createDataFrame(list(lines.values()), raw.schema) if lines else raw.limit(0)
        for r in votes.latest_choice_tally(records.decode_text_records(ballots)).collect():
            expected["colour-counts", r.colour] += sign * r["count"]
    got = {(r.topic, r.key): r["count"] for r in published.write_counts_takeover(spark, str(tmp_path), log, raw, commits).collect()}
    assert got == {k: n for k, n in expected.items() if n or k in opening} and got != opening
    # With everything read, the published counts stay as they are.
    ends = spark.read.parquet(f"{tmp_path}/positions").withColumnRenamed("next_offset", "committed_offset")
    read = ends.withColumn("application", F.when(F.col("topic") == "votes", "colour").otherwise("word-count"))
    assert {(r.topic, r.key): r["count"] for r in published.take_over_counts(log, raw, read).collect()} == opening
