"""One key with a third of all records: results stay exact and no task gets the whole key."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamledger.plans import ledger, users, votes, words
from streamledger.sources import logs
from streamledger.sources.logs import LOG_ORDER, offset_bucket_width, order_cuts, range_of
from streamledger.sources.tables import MONEY_TRANSACTIONS, read_table

from .compare import spark_rows

N = 30_000


@pytest.fixture
def hot_log(spark):
    """Made-up deposits: key 'hot' holds a third of the records, the rest spread over 500 keys."""
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("key"),
        F.format_string("%d.%d", F.col("id") % 97, F.col("id") % 10).alias("value"),
        F.lit("deposit").alias("kind"),
        F.timestamp_seconds(F.lit(int(t0.timestamp())) + (F.col("id") * 7919) % N).alias("timestamp"),
        F.lit(0).alias("_partition"),
        F.col("id").alias("_offset"),
        F.timestamp_seconds(F.lit(int(t0.timestamp())) + F.col("id")).alias("_ts"),
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in MONEY_TRANSACTIONS.fields])


def test_hot_key_changelog_is_exact_and_spread(spark, hot_log):
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = ledger.balance_changelog(hot_log, offsets_per_bucket=1000)
        shares = log.filter(F.col("key") == "hot").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    hot_rows = sum(r["count"] for r in shares)
    assert hot_rows == N // 3
    assert len(shares) > 1 and max(r["count"] for r in shares) < hot_rows * 0.5

    w = Window.partitionBy("key").orderBy("_offset").rowsBetween(Window.unboundedPreceding, 0)
    plain = hot_log.select(
        "key", "_offset",
        F.sum(F.col("value").cast("decimal(38,18)")).over(w).alias("s"),
        F.count(F.lit(1)).over(w).cast("int").alias("n"),
    )
    got = log.select("key", "_offset", F.col("balance").cast("decimal(38,18)").alias("s"), F.col("number_of_deposits").alias("n"))
    assert spark_rows(got) == spark_rows(plain)


def test_sized_ranges_stay_under_the_target(spark, hot_log, sf):
    width = offset_bucket_width(hot_log, rows_per_bucket=1000)
    per_range = hot_log.groupBy("key", "_partition", F.expr(f"_offset div {width}")).count()
    assert per_range.agg(F.max("count")).first()[0] <= 1000
    lines = read_table(spark, sf, "text_lines")
    place = range_of(order_cuts(lines, LOG_ORDER, rows_per_range=500), F.unix_micros("_ts"), F.col("_partition"), F.col("_offset"))
    busiest = lines.groupBy(place).count().agg(F.max("count")).first()[0]
    assert busiest <= 500 * 2  # cuts come from a sample


@pytest.mark.parametrize("spread_micros", [1_000_000, 1])
def test_a_log_loaded_in_one_second_is_cut_into_even_ranges(spark, spread_micros):
    # Made-up bulk load: one old record, then all others within a second or at one instant.
    ts = F.when(F.col("id") == 0, F.lit(0)).otherwise(F.lit(1_767_225_600_000_000) + F.col("id") * 7919 % spread_micros)
    log = spark.range(20_000).select(
        F.timestamp_micros(ts).alias("_ts"), (F.col("id") % 3).cast("int").alias("_partition"), F.col("id").alias("_offset")
    )
    cuts = order_cuts(log, LOG_ORDER, rows_per_range=1000)
    place = range_of(cuts, F.unix_micros("_ts"), F.col("_partition"), F.col("_offset"))
    rows = [tuple(r) for r in log.select(F.unix_micros("_ts"), "_partition", "_offset", place).collect()]
    assert all(n == sum(c <= tuple(at) for c in cuts) for *at, n in rows)
    sizes = Counter(n for *_, n in rows)
    assert len(sizes) >= 18 and max(sizes.values()) <= 2000


def test_changelogs_are_the_same_over_many_ranges(spark, sf, monkeypatch):
    jobs = {
        "text_lines": words.word_count_changelog, "vote_lines": votes.tally_changelog,
        "user_log": lambda log: users.enrich_as_of(read_table(spark, sf, "user_transactions"), log, "left"),
    }
    whole = {table: spark_rows(job(read_table(spark, sf, table))) for table, job in jobs.items()}
    cut = logs.order_cuts
    small = lambda df, order, weight=None: cut(df, order, rows_per_range=300, weight=weight)
    monkeypatch.setattr(logs, "order_cuts", small)
    monkeypatch.setattr(users, "order_cuts", small)
    assert len(small(read_table(spark, sf, "vote_lines"), LOG_ORDER)) > 2
    assert {table: spark_rows(job(read_table(spark, sf, table))) for table, job in jobs.items()} == whole
