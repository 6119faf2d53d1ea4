"""Operators with small buckets (so values are carried across many ranges), against the
reference SQL and plain Python; and plan checks for the batch jobs."""

from dataclasses import replace

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from streamledger.operators.indexing import consecutive_index
from streamledger.plans import ledger, users, votes, words
from streamledger.plans.reference import reference_sql
from streamledger.sources.tables import read_table

from .compare import assert_same, duckdb_rows


def test_changelogs_with_small_ranges_match_sql(spark, sf):
    money = read_table(spark, sf, "money_transactions")
    sql = reference_sql()
    assert_same(ledger.balance_changelog(money, offsets_per_bucket=700), duckdb_rows(sf, sql["balance_changelog"]), "balance_changelog")
    assert_same(ledger.late_deposits(money, offsets_per_bucket=700), duckdb_rows(sf, sql["late_deposits"]), "late_deposits")
    vote_lines = read_table(spark, sf, "vote_lines")
    assert_same(votes.tally_changelog(vote_lines, bucket_seconds=97), duckdb_rows(sf, sql["tally_changelog"]), "tally_changelog")
    assert_same(votes.table_deltas(vote_lines, bucket_seconds=97), duckdb_rows(sf, sql["table_deltas"]), "table_deltas")
    tx, log = read_table(spark, sf, "user_transactions"), read_table(spark, sf, "user_log")
    assert_same(users.enrich_as_of(tx, log, "left", bucket_seconds=61), duckdb_rows(sf, sql["lookup_changing_table"]), "lookup")


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(-5, 5)), min_size=1, max_size=60
)


@settings(max_examples=10, deadline=None)
@given(groups=st.lists(st.integers(0, 3), min_size=1, max_size=80), subs=st.integers(1, 7))
def test_consecutive_index(spark, groups, subs):
    df = spark.createDataFrame([(g, i) for i, g in enumerate(groups)], "g int, id long")
    got = consecutive_index(df, ["g"], ["id"], "n", sub_buckets=subs).collect()
    for g in set(groups):
        assert sorted(r.n for r in got if r.g == g) == list(range(groups.count(g)))


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_stay_in_the_jvm_and_never_window_over_everything(spark, sf):
    money, lines = read_table(spark, sf, "money_transactions"), read_table(spark, sf, "text_lines")
    vote_lines, tx, log = read_table(spark, sf, "vote_lines"), read_table(spark, sf, "user_transactions"), read_table(spark, sf, "user_log")
    jobs = [
        ledger.account_balance(money), ledger.balance_changelog(money), words.word_count(lines),
        words.word_count_changelog(lines), votes.latest_choice_tally(vote_lines), votes.tally_changelog(vote_lines),
        users.enrich_left(tx, log), users.enrich_as_of(tx, log, "left"),
    ]
    for df in jobs:
        plan = _plan(df)
        for python in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python not in plan
        assert "SinglePartition" not in plan


def test_filters_reach_the_scan(spark, sf):
    plan = ledger.account_balance(read_table(spark, sf, "money_transactions"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,deposit)]" in plan
    assert "ReadSchema: struct<key:string,value:string,kind:string,timestamp:timestamp,_partition:int,_offset:bigint>" in plan


def test_an_ordered_fold_of_one_key_splits(spark):
    from pyspark.sql import types as T

    from streamledger.operators.fold import Fold, fold_batch

    # The polynomial of the values in order: swapping two records changes it. States are (factor, sum).
    base, modulus = 31, 1_000_003
    fold = Fold(
        init=lambda: [1, 0],
        step=lambda s, r: [s[0] * base % modulus, (s[1] * base + int(r["v"])) % modulus],
        result=lambda s: {"code": s[1]},
        output=T.StructType([T.StructField("code", T.LongType())]),
    )
    split = replace(fold, compose=lambda a, b: [a[0] * b[0] % modulus, (a[1] * b[0] + b[1]) % modulus])
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 > 0, F.lit(7)).when(F.col("id") % 100 > 0, F.col("id") % 3).cast("long").alias("k"), "id", (F.xxhash64("id") % 1000).alias("v"))
    plainly = {(r.k, r.code) for r in fold_batch(rows, ["k"], ["id"], fold).collect()}
    found = fold_batch(rows, ["k"], ["id"], split)
    assert {(r.k, r.code) for r in found.collect()} == plainly and len(plainly) == 5
    assert found.count() == 5


def test_null_numbers_are_one_key(spark):
    from streamledger.operators.fold import fold_batch
    from streamledger.plans.ledger import BALANCE_FOLD

    rows = spark.createDataFrame([(None, "1", 5, 0), (None, "2", 6, 1), (3, "4", 7, 2)], "key long, value string, ts_us long, _offset long")
    got = {r.key: (r.balance, r.number_of_deposits) for r in fold_batch(rows, ["key"], ["_offset"], BALANCE_FOLD).collect()}
    assert got == {None: ("3.0", 2), 3: ("4.0", 1)}
