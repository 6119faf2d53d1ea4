"""Favourite colour: the worked sequence, rejects, retractions and the tally laws."""

import datetime as dt

from pyspark.sql import functions as F

from streamledger.plans import votes
from streamledger.sources.tables import VOTE_LINES, read_table

from .compare import spark_rows

UTC = dt.timezone.utc
SEQUENCE = ["Ana,Blue", "bo,green", "ANA,red", "bo,pink", "nocomma", "cy, red", "di,red,extra", ",green", "di,red", "ed,"]


def vote_lines(spark, values):
    data = [(None, v, 0, i, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, VOTE_LINES)


def test_worked_sequence(spark):
    df = vote_lines(spark, SEQUENCE)
    assert sorted(map(tuple, votes.latest_choice_tally(df).collect())) == [("blue", 0), ("green", 2), ("red", 2)]
    reasons = {r._offset: r.reason for r in votes.vote_rejects(df).collect()}
    assert reasons == {3: "colour_not_allowed", 4: "no_comma", 5: "colour_not_allowed", 9: "missing_colour"}


def test_reject_reasons(spark):
    df = vote_lines(spark, [None, "", ",", ",,", "a,,", "a,,red", "a,RED\n", "a;red", "a,Red", "a, red", "a,red,"])
    got = {r._offset: r.reason for r in votes.vote_rejects(df).collect()}
    assert got == {0: "null_value", 1: "no_comma", 2: "missing_colour", 3: "missing_colour", 4: "missing_colour",
                   5: "colour_not_allowed", 6: "colour_not_allowed", 7: "no_comma", 9: "colour_not_allowed"}
    clean = {r._offset: (r.user, r.colour) for r in votes.clean_votes(df).collect()}
    assert clean == {8: ("a", "red"), 10: ("a", "red")}


def test_clean_and_rejects_partition_the_records(spark, odd):
    df = read_table(spark, odd, "vote_lines")
    ids = {(r._partition, r._offset) for r in df.collect()}
    clean = [(r._partition, r._offset) for r in votes.clean_votes(df).collect()]
    rejects = [(r._partition, r._offset) for r in votes.vote_rejects(df).collect()]
    assert len(clean) + len(rejects) == len(ids) and set(clean) | set(rejects) == ids


def test_deltas_sum_to_the_tally(spark, sf):
    df = read_table(spark, sf, "vote_lines")
    summed = votes.table_deltas(df, bucket_seconds=3600).groupBy("colour").agg(F.sum("weight").cast("long").alias("count"))
    assert spark_rows(summed) == spark_rows(votes.latest_choice_tally(df))


def test_changelog_never_negative_and_ends_at_the_tally(spark, sf):
    df = read_table(spark, sf, "vote_lines")
    log = votes.tally_changelog(df, bucket_seconds=1800)
    assert log.filter(F.col("count") < 0).count() == 0
    order = df.select("_partition", "_offset", "_ts")
    last = log.join(order, ["_partition", "_offset"]).groupBy("colour").agg(F.max_by("count", F.struct("_ts", "_partition", "_offset")).alias("count"))
    assert spark_rows(last) == spark_rows(votes.latest_choice_tally(df))


def test_tally_sums_to_the_voters(spark, odd):
    df = read_table(spark, odd, "vote_lines")
    total = votes.latest_choice_tally(df).agg(F.sum("count")).first()[0]
    assert total == votes.clean_votes(df).select("user").distinct().count()


def test_merge_equals_the_full_tally_for_any_cut(spark, sf):
    df = read_table(spark, sf, "vote_lines")
    full = spark_rows(votes.latest_choice_tally(df))
    for q in (0.1, 0.9):
        t = df.agg(F.percentile_approx(F.unix_micros("_ts"), q)).first()[0]
        cut = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=t)
        assert spark_rows(votes.tally_merge_query(spark, sf, cut=cut)) == full
