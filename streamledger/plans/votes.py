"""Favourite colour: each user counts for the colour of their latest valid vote.

Votes are ``user,colour`` lines. The whole line is lower-cased, nothing is
trimmed, and a line is a valid vote when its second comma-separated field is an
allowed colour. A user's new vote retracts their previous one, so a colour's
count can fall, and a colour every voter left stays visible with count 0.

The tally needs no retractions in batch: it is the count of users per latest
colour, with a zero row for every colour ever voted, computed as one partially
aggregated ``groupBy`` over a union. Retractions appear in ``table_deltas`` and
``tally_changelog``, where each colour's running count is computed in time
ranges so that a colour holding a third of all votes is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.binary import utf8
from ..functions.text import vote_colour, vote_reason, vote_user
from ..operators.latest import latest_by_key
from ..operators.running import previous_in_order, running_aggregates
from ..session import new_work_dir
from ..sources.logs import LOG_ORDER, dedup_copies, log_range, task_count, ts_median, ts_midpoint, up_to
from ..sources.tables import read_table



def classified_votes(vote_lines: DataFrame) -> DataFrame:
    """Every vote record once, with ``reason`` (null for a valid vote)."""
    records = dedup_copies(vote_lines.select("_partition", "_offset", "_ts", "value"))
    return records.withColumn("reason", vote_reason(F.col("value")))


def clean_votes(vote_lines: DataFrame) -> DataFrame:
    """Valid votes keyed by user: ``_partition, _offset, _ts, user, colour``."""
    return (
        classified_votes(vote_lines)
        .filter(F.col("reason").isNull())
        .select("_partition", "_offset", "_ts", vote_user(F.col("value")).alias("user"), vote_colour(F.col("value")).alias("colour"))
    )


def vote_rows(vote_lines: DataFrame) -> DataFrame:
    """Valid votes with copies still in, for operators that drop copies themselves."""
    return vote_lines.filter(vote_reason(F.col("value")).isNull()).select(
        "_partition", "_offset", "_ts", vote_user(F.col("value")).alias("user"), vote_colour(F.col("value")).alias("colour")
    )


def vote_rejects(vote_lines: DataFrame) -> DataFrame:
    """Every record that is not a valid vote, with the first reason that applies."""
    return classified_votes(vote_lines).filter(F.col("reason").isNotNull()).select("_partition", "_offset", "value", "reason")


def latest_vote_per_user(votes: DataFrame) -> DataFrame:
    """From valid votes: each user's last vote in log order (partial aggregation, no window).

    Copies of a vote are equal, so they pick the same latest vote: the input may
    still hold them, which saves the shuffle that removes copies.
    """
    return latest_by_key(votes.select("user", "colour", "_partition", "_offset", "_ts"), ["user"], LOG_ORDER)


def tally(latest: DataFrame, voted_colours: DataFrame) -> DataFrame:
    """Users per latest colour, with a zero row for each colour in ``voted_colours``."""
    rows = latest.select("colour", F.lit(1).cast("long").alias("n")).unionByName(
        voted_colours.select("colour", F.lit(0).cast("long").alias("n"))
    )
    return rows.groupBy("colour").agg(F.sum("n").alias("count"))


def latest_choice_tally(vote_lines: DataFrame) -> DataFrame:
    """Users per colour of their latest valid vote, zero rows included; copies cannot change it."""
    votes = vote_rows(vote_lines)
    return tally(latest_vote_per_user(votes), votes)


def votes_with_previous(vote_lines: DataFrame, place: Column) -> DataFrame:
    """Valid votes (copies once) with ``previous``: the user's colour before this vote, in log order.

    ``place`` numbers the ranges of the log (``log_range``).
    """
    rows = vote_rows(vote_lines)
    return previous_in_order(
        rows,
        keys=["user"],
        order=LOG_ORDER,
        bucket=[place],
        value=F.col("colour"),
        name="previous",
        record_id=["_partition", "_offset"],
        tasks=task_count(vote_lines),
    )


def table_deltas(vote_lines: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """For each valid vote: +1 for its colour and, after an earlier vote of the user, -1 for that colour."""
    with_prev = votes_with_previous(vote_lines, log_range(vote_lines, bucket_seconds))
    changes = F.array(
        F.struct(F.col("colour"), F.lit(1).alias("weight")),
        F.struct(F.col("previous").alias("colour"), F.lit(-1).alias("weight")),
    )
    return (
        with_prev.select("_partition", "_offset", F.explode(changes).alias("d"))
        .filter(F.col("d.colour").isNotNull())
        .select("_partition", "_offset", "d.colour", "d.weight")
    )


def tally_changelog(vote_lines: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """After each valid vote, the count of its colour and of the user's previous colour if different."""
    place = log_range(vote_lines, bucket_seconds)
    with_prev = votes_with_previous(vote_lines, place)
    # Net change per (record, colour), straight from the row: a vote for the same colour
    # again nets to 0 and gives one row; a change gives +1 and -1.
    same = F.col("previous").isNull() | (F.col("previous") == F.col("colour"))
    changes = F.when(
        same, F.array(F.struct(F.col("colour"), F.when(F.col("previous").isNull(), 1).otherwise(0).cast("long").alias("w")))
    ).otherwise(
        F.array(
            F.struct(F.col("colour"), F.lit(1).cast("long").alias("w")),
            F.struct(F.col("previous").alias("colour"), F.lit(-1).cast("long").alias("w")),
        )
    )
    net = with_prev.select("_partition", "_offset", "_ts", F.explode(changes).alias("d")).select(
        "_partition", "_offset", "_ts", "d.colour", "d.w"
    )
    running = running_aggregates(net, ["colour"], LOG_ORDER, [place], [("count", "sum", F.col("w"))], tasks=task_count(vote_lines))
    return running.select("_partition", "_offset", "colour", "count")


def merge_latest_votes(stored: DataFrame, votes: DataFrame) -> DataFrame:
    """Upsert new votes into a stored latest-vote table: a row is replaced only by a later vote."""
    return latest_vote_per_user(stored.unionByName(votes.select("user", "colour", *LOG_ORDER)))


def merged_tally(stored_latest: DataFrame, stored_tally: DataFrame, votes: DataFrame) -> DataFrame:
    """The tally after new votes, from the stored tally and the changed users only.

    Changed users retract their stored colour and add their new latest one; the
    history behind the stored tables is never read again.
    """
    new_latest = latest_vote_per_user(votes).alias("n")
    changed = new_latest.join(stored_latest.alias("s"), "user", "left").filter(
        F.col("s._ts").isNull() | (F.struct("n._ts", "n._partition", "n._offset") > F.struct("s._ts", "s._partition", "s._offset"))
    )
    deltas = changed.select(F.col("n.colour").alias("colour"), F.lit(1).cast("long").alias("count")).unionByName(
        changed.filter(F.col("s.colour").isNotNull()).select(F.col("s.colour").alias("colour"), F.lit(-1).cast("long").alias("count"))
    )
    voted = votes.select("colour", F.lit(0).cast("long").alias("count"))
    return stored_tally.unionByName(deltas).unionByName(voted).groupBy("colour").agg(F.sum("count").alias("count"))


def encode_clean_votes(votes: DataFrame) -> DataFrame:
    """The intermediate topic's records: UTF-8 user as key, UTF-8 colour as value."""
    return votes.select("_partition", "_offset", utf8(F.col("user")).alias("key"), utf8(F.col("colour")).alias("value"))


# --- runners ---------------------------------------------------------------------------


def _votes(spark, tables_dir):
    return read_table(spark, tables_dir, "vote_lines")


def clean_votes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_votes(_votes(spark, tables_dir))


def vote_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_rejects(_votes(spark, tables_dir))


def latest_vote_per_user_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_vote_per_user(vote_rows(_votes(spark, tables_dir)))


def latest_choice_tally_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_choice_tally(_votes(spark, tables_dir))


def table_deltas_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_deltas(_votes(spark, tables_dir))


def tally_changelog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tally_changelog(_votes(spark, tables_dir))


def tally_as_of_query(spark: SparkSession, tables_dir: str, instant=None) -> DataFrame:
    lines = _votes(spark, tables_dir)
    return latest_choice_tally(up_to(lines, instant or ts_midpoint(lines)))


def tally_merge_query(spark: SparkSession, tables_dir: str, cut=None) -> DataFrame:
    """Store the latest-vote table and tally of votes before the cut, then merge the rest."""
    lines = _votes(spark, tables_dir)
    cut = cut or ts_median(lines)
    before = F.col("_ts") < F.lit(cut).cast("timestamp")
    old_votes = vote_rows(lines.filter(before))
    work = new_work_dir(spark, "tally")
    latest_vote_per_user(old_votes).write.parquet(f"{work}/latest_votes")
    tally(latest_vote_per_user(old_votes), old_votes).write.parquet(f"{work}/tally")
    stored_latest = spark.read.parquet(f"{work}/latest_votes")
    stored_tally = spark.read.parquet(f"{work}/tally")
    new_votes = vote_rows(lines.filter(~before))
    merged_latest = merge_latest_votes(stored_latest, new_votes)
    merged_latest.write.parquet(f"{work}/latest_votes_merged")
    result = merged_tally(stored_latest, stored_tally, new_votes)
    result.write.parquet(f"{work}/tally_merged")
    return spark.read.parquet(f"{work}/tally_merged")


def encode_clean_votes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_clean_votes(clean_votes(_votes(spark, tables_dir)))


def write_clean_votes(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The cleaned votes as a log keyed by user, plus the rejects and the tally."""
    lines = _votes(spark, tables_dir)
    clean_votes(lines).write.mode("overwrite").parquet(f"{out_dir}/clean_votes")
    vote_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    latest_choice_tally(lines).write.mode("overwrite").parquet(f"{out_dir}/tally")
