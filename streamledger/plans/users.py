"""Users table and transaction enrichment.

The users changelog is keyed by user id; a record with null ``id`` is a
tombstone that deletes the user. The current table is the record with the
greatest ``_offset`` per key (``max_by``, partially aggregated), tombstones
removed. Transactions are enriched by looking up ``user_id`` in that table; a
miss in the left join gets fixed defaults (user 0, ``No User``, 12.345 s after
the epoch) and loses its original user id, as the output schema demands.

The users table is joined without a broadcast hint: adaptive execution measures
its size after the aggregate and broadcasts it only when it is small, and splits
a hot user's partition (one user makes a tenth of the transactions) when it is
not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.amounts import amount_fraction, amount_scale, amount_text, amount_whole, is_amount
from ..operators.asof import asof_lookup
from ..operators.latest import latest_by_key
from ..session import new_work_dir
from ..sources.logs import dedup_copies, order_cuts, range_of, time_bucket, ts_median, ts_midpoint, up_to
from ..sources.tables import read_table

MISSING_USER_ID = 0
MISSING_USER_NAME = "No User"
MISSING_LAST_UPDATED_MS = 12345
ENRICHED_COLUMNS = [
    "_partition", "_offset", "transaction_id", "user_id", "user_name", "transaction_value", "transaction_ts", "last_updated",
]


def user_versions(user_log: DataFrame) -> DataFrame:
    """User records with a key, marked ``_deleted`` for tombstones.

    Copies are left in: every use picks one record per key (the greatest offset),
    and copies are equal, so they cannot change the pick and need no shuffle.
    """
    return user_log.filter(F.col("key").isNotNull()).withColumn("_deleted", F.col("id").isNull())


def latest_users_with_tombstones(versions: DataFrame) -> DataFrame:
    """Latest record per key by ``_offset``, tombstones kept (``_deleted``), with ``_offset``."""
    return latest_by_key(
        versions.select("key", "id", "name", "last_updated", "_offset"),
        keys=["key"],
        order=["_offset"],
        deleted=F.col("id").isNull(),
        keep_deleted=True,
    ).select("key", "id", "name", "last_updated", "_deleted", "_offset")


def latest_user_table(user_log: DataFrame) -> DataFrame:
    """The current users: ``key, id, name, last_updated``; deleted users absent."""
    latest = latest_users_with_tombstones(user_versions(user_log))
    return latest.filter(~F.col("_deleted")).select("key", "id", "name", "last_updated")


def transaction_records(transactions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Transactions, copies once (producer retries stay as separate records)."""
    return dedup_copies(
        transactions.select("id", "user_id", "transaction_value", "transaction_ts", "_partition", "_offset", "_ts", *carry)
    )


def _missing_defaults():
    return {
        "user_id": F.lit(MISSING_USER_ID).cast("long"),
        "user_name": F.lit(MISSING_USER_NAME),
        "last_updated": F.timestamp_millis(F.lit(MISSING_LAST_UPDATED_MS)),
    }


def _project(matched, user_id, user_name, last_updated) -> list:
    """The enriched record; a miss takes the defaults (tested on the match, not on nulls)."""
    d = _missing_defaults()
    return [
        "_partition",
        "_offset",
        F.col("id").alias("transaction_id"),
        F.when(matched, user_id).otherwise(d["user_id"]).alias("user_id"),
        F.when(matched, user_name).otherwise(d["user_name"]).alias("user_name"),
        "transaction_value",
        "transaction_ts",
        F.when(matched, last_updated).otherwise(d["last_updated"]).alias("last_updated"),
    ]


def enrich(transactions: DataFrame, users: DataFrame, how: str, flag: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Join transactions to the current users table on ``user_id = key``; ``how`` is inner or left.

    With ``flag``, a ``matched`` column tells the rows that found a user, so one
    left join can feed both the left and the inner output. ``carry`` names further
    transaction columns to keep.
    """
    u = users.select(
        F.col("key").alias("_ukey"), F.col("id").alias("_uid"), F.col("name").alias("_uname"),
        F.col("last_updated").alias("_uupdated"), F.lit(True).alias("_matched"),
    )
    joined = transaction_records(transactions, carry).join(u, F.col("user_id") == F.col("_ukey"), how)
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    extra = [matched.alias("matched")] if flag else []
    return joined.select(*_project(matched, F.col("_uid"), F.col("_uname"), F.col("_uupdated")), *extra, *carry)


def enrich_inner(transactions: DataFrame, user_log: DataFrame) -> DataFrame:
    return enrich(transactions, latest_user_table(user_log), "inner")


def enrich_left(transactions: DataFrame, user_log: DataFrame) -> DataFrame:
    return enrich(transactions, latest_user_table(user_log), "left")


def enrich_as_of(transactions: DataFrame, user_log: DataFrame, how: str, bucket_seconds: int | None = None, flag: bool = False) -> DataFrame:
    """Enrich each transaction with the user version current at its arrival (``_ts``).

    The version is the user record with the greatest ``(_ts, _offset)`` at or
    before the transaction's ``_ts``; a tombstone or no version is a miss. With
    ``flag``, a ``matched`` column tells the rows that found a user.
    """
    if bucket_seconds:
        bucket = lambda time: time_bucket(time, bucket_seconds)
    else:
        # Ranges are sized on both sides' records, so a dense users log cannot crowd one range either.
        cuts = order_cuts(transactions.select("_ts").unionByName(user_log.select("_ts")), ["_ts"])
        bucket = lambda time: range_of(cuts, F.unix_micros(time))
    # Copies are dropped inside the lookup's own shuffle, on both sides.
    versions = user_log.filter(F.col("key").isNotNull()).withColumn("_deleted", F.col("id").isNull())
    looked_up = asof_lookup(
        transactions.select("id", "user_id", "transaction_value", "transaction_ts", "_partition", "_offset", "_ts"),
        left_key=F.col("user_id"),
        left_time=F.col("_ts"),
        right=versions,
        right_key=F.col("key"),
        right_time=F.col("_ts"),
        right_tiebreak=F.col("_offset"),
        payload=F.struct("id", "name", "last_updated", "_deleted"),
        name="u",
        bucket=bucket,
        left_id=[F.col("_partition"), F.col("_offset")],
        right_id=[F.col("_partition"), F.col("_offset")],
    )
    matched = F.col("u").isNotNull() & ~F.col("u._deleted")
    if how == "inner":
        looked_up = looked_up.filter(matched)
    extra = [matched.alias("matched")] if flag else []
    return looked_up.select(*_project(matched, F.col("u.id"), F.col("u.name"), F.col("u.last_updated")), *extra)


def unmatched_transactions(transactions: DataFrame, user_log: DataFrame) -> DataFrame:
    """Transactions with no live user, with the original user id and why."""
    status = latest_users_with_tombstones(user_versions(user_log)).select(
        F.col("key").alias("_ukey"), F.col("_deleted").alias("_udeleted")
    )
    joined = transaction_records(transactions).join(status, F.col("user_id") == F.col("_ukey"), "left")
    return joined.filter(F.col("_ukey").isNull() | F.col("_udeleted")).select(
        "_partition",
        "_offset",
        F.col("id").alias("transaction_id"),
        "user_id",
        "transaction_ts",
        F.when(F.col("_udeleted"), "deleted_user").otherwise("unknown_user").alias("reason"),
    )


def user_spending(transactions: DataFrame, user_log: DataFrame) -> DataFrame:
    """Per user of any transaction: number, exact total and period of their transactions, and the current name.

    Of the records with one transaction id only the last counts, so neither copies
    nor retries count twice. ``unreadable`` transactions have no valid amount and
    are left out of ``total``. Users that do not exist are called ``No User``.
    """
    last = latest_by_key(
        transactions.select("key", "user_id", "transaction_value", "transaction_ts", "_offset", "_partition"), ["key"], ["_offset", "_partition"]
    )
    value, valid = F.col("transaction_value"), is_amount(F.col("transaction_value"))
    of_valid = lambda fn, part: fn(F.when(valid, part(value)))
    sums = last.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count(F.when(~valid, 1)).alias("unreadable"),
        amount_text(of_valid(F.sum, amount_whole), of_valid(F.sum, amount_fraction), of_valid(F.max, amount_scale)).alias("total"),
        F.min("transaction_ts").alias("first_ts"), F.max("transaction_ts").alias("last_ts"),
    )
    names = latest_user_table(user_log).select(F.col("key").alias("_ukey"), F.struct("name").alias("_user"))
    return sums.join(names, F.col("user_id") == F.col("_ukey"), "left").select(
        "user_id", F.when(F.col("_user").isNull(), MISSING_USER_NAME).otherwise(F.col("_user.name")).alias("user_name"),
        "transactions", F.coalesce("total", F.lit("0.0")).alias("total"), "unreadable", "first_ts", "last_ts",
    )


def merge_user_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert user changes into a stored table that keeps ``_offset`` and deletion markers.

    Per key the record with the greater ``_offset`` wins; a winning tombstone
    deletes the user. Stored tombstones are kept as markers, so an older change
    arriving later can never bring a deleted user back.
    """
    cols = ["key", "id", "name", "last_updated", "_deleted", "_offset"]
    newest = latest_users_with_tombstones(changes)
    both = stored.select(*cols).unionByName(newest.select(*cols))
    return latest_users_with_tombstones(both)


def live(table: DataFrame) -> DataFrame:
    return table.filter(~F.col("_deleted")).select("key", "id", "name", "last_updated")


# --- runners ---------------------------------------------------------------------------


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, "user_transactions"), read_table(spark, tables_dir, "user_log")


def latest_user_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_user_table(read_table(spark, tables_dir, "user_log"))


def enrich_inner_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_inner(*_inputs(spark, tables_dir))


def enrich_left_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_left(*_inputs(spark, tables_dir))


def lookup_changing_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_as_of(*_inputs(spark, tables_dir), how="left")


def enrich_inner_as_of_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_as_of(*_inputs(spark, tables_dir), how="inner")


def unmatched_transactions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_transactions(*_inputs(spark, tables_dir))


def user_spending_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_spending(*_inputs(spark, tables_dir))


def user_table_as_of_query(spark: SparkSession, tables_dir: str, instant=None) -> DataFrame:
    log = read_table(spark, tables_dir, "user_log")
    return latest_user_table(up_to(log, instant or ts_midpoint(log)))


def user_table_upsert_query(spark: SparkSession, tables_dir: str, cut=None) -> DataFrame:
    """Store the users table as of the cut (with offsets and deletions), then merge later changes."""
    log = read_table(spark, tables_dir, "user_log")
    cut = cut or ts_median(log)
    at_cut = F.col("_ts") <= F.lit(cut).cast("timestamp")
    stored_dir = new_work_dir(spark, "users")
    latest_users_with_tombstones(user_versions(log.filter(at_cut))).write.parquet(stored_dir)
    stored = spark.read.parquet(stored_dir)
    return live(merge_user_changes(stored, user_versions(log.filter(~at_cut))))


def write_enriched(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The batch enrichment job: both outputs written from one left join."""
    transactions, user_log = _inputs(spark, tables_dir)
    enrich_left(transactions, user_log).write.mode("overwrite").parquet(f"{out_dir}/enriched_left")
    enrich_inner(transactions, user_log).write.mode("overwrite").parquet(f"{out_dir}/enriched_inner")
