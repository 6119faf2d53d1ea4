"""Account balances: an exact-decimal fold of deposits per customer.

A deposit is a ``money_transactions`` record with a non-null key, kind exactly
``deposit`` and a valid amount (see ``functions.amounts``). Each customer's
status is the exact sum of its deposits, their number, and the greatest deposit
timestamp (never before the epoch). Everything is a sum, count or maximum, so
Spark aggregates partially before the shuffle and a customer with a tenth of the
log costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.amounts import amount_fraction, amount_scale, amount_text, amount_whole, is_amount, not_before_epoch
from ..operators.fold import Fold, fold_batch
from ..operators.running import running_aggregates
from ..session import finished, new_work_dir
from ..sources.logs import KEY_ORDER, dedup_copies, offset_bucket, offset_bucket_width, task_count, ts_midpoint, up_to
from ..sources.positions import next_offsets, offset_sets, outside
from ..sources.tables import ACCOUNT_STATUS, read_table

DEPOSIT_KIND = "deposit"
# How long a producer may send the same deposit again.
RESEND_SECONDS = 120
STATUS_COLUMNS = ["balance", "number_of_deposits", "last_transaction_timestamp"]


def classify_deposits(money: DataFrame, kind: str = DEPOSIT_KIND) -> DataFrame:
    """Deposit records (copies once) with ``reason``: null, ``null_key`` or ``bad_amount``."""
    records = dedup_copies(
        money.filter(F.col("kind") == kind).select("key", "value", "kind", "timestamp", "_partition", "_offset")
    )
    reason = F.when(F.col("key").isNull(), "null_key").when(~is_amount(F.col("value")), "bad_amount")
    return records.withColumn("reason", reason)


def valid_deposits(money: DataFrame, kind: str = DEPOSIT_KIND) -> DataFrame:
    return classify_deposits(money, kind).filter(F.col("reason").isNull()).drop("reason")


def deposit_rows(money: DataFrame, kind: str = DEPOSIT_KIND) -> DataFrame:
    """Valid deposit rows with copies still in, for operators that drop copies themselves."""
    return money.filter(F.col("kind") == kind).filter(F.col("key").isNotNull() & is_amount(F.col("value")))


def money_rejects(money: DataFrame, kind: str = DEPOSIT_KIND) -> DataFrame:
    """Deposit records the balance job cannot apply, with the reason."""
    return (
        classify_deposits(money, kind)
        .filter(F.col("reason").isNotNull())
        .select("_partition", "_offset", "key", "value", "kind", "reason")
    )


def status_sums() -> list:
    """The aggregates of a customer's deposits that ``status_columns`` turns into a status."""
    return [
        F.sum(amount_whole(F.col("value"))).alias("_whole"),
        F.sum(amount_fraction(F.col("value"))).alias("_fraction"),
        F.count(F.lit(1)).alias("_n"),
        F.max("timestamp").alias("_ts"),
        F.max(amount_scale(F.col("value"))).alias("_scale"),
    ]


def status_columns() -> list:
    return [
        amount_text(F.col("_whole"), F.col("_fraction"), F.col("_scale")).alias("balance"),
        F.col("_n").cast("int").alias("number_of_deposits"),
        not_before_epoch(F.col("_ts")).alias("last_transaction_timestamp"),
    ]


def account_balance(money: DataFrame, kind: str = DEPOSIT_KIND) -> DataFrame:
    """One account status per customer with at least one deposit."""
    return valid_deposits(money, kind).groupBy("key").agg(*status_sums()).select("key", *status_columns())


def balance_changelog(money: DataFrame, kind: str = DEPOSIT_KIND, offsets_per_bucket: int | None = None) -> DataFrame:
    """The status after every deposit, applied per key in record order (_partition, _offset).

    One shuffle by (key, offset range) serves dropping copies, the per-range
    totals and the running window. The range width is sized from the data unless given.
    """
    deposits = deposit_rows(money, kind).select("key", "_partition", "_offset", "value", "timestamp")
    # Sized on the whole log: only two integer columns are read, and no subset is denser.
    offsets_per_bucket = offsets_per_bucket or offset_bucket_width(money)
    running = running_aggregates(
        deposits,
        keys=["key"],
        order=KEY_ORDER,
        bucket=offset_bucket(offsets_per_bucket),
        specs=[
            ("_whole", "sum", amount_whole(F.col("value"))),
            ("_fraction", "sum", amount_fraction(F.col("value"))),
            ("_n", "sum", F.lit(1).cast("long")),
            ("_ts", "max", F.col("timestamp")),
            ("_scale", "max", amount_scale(F.col("value"))),
        ],
        record_id=["_offset"],
        tasks=task_count(money),
    )
    return running.select("key", "_partition", "_offset", *status_columns())


def late_deposits(money: DataFrame, kind: str = DEPOSIT_KIND, offsets_per_bucket: int | None = None) -> DataFrame:
    """Deposits whose timestamp is before the greatest timestamp of the key's earlier deposits."""
    deposits = deposit_rows(money, kind).select("key", "_partition", "_offset", "timestamp")
    # Sized on the whole log: only two integer columns are read, and no subset is denser.
    offsets_per_bucket = offsets_per_bucket or offset_bucket_width(money)
    running = running_aggregates(
        deposits,
        keys=["key"],
        order=KEY_ORDER,
        bucket=offset_bucket(offsets_per_bucket),
        specs=[("latest_before", "max", F.col("timestamp"))],
        inclusive=False,
        record_id=["_offset"],
        tasks=task_count(money),
    )
    return running.filter(F.col("timestamp") < F.col("latest_before")).select(
        "key", "_partition", "_offset", "timestamp", "latest_before"
    )


def double_deposit_corrections(money: DataFrame, window_seconds: int = RESEND_SECONDS, kind: str = DEPOSIT_KIND) -> DataFrame:
    """Customers whose deposits a producer stored twice, and their status without the repeats.

    A deposit is a repeat if an equal one (partition, key, amount text and event
    time) has a smaller offset and arrived at most ``window_seconds`` before or after.
    """
    deposits = dedup_copies(deposit_rows(money, kind).select("key", "value", "timestamp", "_partition", "_offset", "_ts"))
    near = Window.partitionBy("_partition", "key", "value", "timestamp").orderBy(F.unix_micros("_ts"))
    near = near.rangeBetween(-window_seconds * 1_000_000, window_seconds * 1_000_000)
    marked = deposits.withColumn("repeat", F.min("_offset").over(near) < F.col("_offset"))
    parts = marked.groupBy("key", "repeat").agg(*status_sums()).select("key", "repeat", *status_columns())
    of = lambda repeat, column: F.max(F.when(F.col("repeat") == repeat, F.col(column)))
    return parts.groupBy("key").agg(
        of(True, "number_of_deposits").alias("repeats"), of(True, "balance").alias("repeated_amount"),
        of(False, "balance").alias("balance"), of(False, "number_of_deposits").alias("number_of_deposits"),
    ).filter(F.col("repeats").isNotNull())


def _opening_rows(status: DataFrame) -> DataFrame:
    """Stored statuses as rows of the same shape as deposits, flagged, for one aggregate."""
    valid = is_amount(F.col("balance"))
    return status.select(
        F.col("customer").alias("key"),
        F.when(valid, amount_whole(F.col("balance"))).alias("_whole"),
        F.when(valid, amount_fraction(F.col("balance"))).alias("_fraction"),
        F.col("number_of_deposits").cast("long").alias("_n"),
        F.col("last_transaction_timestamp").alias("_ts"),
        F.when(valid, amount_scale(F.col("balance"))).alias("_scale"),
        F.lit(0).alias("_deposit"),
        F.when(valid, 0).otherwise(1).alias("_bad_opening"),
        F.struct(
            F.col("balance"), F.col("number_of_deposits"), F.col("last_transaction_timestamp")
        ).alias("_stored"),
    )


def _merged_statuses(money: DataFrame, status: DataFrame, kind: str) -> DataFrame:
    """Per customer in either input: new status from opening plus deposits, and the stored row.

    Deposits and opening rows are unioned and aggregated once, so the merge is one
    partially-aggregated shuffle rather than a join.
    """
    deposits = valid_deposits(money, kind).select(
        "key",
        amount_whole(F.col("value")).alias("_whole"),
        amount_fraction(F.col("value")).alias("_fraction"),
        F.lit(1).cast("long").alias("_n"),
        F.col("timestamp").alias("_ts"),
        amount_scale(F.col("value")).alias("_scale"),
        F.lit(1).alias("_deposit"),
        F.lit(0).alias("_bad_opening"),
    )
    rows = deposits.unionByName(_opening_rows(status), allowMissingColumns=True)
    return rows.groupBy("key").agg(
        F.sum("_whole").alias("_whole"),
        F.sum("_fraction").alias("_fraction"),
        F.sum("_n").alias("_n"),
        F.max("_ts").alias("_ts"),
        F.max("_scale").alias("_scale"),
        F.max("_deposit").alias("_has_deposit"),
        F.max("_bad_opening").alias("_bad_opening"),
        F.max("_stored").alias("_stored"),
    )


def balance_from_opening(money: DataFrame, status: DataFrame, kind: str = DEPOSIT_KIND) -> DataFrame:
    """Deposits folded onto each customer's stored status; a blank account ("0.0", 0, epoch) without one.

    A customer whose stored balance is not a valid amount gets no row (see
    ``opening_rejects``).
    """
    merged = _merged_statuses(money, status, kind)
    return merged.filter((F.col("_has_deposit") == 1) & (F.col("_bad_opening") == 0)).select(
        "key", *status_columns()
    )


def opening_rejects(status: DataFrame) -> DataFrame:
    """Stored statuses whose balance is not a valid amount."""
    return status.filter(~is_amount(F.col("balance"))).withColumn("reason", F.lit("bad_amount"))


def merge_account_status(money: DataFrame, status: DataFrame, kind: str = DEPOSIT_KIND) -> DataFrame:
    """The whole status table after applying the deposits: changed customers get their new
    status, the others (and those with a bad stored balance) keep their stored row."""
    merged = _merged_statuses(money, status, kind)
    new = (F.col("_has_deposit") == 1) & (F.col("_bad_opening") == 0)
    fresh = status_columns()
    return merged.select(
        F.col("key").alias("customer"),
        *[F.when(new, f).otherwise(F.col("_stored")[name]).alias(name) for f, name in zip(fresh, STATUS_COLUMNS)],
    )


def _day_sums(deposits: DataFrame) -> DataFrame:
    """The sums of each customer's deposits by the date, in UTC, on which they arrived."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("_ts") / 86_400).cast("int"))
    return deposits.groupBy("key", day.alias("day")).agg(*status_sums())


def upsert_account_status(spark: SparkSession, table_dir: str, money: DataFrame, log: str = "money_transactions", kind: str = DEPOSIT_KIND) -> DataFrame:
    """Merge the deposits of a growing log into a stored status table, every record once.

    Only records that no earlier run applied are used, whatever the log has grown
    by. ``log`` names the log that ``money`` comes from, as each has its own offsets.
    The table folder holds numbered versions ``v=<n>``, and by version the offsets
    ``applied``, the sums of each day (``days``) and the deposits that cannot be
    applied (``rejects``). A version counts once its offsets are written; one left
    by a run that stopped before that is written anew. Returns the current table.
    """
    done = finished(spark, f"{table_dir}/applied", "v")
    current, version = _status_version(spark, table_dir, done[-1] if done else 0), (done[-1] if done else 0) + 1
    deposits = money.filter(F.col("kind") == kind).select("key", "value", "kind", "timestamp", "_partition", "_offset", "_ts")
    if done:
        deposits = outside(deposits, _applied(spark, table_dir, done).filter(F.col("log") == log))
    # Written first: the log may grow between the steps below, and they have to see the same records.
    fresh_dir = new_work_dir(spark, "deposits")
    dedup_copies(deposits).write.parquet(fresh_dir)
    fresh = spark.read.schema(deposits.schema).parquet(fresh_dir)
    if fresh.isEmpty():
        return current

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{table_dir}/{name}v={version:010d}")

    write(merge_account_status(fresh, current, kind), "")
    write(money_rejects(fresh, kind), "rejects/")
    write(_day_sums(deposit_rows(fresh, kind)), "days/")
    write(offset_sets(fresh).withColumn("log", F.lit(log)), "applied/")
    return _status_version(spark, table_dir, version)


def init_versioned(spark: SparkSession, table_dir: str, table: DataFrame) -> None:
    """Store ``table`` as version 0 of a versioned table folder."""
    table.write.mode("overwrite").parquet(f"{table_dir}/v={0:010d}")


def _status_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.schema(ACCOUNT_STATUS).parquet(f"{table_dir}/v={version:010d}")


def _applied(spark: SparkSession, table_dir: str, versions: list[int]) -> DataFrame:
    return spark.read.parquet(*[f"{table_dir}/applied/v={v:010d}" for v in versions])


def applied_positions(spark: SparkSession, table_dir: str, log: str = "money_transactions") -> DataFrame:
    """Per partition of a log the offset after the last record that a stored status table holds."""
    done = finished(spark, f"{table_dir}/applied", "v")
    if not done:
        return spark.createDataFrame([], "_partition int, next_offset long")
    return next_offsets(_applied(spark, table_dir, done).filter(F.col("log") == log))


def daily_statements(spark: SparkSession, table_dir: str) -> DataFrame:
    """One statement per customer and day with deposits, from a table kept by ``upsert_account_status``.

    A day is the date on which a deposit arrived, so late ones never change an
    earlier statement. ``opening_balance`` is the balance of the statement before,
    at first the stored text or ``0.0``. Customers whose stored balance is not a
    valid amount have none. However the log was cut into runs, the statements are the same.
    """
    done = finished(spark, f"{table_dir}/applied", "v")
    opening = _opening_rows(_status_version(spark, table_dir, 0)).select(
        "key", F.lit(None).cast("date").alias("day"), "_whole", "_fraction", "_n", "_ts", "_scale", "_bad_opening",
        F.col("_stored.balance").alias("stored"), F.lit(0).cast("long").alias("deposits"),
    )
    if not done:
        days = opening.limit(0)
    else:
        days = spark.read.parquet(*[f"{table_dir}/days/v={v:010d}" for v in done]).groupBy("key", "day").agg(
            F.sum("_whole").alias("_whole"), F.sum("_fraction").alias("_fraction"), F.sum("_n").alias("_n"),
            F.max("_ts").alias("_ts"), F.max("_scale").alias("_scale"),
        ).withColumn("deposits", F.col("_n"))
    # A customer has one row a day, however many deposits.
    order = Window.partitionBy("key").orderBy(F.col("day").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(so_far) for c in ("_whole", "_fraction", "_n")}
    totals |= {c: F.max(c).over(so_far) for c in ("_ts", "_scale", "_bad_opening")}
    rows = days.unionByName(opening, allowMissingColumns=True).withColumns(totals)
    rows = rows.select("key", "day", "deposits", "stored", "_bad_opening", *status_columns())
    before = F.lag(F.coalesce("stored", "balance")).over(order)
    return rows.withColumn("opening_balance", F.coalesce(before, F.lit("0.0"))).filter(
        F.col("day").isNotNull() & (F.coalesce("_bad_opening", F.lit(0)) == 0)
    ).select("key", "day", "opening_balance", F.col("deposits").cast("int").alias("deposits"), *STATUS_COLUMNS)


# Wide enough for 20 integer and 18 fraction digits summed many times over.
_DECIMALS = decimal.Context(prec=120)


# Balance fold written as a general fold, in Python decimals: it must agree with
# account_balance, which makes it a check of the ordered-fold operator. Times
# travel as microseconds since the epoch, so no time zone is involved.
def _balance_step(state, row):
    text = row["value"]
    amount = decimal.Decimal(text)
    scale = len(text) - text.index(".") - 1 if "." in text else 0
    us = int(row["ts_us"])
    return {
        "sum": _DECIMALS.add(state["sum"], amount),
        "n": state["n"] + 1,
        "us": us if state["us"] is None else max(state["us"], us),
        "scale": max(state["scale"], scale),
    }


def _joined_balances(a, b):
    times = [us for us in (a["us"], b["us"]) if us is not None]
    return {"sum": _DECIMALS.add(a["sum"], b["sum"]), "n": a["n"] + b["n"], "us": max(times, default=None), "scale": max(a["scale"], b["scale"])}


def _balance_result(state):
    scale = max(1, state["scale"])
    text = format(state["sum"].quantize(decimal.Decimal(1).scaleb(-scale), context=_DECIMALS), "f")
    return {"balance": text, "number_of_deposits": state["n"], "last_us": max(0, state["us"] or 0)}


BALANCE_FOLD = Fold(
    init=lambda: {"sum": decimal.Decimal(0), "n": 0, "us": None, "scale": 0},
    step=_balance_step,
    result=_balance_result,
    output=T.StructType(
        [
            T.StructField("balance", T.StringType()),
            T.StructField("number_of_deposits", T.IntegerType()),
            T.StructField("last_us", T.LongType()),
        ]
    ),
    dump=lambda s: {**s, "sum": str(s["sum"])},
    load=lambda s: {**s, "sum": decimal.Decimal(s["sum"])},
    compose=_joined_balances,
)


def balance_by_fold(money: DataFrame, kind: str = DEPOSIT_KIND) -> DataFrame:
    """account_balance computed record by record with the general ordered fold."""
    deposits = valid_deposits(money, kind).select(
        "key", "_partition", "_offset", "value", F.unix_micros("timestamp").alias("ts_us")
    )
    return fold_result_columns(fold_batch(deposits, ["key"], KEY_ORDER, BALANCE_FOLD))


def fold_result_columns(folded: DataFrame) -> DataFrame:
    """The balance fold's output with the time back as a timestamp."""
    return folded.select(
        "key", "balance", "number_of_deposits", F.timestamp_micros("last_us").alias("last_transaction_timestamp")
    )


def synthetic_deposits(
    status: DataFrame, n: int, seed: int, t0: dt.datetime, lo: int = 1, hi: int = 100, num_partitions: int | None = None
) -> DataFrame:
    """``n`` seeded deposit records for the customers of ``status``, like the demo producer's.

    Amounts are ``<i>.<f>`` with i in [lo, hi] and f in [0, 99], unpadded (5 gives
    ``.5``). Rows are generated in parallel with ``spark.range``; each picks a
    customer by a seeded hash of its sequence number, and customers are numbered
    0..C-1 without a single-task window.
    """
    from ..operators.indexing import consecutive_index

    spark = status.sparkSession
    customers = consecutive_index(status.select("customer").distinct(), [], ["customer"], "_idx")
    count = customers.count()
    if count == 0:
        raise ValueError("no customers to generate deposits for")
    rows = spark.range(0, n, numPartitions=num_partitions).select(
        F.col("id").alias("seq"),
        F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit("customer")), F.lit(count)).alias("_idx"),
        (F.lit(lo) + F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit("units")), F.lit(hi - lo + 1))).alias("_i"),
        F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit("cents")), F.lit(100)).alias("_f"),
    )
    t0_ms = F.timestamp_millis(F.lit(int(t0.timestamp() * 1000)))
    return rows.join(customers, "_idx").select(
        "seq",
        F.col("customer").alias("key"),
        F.concat_ws(".", F.col("_i").cast("string"), F.col("_f").cast("string")).alias("value"),
        F.lit(DEPOSIT_KIND).alias("kind"),
        t0_ms.alias("timestamp"),
    )


# --- runners over a folder of tables -------------------------------------------------


def account_balance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_balance(read_table(spark, tables_dir, "money_transactions"))


def money_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return money_rejects(read_table(spark, tables_dir, "money_transactions"))


def balance_changelog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_changelog(read_table(spark, tables_dir, "money_transactions"))


def double_deposit_corrections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_deposit_corrections(read_table(spark, tables_dir, "money_transactions"))


def late_deposits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_deposits(read_table(spark, tables_dir, "money_transactions"))


def balance_from_opening_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_from_opening(
        read_table(spark, tables_dir, "money_transactions"), read_table(spark, tables_dir, "account_status")
    )


def opening_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opening_rejects(read_table(spark, tables_dir, "account_status"))


def balance_as_of_query(spark: SparkSession, tables_dir: str, instant=None) -> DataFrame:
    money = read_table(spark, tables_dir, "money_transactions")
    instant = instant or ts_midpoint(money)
    return account_balance(up_to(money, instant))


def account_status_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store account_status, merge all deposits into it, then merge the same log again."""
    table_dir = new_work_dir(spark, "account_status")
    init_versioned(spark, table_dir, read_table(spark, tables_dir, "account_status"))
    upsert_account_status(spark, table_dir, read_table(spark, tables_dir, "money_transactions"))
    return upsert_account_status(spark, table_dir, read_table(spark, tables_dir, "money_transactions"))


def daily_account_statements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the deposit log into the stored statuses and give each customer's statement per day."""
    table_dir = new_work_dir(spark, "statements")
    init_versioned(spark, table_dir, read_table(spark, tables_dir, "account_status"))
    upsert_account_status(spark, table_dir, read_table(spark, tables_dir, "money_transactions"))
    return daily_statements(spark, table_dir)


def ordered_fold_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_by_fold(read_table(spark, tables_dir, "money_transactions"))


def synthetic_deposits_query(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Seeded deposits for the stored customers; by default as many as the deposit log has records."""
    status = read_table(spark, tables_dir, "account_status")
    n = n if n is not None else read_table(spark, tables_dir, "money_transactions").count()
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return synthetic_deposits(status, n=n, seed=seed, t0=t0)


def write_account_balance(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The batch balance job: status table keyed by customer, and quarantined deposits."""
    money = read_table(spark, tables_dir, "money_transactions")
    account_balance(money).repartition("key").write.mode("overwrite").parquet(f"{out_dir}/account_status")
    money_rejects(money).write.mode("overwrite").parquet(f"{out_dir}/rejects")
