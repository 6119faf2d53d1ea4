"""Users table and enrichment: the demo users, defaults on a miss, and a table that changes."""

import datetime as dt
import decimal
import re

from pyspark.sql import functions as F

from streamledger.plans import users
from streamledger.sources.tables import USER_LOG, USER_TRANSACTIONS, read_table

from .compare import spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def user_log(spark, rows):
    """rows: (key, name or None for a deletion, append second, offset)."""
    data = [(k, None if n is None else k, n, None if n is None else at(s), 0, o, at(s)) for k, n, s, o in rows]
    return spark.createDataFrame(data, USER_LOG)


def transactions(spark, rows):
    """rows: (id, user_id, value, append second)."""
    data = [(i, i, u, v, at(s), 1, i, at(s)) for i, u, v, s in rows]
    return spark.createDataFrame(data, USER_TRANSACTIONS)


# Made-up users and payments; 7 is renamed before anyone pays and 99 never signed up.
USERS = [(7, "Ines", 0, 0), (7, "Ines K.", 1, 1), (8, "", 2, 2)]
PAYMENTS = [(501, 8, "n/a", 9), (502, 99, "310", 13), (503, 7, ".75", 14)]


def test_enrichment_with_a_missing_user(spark):
    log, tx = user_log(spark, USERS), transactions(spark, PAYMENTS)
    inner = {r.transaction_id: (r.user_id, r.user_name) for r in users.enrich_inner(tx, log).collect()}
    assert inner == {501: (8, ""), 503: (7, "Ines K.")}
    left = {r.transaction_id: (r.user_id, r.user_name, r.last_updated) for r in users.enrich_left(tx, log).collect()}
    assert left[502] == (0, "No User", dt.datetime(1970, 1, 1, 0, 0, 12, 345000))
    assert left[503][:2] == (7, "Ines K.")
    unmatched = [(r.transaction_id, r.user_id, r.reason) for r in users.unmatched_transactions(tx, log).collect()]
    assert unmatched == [(502, 99, "unknown_user")]


def test_changing_table(spark):
    log = user_log(spark, USERS + [(7, "Ines Lang", 20, 4), (99, "Late", 20, 5), (8, None, 20, 6), (7, "Same Instant", 30, 7)])
    tx = transactions(spark, PAYMENTS + [(504, 7, "1", 21), (505, 99, "1", 21), (506, 8, "1", 21), (507, 7, "1", 30)])
    got = {r.transaction_id: (r.user_id, r.user_name) for r in users.enrich_as_of(tx, log, "left", bucket_seconds=5).collect()}
    assert got == {
        501: (8, ""), 502: (0, "No User"), 503: (7, "Ines K."), 504: (7, "Ines Lang"), 505: (99, "Late"), 506: (0, "No User"),
        507: (7, "Same Instant"),
    }
    inner = {r.transaction_id for r in users.enrich_as_of(tx, log, "inner", bucket_seconds=5).collect()}
    assert inner == {501, 503, 504, 505, 507}
    reasons = {r.transaction_id: r.reason for r in users.unmatched_transactions(tx, log).collect()}
    assert reasons == {501: "deleted_user", 506: "deleted_user"}


def test_as_of_equals_current_when_users_come_first(spark, sf):
    log = read_table(spark, sf, "user_log")
    end = log.agg(F.max("_ts")).first()[0]
    tx = read_table(spark, sf, "user_transactions").withColumn("_ts", F.lit(end))
    assert spark_rows(users.enrich_as_of(tx, log, "left")) == spark_rows(users.enrich_left(tx, log))


def test_left_keeps_every_transaction(spark, odd):
    tx, log = read_table(spark, odd, "user_transactions"), read_table(spark, odd, "user_log")
    left = users.enrich_left(tx, log)
    assert left.count() == tx.select("_partition", "_offset").distinct().count()
    misses = left.filter(F.col("user_name") == "No User").filter(F.col("user_id") == 0).count()
    assert misses >= users.unmatched_transactions(tx, log).count()


def test_upsert_equals_latest_for_any_cut(spark, sf):
    log = read_table(spark, sf, "user_log")
    full = spark_rows(users.latest_user_table(log))
    for q in (0.05, 0.5, 0.95):
        t = log.agg(F.percentile_approx(F.unix_micros("_ts"), q)).first()[0]
        cut = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=t)
        assert spark_rows(users.user_table_upsert_query(spark, sf, cut=cut)) == full


def test_older_change_never_revives_a_deleted_user(spark):
    stored = users.latest_users_with_tombstones(users.user_versions(user_log(spark, [(5, "Ann", 0, 1), (5, None, 1, 9)])))
    late_old = users.user_versions(user_log(spark, [(5, "Old", 2, 3)]))
    assert users.live(users.merge_user_changes(stored, late_old)).count() == 0


def test_user_spending_equals_plain_python(spark, odd):
    transactions, log = read_table(spark, odd, "user_transactions"), read_table(spark, odd, "user_log")
    last = {}
    for r in sorted(transactions.collect(), key=lambda r: (r._offset, r._partition)):
        last[r.key] = r
    names = {r.key: r.name for r in users.latest_user_table(log).collect()}
    by_user = {}
    for r in last.values():
        by_user.setdefault(r.user_id, []).append(r)
    expected = {}
    for user, rows in by_user.items():
        amounts = [r.transaction_value for r in rows if re.fullmatch(r"[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})", r.transaction_value)]
        scale = max([1, *(len(a.partition(".")[2]) for a in amounts)])
        total = sum(map(decimal.Decimal, amounts), decimal.Decimal(0))
        times = [r.transaction_ts for r in rows]
        expected[user] = (user, names.get(user, "No User"), len(rows), f"{total:.{scale}f}", len(rows) - len(amounts), min(times), max(times))
    assert {r.user_id: tuple(r) for r in users.user_spending(transactions, log).collect()} == expected
