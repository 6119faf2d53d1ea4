"""Account balances: the worked cases, amount rules, and laws between the jobs."""

import datetime as dt
import decimal
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamledger.plans import ledger, records
from streamledger.sources.logs import ts_midpoint
from streamledger.sources.tables import ACCOUNT_STATUS, MONEY_TRANSACTIONS, read_table

from .compare import spark_rows

UTC = dt.timezone.utc


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def money(spark, rows):
    """rows: (key, value, kind, event seconds); offsets follow the list order."""
    data = [(k, v, kind, ts(t), 0, i, ts(1_000_000 + i)) for i, (k, v, kind, t) in enumerate(rows)]
    return spark.createDataFrame(data, MONEY_TRANSACTIONS)


def status(spark, rows):
    return spark.createDataFrame([(c, b, n, ts(t)) for c, b, n, t in rows], ACCOUNT_STATUS)


def balances(df):
    return {r.key: (r.balance, r.number_of_deposits, r.last_transaction_timestamp) for r in df.collect()}


def test_first_deposit(spark):
    got = balances(ledger.account_balance(money(spark, [("ada", "7.045", "deposit", 5000)])))
    assert got == {"ada": ("7.045", 1, ts(5000).replace(tzinfo=None))}


def test_small_deposit_onto_opening_status_is_exact(spark):
    got = balances(ledger.balance_from_opening(
        money(spark, [("eli", "-0.0000000003", "deposit", 90000)]), status(spark, [("eli", "1000000.5", 6, 40)])
    ))
    assert got == {"eli": ("1000000.4999999997", 7, ts(90000).replace(tzinfo=None))}


def test_sums_beyond_twenty_digits_are_exact(spark):
    nines = "9" * 20 + "." + "9" * 18
    rows = [("up", nines, "deposit", 1)] * 3 + [("down", "-" + nines, "deposit", 1)] * 3 + [("mixed", nines, "deposit", 1), ("mixed", "-" + nines, "deposit", 1), ("mixed", "-.25", "deposit", 1)]
    log = money(spark, rows)
    total = "2" + "9" * 20 + "." + "9" * 17 + "7"
    expected = {"up": total, "down": "-" + total, "mixed": "-0." + "25".ljust(18, "0")}
    assert {r.key: r.balance for r in ledger.account_balance(log).collect()} == expected
    last = {r.key: r.balance for r in ledger.balance_changelog(log, offsets_per_bucket=2).orderBy("_offset").collect()}
    assert last == expected


def test_derived_cases(spark):
    rows = [
        ("a", "5", "deposit", 10),
        ("b", "1.50", "deposit", 20), ("b", "2.5", "deposit", 10),
        ("n", "-3.25", "deposit", -5),
        ("w", "9", "withdrawal", 1), ("w", "9", "Deposit", 2),
        ("t", "0.0000001", "deposit", 1),
        ("s", "7.", "deposit", 1), ("s", ".5", "deposit", 1), ("s", "+1", "deposit", 1),
    ]
    got = balances(ledger.account_balance(money(spark, rows)))
    epoch = dt.datetime(1970, 1, 1)
    assert got == {
        "a": ("5.0", 1, ts(10).replace(tzinfo=None)),
        "b": ("4.00", 2, ts(20).replace(tzinfo=None)),
        "n": ("-3.25", 1, epoch),
        "t": ("0.0000001", 1, ts(1).replace(tzinfo=None)),
        "s": ("8.5", 3, ts(1).replace(tzinfo=None)),
    }


@pytest.mark.parametrize(
    "value",
    ["3E-4", " 5", "5 ", "12,50", "", "NaN", "1." + "1" * 19, "1" * 21, "5\n", ".", "+", "--1", "1.2.3"],
)
def test_bad_amounts_are_quarantined(spark, value):
    df = money(spark, [("c", value, "deposit", 1), (None, "1", "deposit", 1), ("c", "x", "fee", 1)])
    assert balances(ledger.account_balance(df)) == {}
    assert sorted((r.reason, r.key or "") for r in ledger.money_rejects(df).collect()) == [("bad_amount", "c"), ("null_key", "")]


def test_widest_amounts_are_exact(spark):
    big = "9" * 14 + "." + "9" * 18
    got = balances(ledger.account_balance(money(spark, [("c", big, "deposit", 1), ("c", "0." + "0" * 17 + "1", "deposit", 1)])))
    assert got["c"][0] == "100000000000000.000000000000000000"


def test_copies_count_once_and_retries_again(spark):
    data = [("c", "1.5", "deposit", ts(1), 0, 7, ts(2))] * 3 + [("c", "1.5", "deposit", ts(1), 0, 8, ts(3))]
    got = balances(ledger.account_balance(spark.createDataFrame(data, MONEY_TRANSACTIONS)))
    assert got["c"][:2] == ("3.0", 2)


def test_changelog_ends_at_the_balance(spark, sf):
    log = read_table(spark, sf, "money_transactions")
    changelog = ledger.balance_changelog(log, offsets_per_bucket=500)  # small ranges: many pieces per key
    last = changelog.groupBy("key").agg(F.max_by(F.struct("balance", "number_of_deposits", "last_transaction_timestamp"), F.struct("_partition", "_offset")).alias("s"))
    assert spark_rows(last.select("key", "s.*")) == spark_rows(ledger.account_balance(log))


def test_changelog_counts_rise_by_one(spark, sf):
    changelog = ledger.balance_changelog(read_table(spark, sf, "money_transactions"), offsets_per_bucket=300)
    from pyspark.sql import Window

    w = Window.partitionBy("key").orderBy("_partition", "_offset")
    steps = changelog.select((F.col("number_of_deposits") - F.coalesce(F.lag("number_of_deposits").over(w), F.lit(0))).alias("d"))
    assert {r.d for r in steps.distinct().collect()} == {1}


def test_general_fold_agrees_with_the_aggregate(spark, odd):
    log = read_table(spark, odd, "money_transactions")
    assert spark_rows(ledger.balance_by_fold(log)) == spark_rows(ledger.account_balance(log))


def test_balance_ignores_input_order(spark, sf):
    log = read_table(spark, sf, "money_transactions")
    shuffled = log.orderBy(F.rand(7)).repartition(5)
    assert spark_rows(ledger.account_balance(shuffled)) == spark_rows(ledger.account_balance(log))


def test_as_of_after_the_end_is_everything(spark, sf):
    log = read_table(spark, sf, "money_transactions")
    end = log.agg(F.max("_ts")).first()[0]
    assert spark_rows(ledger.balance_as_of_query(spark, sf, instant=end)) == spark_rows(ledger.account_balance(log))


def test_merging_a_grown_log_applies_only_its_new_records(spark, tmp_path):
    table = str(tmp_path)
    ledger.init_versioned(spark, table, status(spark, [("ada", "10.0", 1, 40)]))
    rows = [("ada", "1", "deposit", 50), ("ada", "2", "deposit", 60), ("ada", "x", "deposit", 70), ("ada", "4", "deposit", 80)]
    log = money(spark, rows)
    # Between the runs the log also grew by a record with an offset below the last one.
    for offsets, balance, n in [([0, 3], "15.0", 3), ([0, 1, 3], "17.0", 4), ([0, 1, 2, 3], "17.0", 4)]:
        row, = ledger.upsert_account_status(spark, table, log.filter(F.col("_offset").isin(offsets))).collect()
        assert (row.balance, row.number_of_deposits) == (balance, n)
    assert [tuple(r) for r in ledger.applied_positions(spark, table).collect()] == [(0, 4)]
    assert [r.value for r in spark.read.parquet(f"{table}/rejects").collect()] == ["x"]


def test_daily_statements(spark, odd, tmp_path):
    log, opening = read_table(spark, odd, "money_transactions"), read_table(spark, odd, "account_status")
    cut = ts_midpoint(log)
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    for table, runs in ((whole, [log]), (parts, [ledger.up_to(log, cut), log, log])):
        ledger.init_versioned(spark, table, opening)
        for run in runs:
            ledger.upsert_account_status(spark, table, run)
    rows = ledger.daily_statements(spark, whole).collect()
    assert spark_rows(ledger.daily_statements(spark, parts)) == sorted(map(tuple, spark_rows(ledger.daily_statements(spark, whole))), key=repr)
    days = sorted({r.day for r in rows})
    # The balances of a day are those of everything that had arrived by its end.
    for day in (days[0], days[len(days) // 2], days[-1]):
        end = dt.datetime.combine(day, dt.time(23, 59, 59, 999999), UTC)
        then = {r.key: tuple(r) for r in ledger.balance_from_opening(ledger.up_to(log, end), opening).collect()}
        of_day = [r for r in rows if r.day == day]
        assert of_day and all(then[r.key] == (r.key, r.balance, r.number_of_deposits, r.last_transaction_timestamp) for r in of_day)
    by_key, stored = {}, {r.customer: r.balance for r in opening.collect()}
    for r in sorted(rows, key=lambda r: r.day):
        assert r.opening_balance == by_key.get(r.key, stored.get(r.key, "0.0"))
        by_key[r.key] = r.balance
    assert by_key == {r.key: r.balance for r in ledger.balance_from_opening(log, opening).collect()}


def test_double_deposits_equal_plain_python(spark, sf):
    log = read_table(spark, sf, "money_transactions")
    deposits = {(r._partition, r._offset): r for r in ledger.deposit_rows(log).collect()}
    equal = {}
    for r in deposits.values():
        equal.setdefault((r._partition, r.key, r.value, r.timestamp), []).append(r)
    near = dt.timedelta(seconds=120)
    repeats = [r for group in equal.values() for r in group if any(o._offset < r._offset and abs(o._ts - r._ts) <= near for o in group)]
    found = {r.key: r for r in ledger.double_deposit_corrections(log).collect()}
    assert {k: r.repeats for k, r in found.items()} == dict(Counter(r.key for r in repeats)) and found
    once = log.join(spark.createDataFrame([(r._partition, r._offset) for r in repeats], "_partition int, _offset long"), ["_partition", "_offset"], "left_anti")
    rest, whole = balances(ledger.account_balance(once)), balances(ledger.account_balance(log))
    for k, r in found.items():
        assert (r.balance, r.number_of_deposits) == rest[k][:2]
        assert WIDE.add(decimal.Decimal(r.balance), decimal.Decimal(r.repeated_amount)) == decimal.Decimal(whole[k][0])
    assert ledger.double_deposit_corrections(once).count() == 0


def test_upsert_twice_applies_once(spark, sf, tmp_path):
    log = read_table(spark, sf, "money_transactions")
    table = str(tmp_path / "status")
    ledger.init_versioned(spark, table, read_table(spark, sf, "account_status"))
    once = spark_rows(ledger.upsert_account_status(spark, table, log, "batch-1"))
    twice = spark_rows(ledger.upsert_account_status(spark, table, log, "batch-1"))
    assert once == twice
    # A different input is applied on top; replaying either input afterwards changes nothing.
    deposits = log.filter(F.col("kind") == "deposit")
    second = spark_rows(ledger.upsert_account_status(spark, table, deposits, "batch-2"))
    assert second != once
    assert spark_rows(ledger.upsert_account_status(spark, table, log, "batch-1")) == second
    assert spark_rows(ledger.upsert_account_status(spark, table, deposits, "batch-2")) == second


def test_synthetic_deposits_are_seeded_and_shaped(spark, sf):
    status_df = read_table(spark, sf, "account_status")
    t0 = dt.datetime(2026, 1, 1, 12, 0, 0, 123456, tzinfo=UTC)
    a = ledger.synthetic_deposits(status_df, n=5000, seed=3, t0=t0)
    b = ledger.synthetic_deposits(status_df, n=5000, seed=3, t0=t0)
    assert spark_rows(a) == spark_rows(b)
    rows = a.collect()
    assert sorted(r.seq for r in rows) == list(range(5000))
    customers = {r.customer for r in status_df.collect()}
    assert all(r.key in customers and r.kind == "deposit" for r in rows)
    for r in rows:
        whole, frac = r.value.split(".")
        assert 1 <= int(whole) <= 100 and frac == str(int(frac)) and 0 <= int(frac) <= 99
    assert {r.timestamp for r in rows} == {dt.datetime(2026, 1, 1, 12, 0, 0, 123000)}


def test_deposit_producer_decodes_back(spark, sf):
    registry = read_table(spark, sf, "schema_registry")
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    produced = records.deposit_producer(read_table(spark, sf, "account_status"), registry, n=3000, seed=9, t0=t0, partitions=5)
    topic = produced.select(F.lit("money-transactions").alias("topic"), "key", "value", "_partition", "_offset", F.lit(t0).alias("_ts"))
    decoded = records.decode_money_records(topic, registry)
    generated = ledger.synthetic_deposits(read_table(spark, sf, "account_status"), n=3000, seed=9, t0=t0)
    got = decoded.join(produced.select("_partition", "_offset", "seq"), ["_partition", "_offset"]).select("seq", "key", "value", "kind", "timestamp")
    assert spark_rows(got) == spark_rows(generated)
    per_partition = produced.groupBy("_partition").agg(F.min("_offset").alias("lo"), F.max("_offset").alias("hi"), F.count("*").alias("n")).collect()
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in per_partition)


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    log = read_table(spark, odd, "money_transactions")
    expected = spark_rows(ledger.account_balance(log))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark_rows(ledger.balance_by_fold(log)) == expected
        assert spark_rows(ledger.account_balance(log)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


from hypothesis import example, given, settings, strategies as st

VALID = re.compile(r"[+-]?([0-9]{1,20}(\.[0-9]{0,18})?|\.[0-9]{1,18})")
amount_texts = st.one_of(
    st.builds(lambda s, i, f, dot: f"{s}{i}{'.' if dot else ''}{f if dot else ''}",
              st.sampled_from(["", "+", "-"]), st.from_regex(r"[0-9]{0,14}", fullmatch=True),
              st.from_regex(r"[0-9]{0,18}", fullmatch=True), st.booleans()),
    st.sampled_from(["0", "-0", "-0.0", "00012.50", "1e3", " 1", "1,5", "NaN", "", ".", "-", "1." + "0" * 19]),
)


# Room for every digit of the longest amounts.
WIDE = decimal.Context(prec=120)


def python_balances(rows):
    out = {}
    for key, value, kind, ts in rows:
        if kind != "deposit" or key is None or not VALID.fullmatch(value):
            continue
        total, n, last, scale = out.get(key, (decimal.Decimal(0), 0, None, 0))
        frac = len(value) - value.index(".") - 1 if "." in value else 0
        out[key] = (WIDE.add(total, decimal.Decimal(value)), n + 1, ts if last is None else max(last, ts), max(scale, frac))
    result = {}
    for key, (total, n, last, scale) in out.items():
        text = format(total.quantize(decimal.Decimal(1).scaleb(-max(1, scale)), context=decimal.Context(prec=80)), "f")
        if text.startswith("-") and decimal.Decimal(text) == 0:
            text = text[1:]
        result[key] = (text, n, max(last, 0))
    return result


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), amount_texts, st.sampled_from(["deposit", "Deposit"]), st.integers(-100, 100)), min_size=1, max_size=30))
@example([("a", "0", "deposit", 0), ("a", "100000000000.00000000000000001", "deposit", 0)])
def test_balances_equal_python_decimals(spark, rows):
    got = {
        r.key: (r.balance, r.number_of_deposits, int(r.last_transaction_timestamp.timestamp()) if r.last_transaction_timestamp.tzinfo else int((r.last_transaction_timestamp - dt.datetime(1970, 1, 1)).total_seconds()))
        for r in ledger.account_balance(money(spark, rows)).collect()
    }
    assert got == python_balances(rows)
    changelog = ledger.balance_changelog(money(spark, rows), offsets_per_bucket=3).collect()
    last = {}
    for r in sorted(changelog, key=lambda r: r._offset):
        last[r.key] = r.balance
    assert last == {k: v[0] for k, v in python_balances(rows).items()}
