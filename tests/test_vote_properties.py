"""Generated vote logs (copies, invalid lines, arrival out of order) against a plain-Python tally."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from streamledger.plans import votes
from streamledger.sources.tables import VOTE_LINES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LINES = ["ana,red", "ANA,blue", "bo,green", "bo,Red", "cy,pink", "cy,", ",green", "di,blue,x", "nocomma", "ed, red"]


def python_tally(records):
    """records: {(partition, offset): (second, line)}; the rules in plain Python."""
    latest, colours = {}, set()
    for (p, o), (t, line) in sorted(records.items(), key=lambda kv: (kv[1][0], kv[0][0], kv[0][1])):
        if line is None or "," not in line:
            continue
        fields = line.lower().split(",")
        if len(fields) < 2 or fields[1] not in ("red", "blue", "green"):
            continue
        latest[fields[0]] = fields[1]
        colours.add(fields[1])
    return {c: sum(v == c for v in latest.values()) for c in colours}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(LINES), st.integers(0, 50), st.integers(0, 2), st.booleans()), min_size=1, max_size=40))
def test_tally_and_changelog_equal_plain_python(spark, draws):
    rows, records = [], {}
    for i, (line, second, partition, copy) in enumerate(draws):
        ts = T0 + dt.timedelta(seconds=second)
        rows.append((None, line, partition, i, ts))
        records[(partition, i)] = (second, line)
        if copy:
            rows.append((None, line, partition, i, ts))  # a redelivered copy
    df = spark.createDataFrame(list(reversed(rows)), VOTE_LINES)  # stored out of order
    expected = python_tally(records)
    assert {r.colour: r["count"] for r in votes.latest_choice_tally(df).collect()} == expected
    log = votes.tally_changelog(df, bucket_seconds=7).collect()
    assert all(r["count"] >= 0 for r in log)
    order = {k: (v[0], k[0], k[1]) for k, v in records.items()}
    last = {}
    for r in sorted(log, key=lambda r: order[(r._partition, r._offset)]):
        last[r.colour] = r["count"]
    assert last == expected
