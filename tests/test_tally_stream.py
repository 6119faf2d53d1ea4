"""What new votes change in a running tally, with copies, late votes and odd user names."""

from __future__ import annotations

from collections import Counter

from streamledger.streaming.jobs import use_rocksdb
from streamledger.streaming.sinks import available_now, run_to_end, write_batch
from streamledger.streaming.tally import tally_deltas

SCHEMA = "user string, colour string, _partition int, _offset long, _ts timestamp"


def changes(spark, folder, *batches):
    """Per micro-batch, one for each list of (user, colour, offset), the rows that leave the state."""
    use_rocksdb(spark)
    for i, votes in enumerate(batches):
        rows = spark.createDataFrame(votes, "user string, colour string, _offset long")
        rows = rows.selectExpr("user", "colour", "0 _partition", "_offset", "timestamp_micros(_offset) _ts")
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        deltas = tally_deltas(spark.readStream.schema(SCHEMA).parquet(f"{folder}/in"))
        write = lambda batch, i: write_batch(batch.select("colour", "weight"), f"{folder}/out", i)
        run_to_end(available_now(deltas.writeStream.foreachBatch(write), f"{folder}/ckpt", "deltas").start())
    return [[tuple(r) for r in spark.read.parquet(f"{folder}/out/batch_id={i}").collect()] for i in range(len(batches))]


def test_many_votes_of_a_user_leave_the_state_as_one_change_per_colour(spark, tmp_path):
    votes = [("ann", ("red", "blue")[i % 2], i) for i in range(1001)]
    assert sorted(changes(spark, tmp_path, votes)[0]) == [("blue", 0), ("red", 1)]


def test_changes_over_several_batches(spark, tmp_path):
    found = changes(
        spark, tmp_path,
        [("ann", "red", 5), ("", "red", 6), (" ann", "blue", 7), ("ann", "red", 5)],
        [("ann", "red", 5)],                                # a copy of the latest vote
        [("ann", "green", 2), ("", "blue", 9)],             # an older vote, and a new choice
        [("ann", "blue", 8), ("ann", "red", 5)],            # a new choice, and a copy of the old one
    )
    totals = []
    for rows in found:
        total = Counter()
        for colour, weight in rows:
            total[colour] += weight
        totals.append(dict(total))
    assert totals == [{"red": 2, "blue": 1}, {}, {"green": 0, "red": -1, "blue": 1}, {"red": -1, "blue": 1}]
