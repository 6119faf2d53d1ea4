"""Records of a stream pass once, and what the stream remembers of them stays small."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from streamledger.streaming import jobs
from streamledger.streaming.jobs import use_rocksdb
from streamledger.streaming.seen import BLOCK, add_places, once
from streamledger.streaming.sinks import available_now, run_to_end, write_batch

SCHEMA = "_partition int, _offset long, n long, at timestamp, b binary, d date"


@given(st.lists(st.lists(st.integers(0, 40) | st.integers(BLOCK - 3, BLOCK - 1), max_size=30), max_size=6))
def test_places_pass_once(batches):
    edges, seen = np.array([], dtype=np.int32), set()
    for places in batches:
        new, edges = add_places(edges, np.array(places, dtype=np.int64))
        expected = [p not in seen and p not in places[:i] for i, p in enumerate(places)]
        assert new.tolist() == expected
        seen |= set(places)
    stretches = [p for a, b in zip(edges[::2], edges[1::2]) for p in range(a, b)]
    assert stretches == sorted(seen)


def passed(spark, folder):
    """Run everything that lies in the folder through ``once``; the rows that ever came out."""
    use_rocksdb(spark)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    rows = once(stream).writeStream.foreachBatch(lambda batch, i: write_batch(batch, f"{folder}/out", i))
    run_to_end(available_now(rows, f"{folder}/ckpt", "once").start())
    return spark.read.parquet(f"{folder}/out").drop("batch_id").collect()


def test_copies_in_later_batches_and_runs_are_dropped(spark, tmp_path):
    at = dt.datetime(2026, 3, 29, 2, 30)
    rows = [(p, o, None if o % 2 else 2**62 + o, at, b"\x00\xff", at.date()) for p in (0, 3) for o in (0, 1, BLOCK - 1, BLOCK, 7 * BLOCK + 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    for part in (df.where("_offset < 2"), df.where("_partition = 3").unionByName(df)):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        passed(spark, tmp_path)
    df.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    got = passed(spark, tmp_path)
    assert sorted(map(repr, got)) == sorted(map(repr, df.collect())) and len(got) == 10


def test_state_grows_with_gaps_not_with_records(spark, tmp_path):
    sizes = []
    for n in (10, 20_000):
        rows = spark.range(n, numPartitions=1).selectExpr("0 _partition", "id _offset", "id n", "now() at", "CAST('' AS binary) b", "current_date() d")
        rows.write.parquet(str(tmp_path / f"{n}/in"))
        assert len(passed(spark, tmp_path / str(n))) == n
        state = spark.read.format("statestore").option("stateVarName", "edges").load(str(tmp_path / f"{n}/ckpt"))
        sizes.append([len(r.value.edges) for r in state.select("value").collect()])
    assert sizes[0] == sizes[1] == [8]


def test_outputs_that_start_together_have_their_own_memory(spark, tmp_path, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "once", lambda *args: made.append(once(*args)) or made[-1])
    rows = spark.range(4).selectExpr("'k' key", "'u,' || IF(id < 2, 'red', 'pink') value", "0 _partition", "id _offset", "timestamp_seconds(id) _ts")
    rows.write.parquet(str(tmp_path / "in"))
    run_to_end(*jobs.start_clean_votes(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")))
    assert len(made) == 2
    assert [spark.read.parquet(str(tmp_path / "out" / name)).count() for name in ("clean_votes", "rejects")] == [2, 2]
