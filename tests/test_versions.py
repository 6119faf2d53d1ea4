"""Two growing logs give each transaction the user current at its arrival, in whatever order they are read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamledger.plans import users
from streamledger.sources.tables import read_log_stream, read_table
from streamledger.streaming.sinks import run_to_end
from streamledger.streaming.versions import read_enriched, start_enrich_two_streams

from .compare import spark_rows


@pytest.mark.parametrize("folder, first", [("odd", "user_transactions"), ("sf", "user_log")])
def test_equals_the_lookup_over_whole_logs(spark, request, tmp_path, folder, first):
    tables = {name: read_table(spark, request.getfixturevalue(folder), name) for name in ("user_transactions", "user_log")}
    streams = lambda: [read_log_stream(spark, str(tmp_path / name), name, max_files_per_trigger=1) for name in tables]
    run = lambda: run_to_end(*start_enrich_two_streams(*streams(), str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    # Files in no order of time; one log is a run ahead, and its second half comes with copies of the first.
    halves = {name: [log.filter("_offset % 2 = 0"), log] for name, log in tables.items()}
    for name in tables:
        (tmp_path / name).mkdir()
    for step in range(3):
        for name, parts in halves.items():
            at = step if name == first else step - 1
            if 0 <= at < 2:
                parts[at].repartition(2, F.hash("_offset")).write.mode("append").parquet(str(tmp_path / name))
        run()
    got = read_enriched(spark, str(tmp_path / "out"))
    for output, how in (("left", "left"), ("inner", "inner")):
        expected = users.enrich_as_of(tables["user_transactions"], tables["user_log"], how)
        assert spark_rows(got.filter(F.col("output") == output).drop("output")) == spark_rows(expected)
