"""Streams read a table whether it is one file or a folder of files with the same name."""

from __future__ import annotations

import pytest

from streamledger.sources.tables import SCHEMAS, read_log_stream, read_table, table_path
from streamledger.streaming import queries
from streamledger.streaming.sinks import available_now, run_to_end, write_batch

# Queries that read their tables as streams.
STREAMED = [
    "all_jobs_on_topics",
    "colour_app",
    "balance_app",
    "enrich_two_streams",
    "enrich_app",
    "stream_balance",
    "stream_balance_updates",
    "stream_clean_votes",
    "stream_decode",
    "stream_enrich",
    "stream_enrich_changing_users",
    "stream_tally",
    "stream_tally_updates",
    "stream_user_table",
    "stream_word_count",
    "stream_word_count_updates",
    "word_count_app",
]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The smallest tables, each as a folder of two files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in SCHEMAS:
        read_table(spark, f"{data_dir}/sf0.001", name).repartition(2).write.parquet(table_path(out, name))
    return out


def test_a_folder_named_like_a_file_is_read_whole(spark, tmp_path):
    rows = spark.range(10).selectExpr("'k' key", "CAST(id AS string) value", "0 _partition", "id _offset", "timestamp_seconds(id) _ts")
    path = str(tmp_path / "text_lines.parquet")
    rows.repartition(3).write.parquet(path)
    stream = read_log_stream(spark, path, "text_lines").writeStream.foreachBatch(lambda batch, i: write_batch(batch, f"{tmp_path}/out", i))
    run_to_end(available_now(stream, f"{tmp_path}/ckpt", "folder").start())
    assert sorted(r.value for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [str(i) for i in range(10)]


@pytest.mark.parametrize("name", STREAMED)
def test_stream_queries_read_tables_kept_as_folders(spark, folders, name):
    assert not getattr(queries, f"{name}_query")(spark, folders).isEmpty()
