"""Stored tables and logs after a run that stopped between its writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamledger.operators.indexing import consecutive_index
from streamledger.plans import ledger
from tests.test_ledger import money, status


def test_upsert_after_a_stop_counts_once(spark, tmp_path):
    table, deposit = str(tmp_path), money(spark, [("ada", "2.5", "deposit", 5000)])
    ledger.init_versioned(spark, table, status(spark, [("ada", "10.0", 1, 40)]))
    # A run that stopped after it wrote the new version and before it recorded its input.
    ledger.merge_account_status(deposit, status(spark, [("ada", "10.0", 1, 40)])).write.parquet(f"{table}/v={1:010d}")
    for _ in range(2):
        row, = ledger.upsert_account_status(spark, table, deposit, "first").collect()
        assert (row.balance, row.number_of_deposits) == ("12.5", 2)


def test_numbering_ignores_the_number_of_shuffle_partitions(spark):
    rows, found = spark.range(300).withColumn("g", F.col("id") % 3), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n in ("4", "9"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(sorted(map(tuple, consecutive_index(rows, ["g"], ["id"], "n").collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


@pytest.fixture
def small_files(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
