"""Enriching a transaction stream while the users log is itself still arriving.

Every transaction gets the user version current at its own time, whichever of the
two records is read first. Transactions are answered at once with the versions
known so far. When a version arrives that is older than transactions already
answered, those of its user are answered again; the last answer counts.

Both logs are kept as read, transactions by day, so that a late version only
reads the days that it can change. A repeated micro-batch replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans import users as user_plans
from ..sources.logs import RECORD_ID
from ..sources.tables import USER_LOG, USER_TRANSACTIONS
from .sinks import available_now, read_table, write_batch

_DAY = "day"


def _day(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / 86_400).cast("int")


def _kept(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(path)


def _outdated(spark: SparkSession, folder: str, fresh_users: DataFrame, batch_id: int) -> DataFrame:
    """Transactions of earlier micro-batches that one of these user versions may change."""
    days = T.StructType([*USER_TRANSACTIONS, T.StructField(_DAY, T.IntegerType())])
    earlier = _kept(spark, f"{folder}/transactions", days).filter(F.col("batch_id") < batch_id).drop("batch_id")
    since = fresh_users.agg(F.min("_ts")).first()[0]
    if since is None:
        return earlier.limit(0)
    since = F.lit(since)
    late = earlier.filter((F.col(_DAY) >= _day(since)) & (F.col("_ts") >= since))
    return late.join(fresh_users.select(F.col("key").alias("user_id")), "user_id", "left_semi").select(earlier.columns)


def start_enrich_two_streams(transactions: DataFrame, users: DataFrame, output: str, checkpoint: str) -> list[StreamingQuery]:
    """Read both logs as streams and keep two tables, ``output/left`` and ``output/inner``.

    Read them with ``read_enriched``. Neither log has to be complete or in order,
    and copies of a record count once. Run it again with the same folders to carry on.
    """
    spark, logs = transactions.sparkSession, f"{output}/logs"
    as_row = lambda side, name, schema: F.struct(*schema.names).alias(name) if side else F.lit(None).cast(schema).alias(name)
    both = [
        log.select(as_row(log is transactions, "transaction", USER_TRANSACTIONS), as_row(log is users, "user", USER_LOG))
        for log in (transactions, users)
    ]

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("transaction").isNotNull()).select("transaction.*").withColumn(_DAY, _day(F.col("_ts")))
        fresh.write.mode("overwrite").partitionBy(_DAY).parquet(f"{logs}/transactions/batch_id={batch_id}")
        write_batch(batch.filter(F.col("user").isNotNull()).select("user.*"), f"{logs}/users", batch_id)
        versions = _kept(spark, f"{logs}/users", USER_LOG).filter(F.col("batch_id") <= batch_id)
        outdated = _outdated(spark, logs, versions.filter(F.col("batch_id") == batch_id), batch_id)
        answers = user_plans.enrich_as_of(fresh.unionByName(outdated), versions, "left", flag=True)
        write_batch(answers, f"{output}/left", batch_id)
        # An answer that no longer finds a user takes its row out of the inner table.
        answers = spark.read.parquet(f"{output}/left/batch_id={batch_id}")
        write_batch(answers.withColumn("gone", ~F.col("matched")).drop("matched"), f"{output}/inner", batch_id)

    return [available_now(both[0].unionByName(both[1]).writeStream.foreachBatch(run), checkpoint, "enrich-two-streams").start()]


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """The two tables as they stand, told apart by ``output``: ``inner`` or ``left``."""
    left = read_table(spark, f"{output}/left", RECORD_ID).drop("matched").withColumn("output", F.lit("left"))
    inner = read_table(spark, f"{output}/inner", RECORD_ID, deleted="gone").withColumn("output", F.lit("inner"))
    return left.unionByName(inner).select("output", *user_plans.ENRICHED_COLUMNS)
