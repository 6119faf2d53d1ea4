"""Reading topics from Kafka in the layout of raw topic records.

Kafka's Spark source gives ``topic, key, value, partition, offset, timestamp``;
this renames them to the ``topic_records`` layout (``_partition``, ``_offset``,
``_ts``) so every decoder and stream job here reads Kafka as it reads files.
It needs the spark-sql-kafka package on the cluster; it is not exercised by the
tests, which use files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_topic_records(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("key"),
        F.col("value"),
        F.col("partition").cast("int").alias("_partition"),
        F.col("offset").cast("long").alias("_offset"),
        F.col("timestamp").alias("_ts"),
    )


def read_topics_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """Stream of raw records of ``topics``, from the earliest offset on the first run."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return _as_topic_records(reader.load())


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """All raw records of ``topics`` currently in Kafka, as a batch DataFrame."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return _as_topic_records(reader.load())
