"""Declared schemas of the logs and tables, and a reader for a folder of tables.

Schemas are fixed and declared, never inferred: a reader that guesses types from
the data gives different columns on different days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import is_folder

LOG_COLUMNS = [
    T.StructField("_partition", T.IntegerType(), False),
    T.StructField("_offset", T.LongType(), False),
    T.StructField("_ts", T.TimestampType(), False),
]

MONEY_TRANSACTIONS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        *LOG_COLUMNS,
    ]
)

ACCOUNT_STATUS = T.StructType(
    [
        T.StructField("customer", T.StringType(), False),
        T.StructField("balance", T.StringType(), False),
        T.StructField("number_of_deposits", T.IntegerType(), False),
        T.StructField("last_transaction_timestamp", T.TimestampType(), False),
    ]
)

TEXT_LINES = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), *LOG_COLUMNS]
)

VOTE_LINES = TEXT_LINES

USER_LOG = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
        *LOG_COLUMNS,
    ]
)

USER_TRANSACTIONS = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("transaction_value", T.StringType()),
        T.StructField("transaction_ts", T.TimestampType()),
        *LOG_COLUMNS,
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        *LOG_COLUMNS,
    ]
)

SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), False),
        T.StructField("subject", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("schema", T.StringType(), False),
    ]
)

COMMITTED_OFFSETS = T.StructType(
    [
        T.StructField("application", T.StringType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("_partition", T.IntegerType(), False),
        T.StructField("committed_offset", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

SCHEMAS = {
    "money_transactions": MONEY_TRANSACTIONS,
    "account_status": ACCOUNT_STATUS,
    "text_lines": TEXT_LINES,
    "vote_lines": VOTE_LINES,
    "user_log": USER_LOG,
    "user_transactions": USER_TRANSACTIONS,
    "topic_records": TOPIC_RECORDS,
    "money_records": TOPIC_RECORDS,
    "output_records": TOPIC_RECORDS,
    "schema_registry": SCHEMA_REGISTRY,
    "committed_offsets": COMMITTED_OFFSETS,
}

# Logs: tables whose rows are records of a partitioned topic.
LOGS = ["money_transactions", "text_lines", "vote_lines", "user_log", "user_transactions", "topic_records"]


FILES_PER_TRIGGER = 1000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet``, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_log_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log as a stream of appended parquet files, from the first file on.

    ``path`` is a folder that new files are appended to, whatever its name, or a single file. A micro-batch
    takes at most ``max_files_per_trigger`` files (default ``FILES_PER_TRIGGER``), so that
    a first run over a long history is not one huge batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
