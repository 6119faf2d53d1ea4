"""What the corpus jobs share: reading documents, written intermediate tables, the word pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamledger.session import new_work_dir

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = "[^\\x20\\x09-\\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after an
    executor is lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
