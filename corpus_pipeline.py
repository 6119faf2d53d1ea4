"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamledger.llm.mixing import training_order
from streamledger.llm.packing import pack_documents
from streamledger.llm.personal_data import redact
from streamledger.llm.quality import clean_documents
from streamledger.llm.simhash import without_near_copies
from streamledger.llm.tables import read_documents, written


# Words whose token ids a worker keeps: few, as its executor also holds what earlier stages left in memory.
REMEMBERED_WORDS = 100_000


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' boilerplate lines."""
    return clean_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs, shingle=3, max_bits=3)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data redacted."""
    return redact(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order, repeated as their source's weight asks."""
    return training_order(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return pack_documents(docs, remembered=REMEMBERED_WORDS)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written before the next reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
