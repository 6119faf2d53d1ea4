"""Latest value per key: a log read as a table.

For each key, the record with the greatest value of ``order`` wins; when it is
a deletion the key is absent. This is ``max_by`` in a ``groupBy``, which Spark
aggregates partially before the shuffle, so a hot key costs one partial row per
task. Copies of a record are equal and cannot change the pick, so the input
needs no copy-removing shuffle first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: list[str], deleted: Column | None = None, keep_deleted: bool = False) -> DataFrame:
    """One row per key: the columns of its latest record by ``order``.

    With ``deleted`` (a condition marking deletions), the result carries
    ``_deleted``; deleted keys are dropped unless ``keep_deleted``.
    """
    values = [c for c in df.columns if c not in keys]
    marked = df.withColumn("_deleted", deleted if deleted is not None else F.lit(False))
    row = F.struct(*[F.col(c) for c in values], F.col("_deleted"))
    latest = marked.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias("_row"))
    out = latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*values, "_deleted"]])
    if keep_deleted:
        return out
    return out.filter(~F.col("_deleted")).drop("_deleted")
