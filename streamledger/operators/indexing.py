"""Consecutive numbering of rows within groups, without a single-task window.

``row_number`` over a window partitioned by a group puts each group in one task
(a topic partition can hold a twelfth of everything). Instead rows are spread
over a fixed number of sub-buckets by a hash of the whole row; each sub-bucket is
numbered by a window, the sub-bucket sizes are summed along the sub-buckets of a
group, and the running totals are joined back. The numbering depends only on the
data, not on the session's settings or on which tasks ran twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per group.
SUB_BUCKETS = 1024


def consecutive_index(
    df: DataFrame,
    group: list[str],
    order: list[str],
    name: str,
    start: Column | None = None,
    sub_buckets: int = SUB_BUCKETS,
) -> DataFrame:
    """Add ``name``: ``start`` (default 0), ``start + 1``, ... within each ``group``.

    Rows are numbered by sub-bucket and then by ``order`` within it; ``order``
    should make rows unique (rows equal in every column may take either number).
    """
    cols = df.columns
    hashed = df.withColumn("_sub", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(sub_buckets)).cast("int"))
    within = Window.partitionBy(*group, "_sub").orderBy(*order, *[c for c in cols if c not in order])
    numbered = hashed.withColumn("_rn", F.row_number().over(within) - 1)
    sizes = hashed.groupBy(*group, "_sub").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "_sub", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    out = numbered.join(starts, on=[*group, "_sub"], how="inner")
    first = start if start is not None else F.lit(0)
    return out.withColumn(name, (first + F.col("_base") + F.col("_rn")).cast("long")).drop("_sub", "_rn", "_base")
