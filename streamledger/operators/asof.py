"""As-of lookup: each left row gets the right-side version current at its time.

The right side is a changelog of a table (key, time, tiebreak, payload). A left
row at time t sees the version with the greatest (time, tiebreak) at or before
t; a right row at the same instant counts as before. Spark has no as-of join, so
both sides are unioned and a window carries the last right version forward.
Time is cut into buckets so that a hot key spreads over many tasks; the last
version of earlier buckets is carried into each bucket through a small table of
(key, bucket) rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.logs import time_bucket

LEFT, RIGHT, CARRY = 2, 1, 0


def asof_lookup(
    left: DataFrame,
    left_key: Column,
    left_time: Column,
    right: DataFrame,
    right_key: Column,
    right_time: Column,
    right_tiebreak: Column,
    payload: Column,
    name: str = "version",
    bucket: Callable[[Column], Column] = lambda time: time_bucket(time, 600),
    left_id: list[Column] | None = None,
    right_id: list[Column] | None = None,
) -> DataFrame:
    """Add struct column ``name`` to ``left``: the payload of the right version as of each row.

    ``payload`` must be a non-null struct on every right row (mark deletions inside
    it), so that a deletion is found rather than skipped. Rows with no version get
    null. With ``left_id`` and ``right_id`` (integer record identity columns, such
    as partition and offset), rows equal in them are copies and count once; they
    are dropped inside the one shuffle the lookup needs. ``bucket`` numbers the
    ranges of time; it must not decrease with time.
    """
    lcols = left.columns

    def identity(cols):
        return F.struct(*[c.cast("long").alias(f"i{n}") for n, c in enumerate(cols)]) if cols else F.lit(None)

    lrows = left.select(
        "*", left_key.alias("_k"), left_time.alias("_t"), F.lit(LEFT).alias("_side"), identity(left_id).alias("_id")
    ).withColumn("_b", bucket(F.col("_t")))
    rrows = right.select(
        right_key.alias("_k"),
        right_time.alias("_t"),
        right_tiebreak.alias("_o"),
        payload.alias("_p"),
        F.lit(RIGHT).alias("_side"),
        identity(right_id).alias("_id"),
    ).withColumn("_b", bucket(F.col("_t")))

    # Last version in each (key, bucket), then the last one before each bucket that left rows use.
    # Copies change neither, so these small tables need no dropping of copies.
    last_in_bucket = rrows.groupBy("_k", "_b").agg(F.max_by("_p", F.struct("_t", "_o")).alias("_p"))
    needed = lrows.select("_k", "_b").distinct().withColumn("_p", F.lit(None).cast(last_in_bucket.schema["_p"].dataType))
    marks = last_in_bucket.withColumn("_need", F.lit(False)).unionByName(needed.withColumn("_need", F.lit(True)))
    before = Window.partitionBy("_k").orderBy("_b", F.col("_need").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        marks.withColumn("_c", F.last("_p", ignorenulls=True).over(before))
        .filter(F.col("_need") & F.col("_c").isNotNull())
        .select("_k", "_b", F.col("_c").alias("_p"), F.lit(CARRY).alias("_side"))
    )

    rows = (
        lrows.unionByName(rrows, allowMissingColumns=True)
        .unionByName(carry, allowMissingColumns=True)
        .repartition("_k", "_b")
    )
    if left_id or right_id:
        rows = rows.dropDuplicates(["_k", "_b", "_side", "_id"])
    # Carried version first, then by time; at equal time the right row first, then by tiebreak.
    w = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_side") != CARRY, "_t", "_side", "_o")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = rows.withColumn(name, F.last("_p", ignorenulls=True).over(w)).filter(F.col("_side") == LEFT)
    return out.select(*lcols, name)
