"""Which records of a log a stored table already holds.

Offsets follow time only roughly and have gaps, so the last offset of a partition
does not tell which records were read. Each block of offsets has a bitmap instead:
one bit an offset, exact, and merged with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_sets(records: DataFrame) -> DataFrame:
    """The offsets of these records: per partition and block a bitmap, and the ``last`` offset."""
    return records.groupBy("_partition", F.bitmap_bucket_number("_offset").alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_offset")).alias("_bits"), F.max("_offset").alias("last")
    )


def outside(records: DataFrame, sets: DataFrame) -> DataFrame:
    """The records whose offsets are in none of the sets."""
    merged = sets.groupBy("_partition", "_block").agg(F.bitmap_or_agg("_bits").alias("_bits"))
    rows = records.withColumn("_block", F.bitmap_bucket_number("_offset")).join(merged, ["_partition", "_block"], "left")
    place = F.bitmap_bit_position("_offset")
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))
    return rows.filter(~held).select(*records.columns)


def next_offsets(sets: DataFrame) -> DataFrame:
    """Per partition the offset after the last one held, for readers that resume by position."""
    return sets.groupBy("_partition").agg((F.max("last") + 1).alias("next_offset"))
