"""Running values over long groups, cut into ranges so that no task needs a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamledger.llm.tables import written

_SUM = (F.sum, lambda a, b: a + b)
_XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def in_ranges(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` written in ranges of its group and order; ``part`` numbers the range of each row.

    Nulls come first. A group may reach over many ranges, and a range hold many groups.
    """
    ranged = df.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id())
    return written(ranged, name)


def _running(rows: DataFrame, group: str, order: list[Column], part: Column, values: dict[str, Column], how: tuple) -> DataFrame:
    total, plus = how
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "part").agg(*[total(v).alias(f"{n}_carried") for n, v in values.items()])
    carried = totals.select(
        group, "part", *[F.coalesce(total(f"{n}_carried").over(before), F.lit(0)).alias(f"{n}_carried") for n in values]
    )
    found = rows.join(carried, [group, "part"])
    found = found.withColumns({n: plus(F.col(f"{n}_carried"), total(v).over(within)) for n, v in values.items()})
    return found.drop(*[f"{n}_carried" for n in values])


def running_sum(rows: DataFrame, group: str, order: list[str], **values: Column) -> DataFrame:
    """Adds to the rows of ``in_ranges`` the sums over their group, up to and with each row."""
    return _running(rows, group, [F.col(c).asc_nulls_first() for c in order], F.col("part"), values, _SUM)


def running_xor(rows: DataFrame, group: str, order: list[str], **values: Column) -> DataFrame:
    """As ``running_sum``, with exclusive or in place of the sum."""
    return _running(rows, group, [F.col(c).asc_nulls_first() for c in order], F.col("part"), values, _XOR)


def remaining_sum(rows: DataFrame, group: str, order: list[str], **values: Column) -> DataFrame:
    """Adds to the rows of ``in_ranges`` the sums over their group, from each row to the group's last."""
    return _running(rows, group, [F.col(c).desc_nulls_last() for c in order], F.col("part").desc(), values, _SUM)
