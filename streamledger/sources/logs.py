"""Log conventions: record identity, copies, cuts in time and log order.

A record is identified by ``(_partition, _offset)``; rows with the same identity
are redelivered copies and are equal in every column. A producer retry is a new
record (new offset) and is kept.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["_partition", "_offset"]
# Order of a log read as one stream: append time, then partition and offset.
LOG_ORDER = ["_ts", "_partition", "_offset"]
# Order of the records of one key: a key keeps to one partition.
KEY_ORDER = ["_partition", "_offset"]


def dedup_copies(df: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """Keep one row per record identity (default ``_partition, _offset``).

    Copies are equal in every column, so filter and project before calling this:
    any predicate gives the same answer on each copy, Spark pushes it into the
    scan, and only the columns a job uses are shuffled. The shuffle is hashed on
    the numeric identity, which spreads evenly however skewed the keys are, and
    producer retries (new offsets) stay separate records.
    """
    return df.dropDuplicates(record_id or RECORD_ID)


def up_to(df: DataFrame, instant, column: str = "_ts") -> DataFrame:
    """Records appended at or before ``instant``."""
    return df.filter(F.col(column) <= F.lit(instant).cast("timestamp"))


def ts_midpoint(df: DataFrame, column: str = "_ts"):
    """The instant halfway between the smallest and largest ``column`` (one small aggregate)."""
    row = df.agg(
        F.min(F.unix_micros(F.col(column))).alias("lo"), F.max(F.unix_micros(F.col(column))).alias("hi")
    ).first()
    if row is None or row.lo is None:
        return None
    return _micros_to_ts(df, (row.lo + row.hi) // 2)


def ts_median(df: DataFrame, column: str = "_ts", accuracy: int = 100000):
    """The median of ``column``, from a mergeable quantile sketch (one small aggregate)."""
    row = df.agg(F.percentile_approx(F.unix_micros(F.col(column)), 0.5, accuracy).alias("m")).first()
    if row is None or row.m is None:
        return None
    return _micros_to_ts(df, row.m)


def _micros_to_ts(df: DataFrame, micros: int):
    import datetime as dt

    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))


def time_bucket(column: str | Column, width_seconds: int) -> Column:
    """Bucket number of a timestamp: buckets follow the order of the column."""
    c = F.col(column) if isinstance(column, str) else column
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")


def offset_bucket(width: int) -> list:
    """Bucket columns for the key order ``(_partition, _offset)``: the partition, and ranges of offsets."""
    return ["_partition", F.expr(f"_offset div {int(width)}")]


# Target number of records in one (key, range) of the order-range operators.
ROWS_PER_BUCKET = 1_000_000


def offset_bucket_width(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Offsets per range such that a range holds at most ``rows_per_bucket`` records of the
    densest partition, even if one key held all of them (one small aggregate per partition)."""
    rows = df.groupBy("_partition").agg(
        F.count(F.lit(1)).alias("n"), (F.max("_offset") - F.min("_offset") + 1).alias("span")
    ).collect()
    densest = max((r.n / r.span for r in rows if r.span), default=0)
    return max(1, int(rows_per_bucket / densest)) if densest else rows_per_bucket


# Records that a task of the order-range operators gets on average, at most.
ROWS_PER_TASK = 200_000


def task_count(df: DataFrame, weight: Column | None = None, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """Tasks to shuffle a log into so that the memory of one does not grow with the log.

    None for a log so small that the session's own number will do. ``weight`` is the
    number of records a row turns into (default 1).
    """
    spark = df.sparkSession
    total = df.count() if weight is None else df.agg(F.sum(weight.cast("long"))).first()[0] or 0
    tasks = -(-total // rows_per_task)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    # With fewer than the session's number, a join would shuffle the records again.
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


# Ranges a log is cut into at most, and the records looked at for each to find where to cut.
MAX_RANGES = 16_384
SAMPLED_PER_RANGE = 30


def order_cuts(
    df: DataFrame, order: list[str], rows_per_range: int = ROWS_PER_BUCKET, weight: Column | None = None
) -> list[tuple[int, ...]]:
    """Positions in ``order`` that cut a log into ranges of about ``rows_per_range`` records.

    The cuts lie where the records are, found on a sample of bounded size: a log whose
    records were all loaded in one second, or at one instant, is cut as finely as one
    that grew evenly. ``weight`` is the number of records a row turns into (default 1),
    for jobs that explode rows. Only the cuts depend on the sample, never a job's result.
    """
    weight = (F.lit(1) if weight is None else weight).cast("long")
    n, total = df.agg(F.count(F.lit(1)), F.sum(weight)).first()
    ranges = min(MAX_RANGES, -(-(total or 0) // rows_per_range))
    if ranges < 2:
        return []
    place = [_as_long(df, c).alias(c) for c in order]
    sample = df.select(*place, weight.alias("_weight")).sample(min(1.0, ranges * SAMPLED_PER_RANGE / n), seed=1)
    rows = sorted(tuple(r) for r in sample.dropna().collect())
    share, passed, cuts = sum(r[-1] for r in rows) / ranges, 0, []
    for *at, records in rows:
        # A position that many records share cannot be cut any further.
        if passed >= share * (len(cuts) + 1) and (not cuts or tuple(at) > cuts[-1]):
            cuts.append(tuple(at))
        passed += records
    return cuts


def _as_long(df: DataFrame, column: str) -> Column:
    return F.unix_micros(column) if df.schema[column].dataType.typeName() == "timestamp" else F.col(column).cast("long")


def range_of(cuts: list[tuple[int, ...]], *place: Column) -> Column:
    """Number of the range that a position lies in: how many ``cuts`` are at or before it.

    ``place`` lists integer columns (times as microseconds) in the order the cuts were made for.
    """
    names = [f"c{i}" for i in range(len(place))]
    here = F.struct(*[c.cast("long").alias(n) for c, n in zip(place, names)])
    # One constant, however many cuts there are.
    table = F.from_json(F.lit(json.dumps([dict(zip(names, c)) for c in cuts])), f"array<struct<{','.join(f'{n}:bigint' for n in names)}>>")
    # Halving steps, as in a binary search.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get(table, i + step - 1) <= here, i + step).otherwise(i))


def log_range(df: DataFrame, seconds: int | None = None, weight: Column | None = None) -> Column:
    """Range number of a log's records along ``LOG_ORDER``: of fixed length in time, or by default of equal size."""
    if seconds:
        return time_bucket("_ts", seconds)
    return range_of(order_cuts(df, LOG_ORDER, weight=weight), F.unix_micros("_ts"), F.col("_partition"), F.col("_offset"))
