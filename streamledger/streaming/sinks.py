"""Per-micro-batch outputs and reading them back as tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import finished

UPDATES = "updates"
# Snapshots of an update log live beside it: ``<updates path>_snapshots/upto_batch=<n>``.
SNAPSHOTS = "_snapshots"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, replacing a retried batch's rows."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """All published updates with their ``batch_id``."""
    return spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system ``path`` names."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def read_table(spark: SparkSession, path: str, keys: list[str], deleted: str | None = None, upto_batch: int | None = None) -> DataFrame:
    """The table an update log describes: per key, the row of the latest batch.

    The latest finished snapshot (see ``compact``) stands for every batch it
    covers, so only later updates are read. With ``deleted``, rows whose latest
    update sets that column are left out; with ``upto_batch``, later batches are
    ignored (the table as it was then).
    """
    updates = read_updates(spark, path)
    covered = [b for b in finished(spark, f"{path}{SNAPSHOTS}", "upto_batch") if upto_batch is None or b <= upto_batch]
    if covered:
        snapshot = spark.read.parquet(f"{path}{SNAPSHOTS}/upto_batch={covered[-1]}").withColumn("batch_id", F.lit(covered[-1]))
        updates = snapshot.unionByName(updates.filter(F.col("batch_id") > covered[-1]))
    if upto_batch is not None:
        updates = updates.filter(F.col("batch_id") <= upto_batch)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    out = latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
    if deleted:
        out = out.filter(~F.col(deleted)).drop(deleted)
    return out


def compact(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Fold the update log at ``path`` into a snapshot covering all batches but the newest.

    Deleted rows stay in the snapshot (their marker must still hide older rows);
    readers then skip the covered batches. Safe while the stream runs: only the
    newest batch can still be in writing, and it is read on top. Returns the last
    batch id covered, or None when there is no finished one yet.
    """
    updates = read_updates(spark, path)
    newest = updates.agg(F.max("batch_id")).first()[0]
    upto = updates.filter(F.col("batch_id") < newest).agg(F.max("batch_id")).first()[0] if newest is not None else None
    if upto is None:
        return None
    table = read_table(spark, path, keys, upto_batch=upto)
    table.write.mode("overwrite").parquet(f"{path}{SNAPSHOTS}/upto_batch={upto}")
    return upto


def upsert_sink(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function publishing each batch's changed rows as absolute values."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch) if prepare else batch, path, batch_id)

    return run


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to process everything there is, and surface failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def available_now(writer, checkpoint: str, name: str):
    return writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True)
