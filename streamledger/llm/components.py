"""Connected components of a large graph by repeated joins, none of it on the driver.

Each round points every node's larger neighbours, then its smaller ones, to the
smallest node it knows. Long chains halve per round, and the links end as stars
around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.session import ensure_checkpoint_dir


def _towards_smallest(links: DataFrame, smaller: bool) -> DataFrame:
    # ``links`` has a > b. For each node, its chosen neighbours get linked to the smallest node around it.
    if smaller:
        around = links
    else:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("n"), F.least("least", "a").alias("least")
    )
    near = around.join(least, F.col("a") == F.col("n"))
    if smaller:
        moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has two columns of node numbers, in any direction and repeated or
    not. Links from a node to itself or to null are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    x, y = [F.col(f"`{c}`") for c in links.columns[:2]]
    now = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where((x != y)).distinct()
    before = None
    while True:
        now = now.checkpoint()
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        now = _towards_smallest(_towards_smallest(now, smaller=False), smaller=True)
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
