"""Each user's latest vote as the state of a stream, and what new votes change in the tally.

Votes reach the state in groups of users, since handing them over costs far more
than applying them. Every user still has an own state entry, so a micro-batch
reads and writes only those of the users who voted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Spark also opens the state in a worker that lacks the files shipped to executors, so the code travels itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Many more than a cluster has tasks, so that these share the users evenly. Checkpoints depend on it.
USER_GROUPS = 4096


class _LatestVotes(StatefulProcessor):
    """Applies votes to each user's latest one: -1 for the old colour, +1 for the new.

    A copy of the latest vote changes nothing. An older vote arriving late adds 0 to
    its colour, so that colour appears in the tally as it does in batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getMapState("latest", "user string", "micros long, partition int, offset long, colour string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        weights: dict[str, int] = {}
        for votes in rows:
            stored, latest = {}, {}
            columns = [votes[c].tolist() for c in ("micros", "partition", "offset", "colour", "user")]
            for *vote, user in sorted(zip(*columns), key=itemgetter(0, 1, 2)):
                if user not in latest:
                    stored[user] = latest[user] = self.latest.getValue((user,))
                last, colour = latest[user], vote[3]
                if last is not None and vote[:3] == list(last[:3]):
                    continue
                weights.setdefault(colour, 0)
                if last is None or vote[:3] > list(last[:3]):
                    if last is not None:
                        weights[last[3]] = weights.get(last[3], 0) - 1
                    weights[colour] += 1
                    latest[user] = tuple(vote)
            for user, vote in latest.items():
                if vote is not stored[user]:
                    self.latest.updateValue((user,), vote)
        if weights:
            yield pd.DataFrame({"colour": list(weights), "weight": list(weights.values())})

    def close(self) -> None:
        pass


def tally_deltas(votes: DataFrame) -> DataFrame:
    """Retractions and additions per colour from a stream of clean votes.

    Append times go to Python as microseconds since the epoch, so the log order
    does not depend on the session's time zone.
    """
    group = F.pmod(F.xxhash64("user"), F.lit(USER_GROUPS))
    votes = votes.select(
        group.alias("users"), "user", "colour", F.unix_micros("_ts").alias("micros"),
        F.col("_partition").alias("partition"), F.col("_offset").alias("offset"),
    )
    return votes.groupBy("users").transformWithStateInPandas(_LatestVotes(), "colour string, weight long", "Append", "None")
