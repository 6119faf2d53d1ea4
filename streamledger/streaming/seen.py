"""Passing on every record of a stream once, however late its copies come.

A record is known by its partition and offset. Instead of one state entry per
record, the state keeps, for each block of offsets, the stretches of offsets seen
so far: one stretch for a block without gaps, whatever the number of records.
Records travel to the state in bundles, so that no step handles them one by one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..sources.logs import RECORD_ID

# Spark also opens the state in a worker that lacks the files shipped to executors, so the code travels itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Offsets per state entry; a block's records meet in one task.
BLOCK = 32_768


def add_places(edges: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``places`` are new, the first of equal ones, and the stretches with them added.

    ``edges`` are the places where a stretch of seen places starts or has ended, in turn.
    """
    turns = np.zeros(BLOCK + 1, dtype=np.int8)
    turns[edges[::2]], turns[edges[1::2]] = 1, -1
    seen = np.cumsum(turns)[:-1] > 0
    first = np.zeros(len(places), dtype=bool)
    first[np.unique(places, return_index=True)[1]] = True
    new = first & ~seen[places]
    seen[places] = True
    return new, np.flatnonzero(np.diff(seen, prepend=False, append=False)).astype(np.int32)


class _Unseen(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.edges = handle.getValueState("edges", "edges binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = bytes(self.edges.get()[0]) if self.edges.exists() else b""
        edges = np.frombuffer(before, dtype=np.int32)
        for bundles in rows:
            fresh = []
            for places, records in zip(bundles["places"], bundles["records"]):
                new, edges = add_places(edges, np.frombuffer(places, dtype=np.int32))
                if new.any():
                    fresh.append((new.tobytes(), records))
            yield pd.DataFrame(fresh, columns=["new", "records"])
        if edges.tobytes() != before:
            self.edges.update((edges.tobytes(),))

    def close(self) -> None:
        pass


def once(stream: DataFrame, record_id: list[str] = RECORD_ID) -> DataFrame:
    """The records of a stream without copies, also of records from earlier runs.

    ``record_id`` ends with the offset; none of its columns is null.
    """
    *groups, offset = record_id

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.select(record_id).to_pandas()
            blocks, places = ids[offset] // BLOCK, (ids[offset] % BLOCK).to_numpy(dtype=np.int32)
            out = []
            for key, at in ids.groupby([*groups, blocks]).indices.items():
                records = batch.take(pa.array(at))
                with pa.BufferOutputStream() as held:
                    with pa.ipc.new_stream(held, records.schema) as writer:
                        writer.write_batch(records)
                    out.append(("/".join(map(str, key)), places[at].tobytes(), held.getvalue().to_pybytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], type=t) for i, t in enumerate((pa.string(), pa.binary(), pa.binary()))],
                names=["block", "places", "records"],
            )

    def unbundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for new, records in zip(batch["new"], batch["records"]):
                kept = pa.array(np.frombuffer(new.as_py(), dtype=bool))
                for held in pa.ipc.open_stream(records.as_buffer()):
                    yield held.filter(kept)

    bundles = stream.mapInArrow(bundle, "block string, places binary, records binary")
    fresh = bundles.groupBy("block").transformWithStateInPandas(_Unseen(), "new binary, records binary", "Append", "None")
    return fresh.mapInArrow(unbundle, stream.schema)
