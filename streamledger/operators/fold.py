"""Any keyed fold, applied in record order, in batch or in a stream.

A fold is an initial value and a step ``(state, row) -> state``. Folds that are
sums, counts or maxima should use ``groupBy().agg()`` instead, which aggregates
partially before the shuffle; this operator is for folds that are not
associative, which must see a key's records one after the other.

Batch: the log is hash-partitioned by key and sorted within partitions, and
``mapInPandas`` streams through each partition in Arrow batches, keeping only the
current key's state, so a key with a third of the log never has to fit in memory
at once. A fold that can also join the states of neighbouring stretches runs on
ranges of records, so that such a key takes many tasks. Stream: ``applyInPandasWithState`` keeps the state per key between
micro-batches and refuses records older than the last one applied.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Fold:
    """``init() -> state``, ``step(state, row) -> state``, ``result(state) -> dict`` of output columns.

    ``dump`` and ``load`` turn a state into JSON-able values and back (for streams,
    and between tasks). ``compose``, where there is one, joins the states of two
    neighbouring stretches of a key's records, each folded from ``init``; the key
    then spreads over many tasks.
    """

    init: Callable[[], Any]
    step: Callable[[Any, dict], Any]
    result: Callable[[Any], dict]
    output: T.StructType
    dump: Callable[[Any], Any] = lambda s: s
    load: Callable[[Any], Any] = lambda s: s
    compose: Callable[[Any, Any], Any] | None = None


def _key_states(batches: Iterator[pd.DataFrame], keys: list[str], start: Callable, step: Callable) -> Iterator[tuple[tuple, Any]]:
    """Each key with the state its records lead to; records come sorted by key."""
    current, state = None, None
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            # A missing number arrives as NaN, which is not equal to itself.
            k = tuple(None if rec[c] != rec[c] else rec[c] for c in keys)
            if k != current:
                if current is not None:
                    yield current, state
                current, state = k, start()
            state = step(state, rec)
    if current is not None:
        yield current, state


def _frames(rows: Iterator[dict], columns: list[str], size: int = 10_000) -> Iterator[pd.DataFrame]:
    while batch := list(islice(rows, size)):
        yield pd.DataFrame(batch, columns=columns)


def fold_batch(df: DataFrame, keys: list[str], order: list[str], fold: Fold) -> DataFrame:
    """One output row per key: the key columns and ``fold.result`` of the final state.

    Null is a key like any other. With ``fold.compose``, ranges of a key's records
    are folded apart and their states joined in order; without, a key is one task's work.
    """
    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + list(fold.output.fields))

    def result(found: Iterator[tuple[tuple, Any]]) -> Iterator[pd.DataFrame]:
        return _frames(({**dict(zip(keys, k)), **fold.result(state)} for k, state in found), out_schema.names)

    if fold.compose is None:
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
        return sorted_df.mapInPandas(lambda batches: result(_key_states(batches, keys, fold.init, fold.step)), out_schema)

    state_schema = T.StructType([*key_fields, T.StructField("_range", T.IntegerType()), T.StructField("_state", T.StringType())])

    def fold_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId()
        states = _key_states(batches, keys, fold.init, fold.step)
        return _frames(({**dict(zip(keys, k)), "_range": place, "_state": json.dumps(fold.dump(s))} for k, s in states), state_schema.names)

    def join(state: Any, rec: dict) -> Any:
        later = fold.load(json.loads(rec["_state"]))
        return later if state is None else fold.compose(state, later)

    ranges = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).mapInPandas(fold_range, state_schema)
    # One row per key and range: few, however many records a key has.
    ranges = ranges.repartition(*keys).sortWithinPartitions(*keys, "_range")
    return ranges.mapInPandas(lambda batches: result(_key_states(batches, keys, lambda: None, join)), out_schema)


def fold_stream(df: DataFrame, keys: list[str], order: list[str], fold: Fold) -> DataFrame:
    """Streaming form: emits the key's new result after each micro-batch that touched it."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + list(fold.output.fields))
    state_schema = T.StructType([T.StructField("state", T.StringType()), T.StructField("pos", T.StringType())])

    def run(key, pdfs, group_state):
        if group_state.exists:
            saved, pos = group_state.get
            state, last = fold.load(json.loads(saved)), json.loads(pos)
        else:
            state, last = fold.init(), None
        batch = pd.concat(list(pdfs)).sort_values(order)
        for rec in batch.to_dict("records"):
            here = [_jsonable(rec[c]) for c in order]
            if last is not None and here <= last:
                raise ValueError(f"record {here} of key {key} is not after {last}; ordered_fold needs ordered input")
            state, last = fold.step(state, rec), here
        group_state.update((json.dumps(fold.dump(state)), json.dumps(last)))
        yield pd.DataFrame([{**dict(zip(keys, key)), **fold.result(state)}], columns=out_schema.names)

    return df.groupBy(*keys).applyInPandasWithState(
        run, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def _jsonable(v):
    if isinstance(v, pd.Timestamp):
        return v.value
    if hasattr(v, "item"):
        return v.item()
    return v
