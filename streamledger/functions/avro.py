"""Reading framed binary Avro records of the registry's schemas, a column of values at a time.

Spark's own ``from_avro`` needs the spark-avro package. Without it, values are read
with array operations: every step takes the next field of all records of a schema
at once, so there is no loop over records. The types are those that the topics use:
``string``, ``int``, ``long`` (and ``timestamp-millis``) and the ``["null", "string"]``
union. A body must be exactly one record: truncated bodies, over-long numbers and
bytes left over are errors. Texts are returned as bytes, for Spark to check as UTF-8.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

HEADER = 5


def field_kinds(schema_json: str) -> list[tuple[str, str]]:
    """``[(field name, kind)]`` of a record schema; kind is string, long, int or optional_string."""
    schema = json.loads(schema_json)
    out = []
    for f in schema["fields"]:
        t = f["type"]
        if isinstance(t, dict):
            t = t["type"]
        if isinstance(t, list):
            if t == ["null", "string"]:
                t = "optional_string"
            else:
                raise ValueError(f"unsupported union {t}")
        if t not in ("string", "long", "int", "optional_string"):
            raise ValueError(f"unsupported type {t}")
        out.append((f["name"], t))
    return out


class Bodies:
    """Record bodies in one buffer, read field by field; ``good`` tells which are sound so far."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        # A byte after the last one, so that every place within reach exists.
        self.data = np.append(data, np.uint8(0))
        self.at, self.ends = starts.astype(np.int64), ends.astype(np.int64)
        self.good = np.ones(len(starts), dtype=bool)

    def numbers(self, live: np.ndarray, max_bytes: int = 10) -> np.ndarray:
        """The next zig-zag number of each ``live`` body, 0 for others."""
        value = np.zeros(len(self.at), dtype=np.uint64)
        more = live & self.good
        for i in range(max_bytes):
            self.good &= ~(more & (self.at >= self.ends))
            more &= self.good
            byte = np.where(more, self.data[np.where(more, self.at, -1)], 0).astype(np.uint64)
            if i == 9:
                # Only one bit is left of 64.
                self.good &= byte <= 1
            value |= (byte & np.uint64(0x7F)) << np.uint64(7 * i)
            self.at += more
            more &= byte >= 0x80
            if not more.any():
                break
        self.good &= ~more
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def texts(self, live: np.ndarray) -> pa.Array:
        """The next text of each ``live`` body as bytes, null for others."""
        size = self.numbers(live)
        self.good &= (size >= 0) & (size <= self.ends - self.at)
        live = live & self.good
        size = np.where(live, size, 0)
        offsets = np.concatenate([[0], np.cumsum(size)])
        held = self.data[np.repeat(self.at - offsets[:-1], size) + np.arange(offsets[-1])]
        self.at += size
        nulls = pa.py_buffer(np.packbits(live, bitorder="little").tobytes())
        found = pa.Array.from_buffers(pa.large_binary(), len(size), [nulls, pa.py_buffer(offsets.tobytes()), pa.py_buffer(held.tobytes())])
        return found.cast(pa.binary())

    def record(self, kinds: list[tuple[str, str]]) -> dict[str, pa.Array | np.ndarray]:
        """All fields of the records; afterwards ``good`` tells which bodies are exactly one record."""
        every, out = np.ones(len(self.at), dtype=bool), {}
        for name, kind in kinds:
            if kind == "string":
                out[name] = self.texts(every)
            elif kind == "optional_string":
                branch = self.numbers(every)
                self.good &= (branch == 0) | (branch == 1)
                out[name] = self.texts(branch == 1)
            else:
                out[name] = self.numbers(every, 5 if kind == "int" else 10)
                if kind == "int":
                    self.good &= (out[name] >= -(2**31)) & (out[name] < 2**31)
        self.good &= self.at == self.ends
        return out


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buffer of a binary column, and the place in it where each value starts, with the end of the last."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    places = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), places


def schema_ids(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values have a right frame (a zero byte and a schema id), and the id, 0 for others."""
    starts = places[:-1]
    framed = np.diff(places) >= HEADER
    head = np.append(data, np.zeros(HEADER, np.uint8))[np.where(framed, starts, len(data))[:, None] + np.arange(HEADER)]
    framed &= head[:, 0] == 0
    ids = np.ascontiguousarray(head[:, 1:]).view(">i4")[:, 0].astype(np.int32) if len(head) else np.zeros(0, np.int32)
    return framed, np.where(framed, ids, 0)
