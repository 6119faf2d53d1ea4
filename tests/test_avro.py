"""Avro records read in columns, against a plain reader that goes byte by byte."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streamledger.functions.avro import Bodies, bytes_of, schema_ids

KINDS = [("a", "string"), ("b", "long"), ("c", "optional_string"), ("d", "int")]


class Malformed(Exception):
    """The body is not exactly one record of the schema."""


def read_number(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result, shift = 0, 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise Malformed("truncated varint")
        b = buf[pos]
        pos += 1
        if shift == 63 and b > 1:
            raise Malformed("varint above 64 bits")
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise Malformed("varint too long")


def read_text(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = read_number(buf, pos, 10)
    if n < 0 or pos + n > len(buf):
        raise Malformed("bad string length")
    try:
        return buf[pos : pos + n].decode("utf-8"), pos + n
    except UnicodeDecodeError as e:
        raise Malformed("bad utf-8") from e


def decode_body(buf: bytes, kinds: list[tuple[str, str]]) -> dict:
    """Decode one record body; raises ``Malformed`` unless it uses exactly all bytes."""
    pos, out = 0, {}
    for name, kind in kinds:
        if kind == "string":
            out[name], pos = read_text(buf, pos)
        elif kind == "long":
            out[name], pos = read_number(buf, pos, 10)
        elif kind == "int":
            out[name], pos = read_number(buf, pos, 5)
            if not -(2**31) <= out[name] < 2**31:
                raise Malformed("int out of range")
        else:
            branch, pos = read_number(buf, pos, 10)
            if branch == 0:
                out[name] = None
            elif branch == 1:
                out[name], pos = read_text(buf, pos)
            else:
                raise Malformed("bad union branch")
    if pos != len(buf):
        raise Malformed("bytes left over")
    return out


def number(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 0x7F:
        n, out = n >> 7, out + bytes([n & 0x7F | 0x80])
    return out + bytes([n])


def text(t: str) -> bytes:
    return number(len(t.encode())) + t.encode()


longs = st.integers(-(2**63), 2**63 - 1)
records = st.builds(
    lambda a, b, c, d: text(a) + number(b) + (number(0) if c is None else number(1) + text(c)) + number(d),
    st.text(max_size=5), longs, st.none() | st.text(max_size=70), st.integers(-(2**32), 2**32),
)
# Sound records, records cut short or with something added, and arbitrary bytes.
bodies = st.one_of(records, st.builds(lambda r, n: r[:n], records, st.integers(0, 12)), st.builds(bytes.__add__, records, st.binary(max_size=2)), st.binary(max_size=14))


def plainly(body: bytes) -> dict | None:
    try:
        return decode_body(body, KINDS)
    except Malformed:
        return None


@settings(max_examples=300, deadline=None)
@given(st.lists(bodies, max_size=8))
def test_columns_equal_the_plain_reader(values):
    data, places = bytes_of(pa.array([b"x", *values], type=pa.binary())[1:])
    read = Bodies(data, places[:-1], places[1:])
    columns = {name: c.to_pylist() if isinstance(c, pa.Array) else c.tolist() for name, c in read.record(KINDS).items()}
    for i, body in enumerate(values):
        row, expected = {name: c[i] for name, c in columns.items()}, plainly(body)
        try:
            row = {name: v.decode() if isinstance(v, bytes) else v for name, v in row.items()} if read.good[i] else None
        except UnicodeDecodeError:
            row = None  # Spark finds these.
        assert row == expected


def test_body_must_be_exactly_one_record():
    kinds = [("s", "string"), ("n", "long")]
    for body, good in [(b"\x02x\x03", True), (b"\x02", False), (b"\x02x", False), (b"\x02x" + b"\x80" * 11, False), (b"\x02x\x03\x00", False)]:
        read = Bodies(np.frombuffer(body, np.uint8), np.array([0]), np.array([len(body)]))
        found = read.record(kinds)
        assert read.good[0] == good
        assert not good or (found["s"].to_pylist(), found["n"].tolist()) == ([b"x"], [-2])


def test_number_above_64_bits_is_malformed():
    for last, good in ((1, True), (2, False)):
        read = Bodies(np.frombuffer(b"\xff" * 9 + bytes([last]), np.uint8), np.array([0]), np.array([10]))
        found = read.numbers(np.array([True]))
        assert read.good[0] == good and (not good or found[0] == -(2**63))


def test_frames():
    values = [b"\x00\x00\x00\x00\x05", b"\x00\xff\xff\xff\xfe12", b"\x01\x00\x00\x00\x05", b"\x00\x00", b"", None]
    framed, ids = schema_ids(*bytes_of(pa.array(values, type=pa.binary())))
    assert framed.tolist() == [True, True, False, False, False, False] and ids.tolist() == [5, -2, 0, 0, 0, 0]
