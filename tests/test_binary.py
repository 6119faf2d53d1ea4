"""Encoded numbers have the bytes that the Avro format lays down."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamledger.functions.binary import zigzag_varint


def varint(n: int) -> bytes:
    z, out = (n << 1) ^ (n >> 63), []
    while z > 127:
        out.append(z & 127 | 128)
        z >>= 7
    return bytes([*out, z])


def test_numbers_at_the_edges_of_each_length(spark):
    near = {s * 2 ** (7 * i - 1) + d for i in range(1, 10) for s in (1, -1) for d in (-1, 0, 1)}
    numbers = sorted(near | {0, -1, 1, 2**31 - 1, -(2**31), 2**63 - 1, -(2**63)})
    df = spark.createDataFrame([(n,) for n in [*numbers, None]], "n long")
    got = {r.n: r.v for r in df.select("n", zigzag_varint(F.col("n")).alias("v")).collect()}
    assert got == {None: None, **{n: varint(n) for n in numbers}}


def test_bytes_are_worked_out_without_converting_digits_again(spark):
    # The steps within the function run once for every byte, so the slow conversions of digits stay outside.
    plan = spark.range(1).select(zigzag_varint(F.col("id")).alias("v"))._jdf.queryExecution().optimizedPlan().toString()
    within = plan.split("lambdafunction(")[1]
    assert "bin(" not in within and "conv(" not in within
