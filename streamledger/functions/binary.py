"""Binary encodings of topic records, as column expressions.

Keys and values of the topics are big-endian integers, UTF-8 text and framed
binary Avro: one zero byte, the 4-byte big-endian registry schema id, then the
record body. Avro writes ``int`` and ``long`` as zig-zag variable-length
integers and strings as a length followed by UTF-8 bytes. All of it is built
from hex strings inside the JVM, so encoding stays in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(text: Column) -> Column:
    """UTF-8 bytes of a string (the empty string gives zero bytes)."""
    return F.encode(text, "UTF-8")


def int32_be(n: Column) -> Column:
    """4-byte big-endian two's complement."""
    return F.unhex(F.substring(F.lpad(F.hex(n.cast("int").cast("long")), 16, "0"), 9, 8))


def int64_be(n: Column) -> Column:
    """8-byte big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def zigzag_varint(n: Column) -> Column:
    """Avro ``long``/``int``: zig-zag, then 7 bits per byte, low group first, high bit = more."""
    n = n.cast("long")
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    k = F.ceil(F.length(F.bin(z)) / F.lit(7)).cast("int")  # ``bin`` gives unsigned digits, no leading zeros

    def digits(i: Column) -> Column:
        # Spark works out all of this anew for every group, so it holds only a few cheap steps.
        rest = F.call_function("shiftrightunsigned", z, i * 7)
        more = F.when(rest.between(0, 127), 0).otherwise(128)
        return F.substring(F.hex(rest.bitwiseAND(127) + more + 256), 2, 2)

    return F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), k - 1), digits), ""))


def avro_string(text: Column) -> Column:
    raw = utf8(text)
    return F.concat(zigzag_varint(F.octet_length(raw)), raw)


def avro_optional_string(text: Column) -> Column:
    """A ``["null", "string"]`` union: branch 0 for null, branch 1 then the string."""
    return F.when(text.isNull(), F.unhex(F.lit("00"))).otherwise(F.concat(F.unhex(F.lit("02")), avro_string(text)))


def avro_timestamp_millis(ts: Column) -> Column:
    return zigzag_varint(F.unix_millis(ts))


def framed(schema_id: Column | int, *fields: Column) -> Column:
    """A framed Avro value: zero byte, 4-byte schema id, then the encoded fields in order."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.concat(F.unhex(F.lit("00")), int32_be(sid), *fields)


def encode_field(value: Column, avro_type) -> Column:
    """Encode one field by its Avro type from a registry schema."""
    if isinstance(avro_type, list):
        if sorted(map(str, avro_type)) == ["null", "string"] and avro_type[0] == "null":
            return avro_optional_string(value)
        raise ValueError(f"unsupported union {avro_type}")
    if isinstance(avro_type, dict):
        if avro_type.get("logicalType") == "timestamp-millis":
            return avro_timestamp_millis(value)
        avro_type = avro_type["type"]
    if avro_type == "string":
        return avro_string(value)
    if avro_type in ("long", "int"):
        return zigzag_varint(value)
    raise ValueError(f"unsupported Avro type {avro_type}")
