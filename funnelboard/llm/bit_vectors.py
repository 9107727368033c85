"""Expressions for 128-bit vectors, stored as 32 hex digits and compared as two signed 64-bit halves."""

from __future__ import annotations

import json
import struct

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    concat,
    conv,
    from_json,
    lit,
    lower,
    lpad,
    substring,
)

VECTOR_BITS = 128
HALF_FIELDS = ("high", "low")
VECTOR_SCHEMA = "struct<high: bigint, low: bigint>"


def signed_halves(bits: int) -> dict[str, int]:
    """Split a 128-bit integer into the signed 64-bit fields of ``VECTOR_SCHEMA``."""
    return dict(zip(HALF_FIELDS, struct.unpack(">qq", bits.to_bytes(VECTOR_BITS // 8))))


def nested_array_literal(value: list, schema: str) -> Column:
    """Return a nested list as a single literal, which is much faster to build and plan than one literal per element."""
    return from_json(lit(json.dumps(value)), schema)


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two bit vector structs."""
    high, low = (
        bit_count(left[field].bitwiseXOR(right[field])) for field in HALF_FIELDS
    )
    return high + low


def to_hex(high: Column, low: Column) -> Column:
    """Encode the two 64-bit halves as 32 lowercase hex digits."""
    return lower(concat(lpad(F.hex(high), 16, "0"), lpad(F.hex(low), 16, "0")))


def from_hex(hex_string: Column, *passthrough_columns: str) -> Column:
    """Decode a hex string into a struct of two signed 64-bit halves plus ``passthrough_columns``."""
    halves = (
        conv(substring(hex_string, 16 * i + 1, 16), 16, -10).cast("long")
        for i in range(2)
    )
    return F.struct(
        *(bits.alias(field) for bits, field in zip(halves, HALF_FIELDS)),
        *passthrough_columns,
    )
