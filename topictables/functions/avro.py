"""Column expressions for encoding and decoding flat Avro records.

Spark's own `from_avro` requires an extra package and accepts invalid UTF-8. These functions need no
extra package and return null for truncated or invalid values.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    nullifzero,
    struct,
    timestamp_millis,
    try_validate_utf8,
    unix_millis,
    when,
)

from topictables.functions.avro_wire import decode_records, encode_records
from topictables.functions.columns import bind
from topictables.functions.times import MAX_EPOCH_MILLIS, MIN_EPOCH_MILLIS


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class AvroType:
    """A field's wire type and the conversions to and from it. Both return null for an invalid value."""

    wire_type: str
    to_wire: Callable[[Column], Column] = _identity
    from_wire: Callable[[Column], Column] = _identity


INT = AvroType("int")
DOUBLE = AvroType("double")
STRING = AvroType(
    "binary", from_wire=lambda data: try_validate_utf8(data.cast("string"))
)
TIMESTAMP_MILLIS = AvroType(
    "bigint",
    to_wire=unix_millis,
    from_wire=lambda millis: timestamp_millis(
        when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    ),
)


def enum(symbols: list[str]) -> AvroType:
    """Build an Avro enum type that encodes each value as its index in `symbols`."""
    return AvroType(
        "int",
        to_wire=lambda symbol: nullifzero(array_position(lit(symbols), symbol)) - 1,
        from_wire=lambda index: get(lit(symbols), index),
    )


def from_avro(data: Column, schema: dict[str, AvroType]) -> Column:
    """Decode Avro bytes into a struct matching `schema`. At least one field is null if the bytes are invalid."""
    wire_types = {name: field.wire_type for name, field in schema.items()}

    @arrow_udf(
        ", ".join(f"`{name}` {wire_type}" for name, wire_type in wire_types.items())
    )
    def decode_batch(values: pa.Array) -> pa.Array:
        return decode_records(values, wire_types)

    def convert_fields(wire_record: Column) -> Column:
        return struct(
            *(
                field.from_wire(wire_record[name]).alias(name)
                for name, field in schema.items()
            )
        )

    return bind(decode_batch(data), convert_fields)


def to_avro(schema: dict[str, AvroType]) -> Column:
    """Serialize the columns in `schema` to their shortest Avro encoding, or null if any is null or invalid."""

    @arrow_udf("binary")
    def encode_batch(records: pa.Array) -> pa.Array:
        return encode_records(records)

    wire_fields = (
        field.to_wire(col(name)).cast(field.wire_type).alias(name)
        for name, field in schema.items()
    )
    return encode_batch(struct(*wire_fields))
