"""Codecs for decoding a topic's payloads into table rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topictables.operators.binary import decode_binary_orders
from topictables.operators.decoding import Mode, decode_orders
from topictables.operators.payloads import decode_fields
from topictables.schemas import (
    BINARY_RECORDS_SCHEMA,
    ORDER_SCHEMA,
    RECORDS_SCHEMA,
    STRING,
    required_fields,
)


@dataclass(frozen=True)
class Codec:
    """A topic's envelope and payload schemas, with a decoder that adds the payload fields and `reason` to records."""

    envelope: StructType
    payload: StructType
    decode: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        if collisions := {name.lower() for name in self.payload.names} & set(
            self.dead_letters.names
        ):
            raise ValueError(
                f"a payload field cannot be named like a column of the record: {sorted(collisions)}"
            )

    @property
    def dead_letters(self) -> StructType:
        """The schema of rejected records."""
        return StructType(self.envelope.fields + required_fields(reason=STRING))


def json_order_codec(mode: Mode) -> Codec:
    """Create a codec that decodes JSON orders in the given mode."""
    return Codec(RECORDS_SCHEMA, ORDER_SCHEMA, partial(decode_orders, mode=mode))


def json_object_codec(schema: StructType) -> Codec:
    """Create a codec that decodes arbitrary JSON objects with `schema`, without type coercion."""
    return Codec(RECORDS_SCHEMA, schema, partial(decode_fields, schema=schema))


JSON = json_order_codec(Mode.STRICT)
AVRO = Codec(BINARY_RECORDS_SCHEMA, ORDER_SCHEMA, decode_binary_orders)
