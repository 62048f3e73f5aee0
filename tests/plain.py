"""Pure-Python, record-at-a-time reference codecs used to verify Spark's results."""

import io
import json
import re
import struct
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from topictables.schemas import ORDER_COLUMNS, ORDER_STATUSES

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
TEXT_FIELDS = ["order_id", "customer_id", "product_id", "status"]
NUMBER_PATTERN = re.compile(
    r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity", re.ASCII
)


@dataclass
class RawNumber:
    """The original text of a JSON number with a fraction or an exponent."""

    text: str


def leading_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        decoder = json.JSONDecoder(
            parse_constant=reject_constant, parse_float=RawNumber
        )
        value, _ = decoder.raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_json(text: str | None, lenient: bool = False) -> dict | str:
    """Decode a JSON payload into an order, or return the rejection reason."""
    if text is None:
        return "null_value"
    if (payload := leading_object(text)) is None:
        return "corrupt_json" if text.strip(" \t\r\n") else "empty_value"
    quantity = _to_numeric_text(payload.get("quantity"), lenient)
    if quantity is None or not (
        abs(float(quantity)) < 2**32 and -(2**31) <= int(Decimal(quantity)) < 2**31
    ):
        return "bad_quantity"
    if (price := _to_numeric_text(payload.get("price"), lenient)) is None:
        return "bad_price"
    order = {
        name: _to_text(payload.get(name, "" if lenient else None))
        for name in TEXT_FIELDS
    }
    if order["order_id"] is None and not lenient:
        return "null_order_id"
    numeric_fields = {"quantity": int(Decimal(quantity)), "price": float(price)}
    return (
        order
        | numeric_fields
        | {"event_time": _parse_timestamp(payload.get("event_time"))}
    )


def _to_text(value: object) -> str | None:
    return value if isinstance(value, str | None) else _to_compact_json(value)


def _to_compact_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(name)}:{_to_compact_json(item)}"
                for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value.text
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _to_numeric_text(value: object, lenient: bool) -> str | None:
    if value is None or (value == "" and not lenient):
        return "0"
    return _to_text(value) if NUMBER_PATTERN.fullmatch(_to_text(value)) else None


def _parse_timestamp(value: object) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", str(value)
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def encode_varint(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining > 127:
        remaining, encoded = remaining // 128, encoded + bytes([128 + remaining % 128])
    return encoded + bytes([remaining])


def encode_avro(order: dict) -> bytes:
    texts = (order[name].encode() for name in TEXT_FIELDS[:3])
    return b"".join(
        [
            b"\0\0\0\0\1",
            *(encode_varint(len(text)) + text for text in texts),
            encode_varint(order["quantity"]),
            struct.pack("<d", order["price"]),
            encode_varint(ORDER_STATUSES.index(order["status"])),
            encode_varint((order["event_time"] - EPOCH) // MILLISECOND),
        ]
    )


def decode_avro(data: bytes | None) -> dict:
    """Decode a framed Avro payload into the order fields and a rejection `reason` (None if valid)."""
    null_fields = dict.fromkeys(ORDER_COLUMNS)
    if data is None:
        return null_fields | {"reason": "null_value"}
    if not data.startswith(b"\0\0\0\0\1"):
        return null_fields | {
            "reason": "bad_header" if len(data) < 5 or data[0] else "unknown_schema"
        }
    body = io.BytesIO(data[5:])

    def read_bytes(size: int) -> bytes:
        if size < 0 or len(chunk := body.read(size)) < size:
            raise ValueError("cut short")
        return chunk

    def read_varint(bits: int) -> int:
        zigzag = 0
        for shift in range(0, bits, 7):
            [byte] = read_bytes(1)
            zigzag |= (byte & 127) << shift
            if byte < 128 and zigzag < 2**bits:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("too long")

    try:
        values = [read_bytes(read_varint(64)).decode() for _ in range(3)]
        values += [
            read_varint(32),
            *struct.unpack("<d", read_bytes(8)),
            dict(enumerate(ORDER_STATUSES))[read_varint(32)],
        ]
        values.append(EPOCH + read_varint(64) * MILLISECOND)
    except (ValueError, KeyError, OverflowError):
        return null_fields | {"reason": "bad_body"}
    return dict(zip(ORDER_COLUMNS, values, strict=True)) | {"reason": None}
