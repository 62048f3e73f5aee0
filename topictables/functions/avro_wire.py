"""Vectorized Avro wire format codec. Each step is one array operation over all rows of an Arrow batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topictables.plans.shipping import register_module_by_value

register_module_by_value(__name__)


def decode_records(values: pa.Array, wire_types: dict[str, str]) -> pa.StructArray:
    """Decode each value into a struct defined by `wire_types`, or null if it is truncated or malformed."""
    cursor = _Cursor(values)
    readers = {
        "int": lambda: pa.array(cursor.varints(32).astype(np.int32)),
        "bigint": lambda: pa.array(cursor.varints(64)),
        "double": lambda: pa.array(cursor.doubles()),
        "binary": lambda: cursor.slices(cursor.varints(64)),
    }
    fields = [readers[wire_type]() for wire_type in wire_types.values()]
    return pa.StructArray.from_arrays(
        fields, list(wire_types), mask=pa.array(~cursor.ok)
    )


def encode_records(records: pa.StructArray) -> pa.Array:
    """Encode and concatenate the fields of each record. The result is null if any field is null."""
    encoded_fields = [_encode_field(field) for field in records.flatten()]
    return pc.binary_join_element_wise(*encoded_fields, b"")


class _Cursor:
    """Per-row read positions in a binary array. Once a read fails, `ok` stays false for that row."""

    def __init__(self, values: pa.Array) -> None:
        values = values.fill_null(b"").cast(pa.large_binary())
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
            : len(values) + 1
        ]
        # Pad the buffer so that vectorized reads stay in bounds for rows that have already failed.
        self._data = np.pad(np.frombuffer(data_buffer, np.uint8), (0, 8))
        self._at = offsets[:-1]
        self._end = offsets[1:]
        self.ok = np.ones(len(values), bool)

    def varints(self, bits: int) -> np.ndarray:
        """Read one zigzag varint per row: 7-bit groups, least significant first, with the sign in the lowest bit."""
        zigzag = np.zeros(len(self.ok), np.uint64)
        has_more = self.ok.copy()
        for shift in range(0, bits, 7):
            byte = (self._data[self._skip(has_more)] * has_more).astype(np.uint64)
            self.ok &= byte < 2 ** min(bits - shift, 8)
            zigzag |= (byte & 127) << shift
            has_more = self.ok & (byte > 127)
            if not has_more.any():
                break
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def doubles(self) -> np.ndarray:
        """Read one 8-byte little-endian double per row."""
        return self._data[self._skip(8)[:, None] + np.arange(8)].view("<f8").ravel()

    def slices(self, sizes: np.ndarray) -> pa.Array:
        """Read the next `sizes` bytes of each row."""
        # Splitting the buffer at every start and end offset alternates slices and gaps, so take every other element.
        offsets = np.column_stack([self._skip(sizes), self._at]).ravel()
        return _build_binary_array(
            self._data, np.append(offsets, len(self._data))
        ).take(np.arange(0, len(offsets), 2))

    def _skip(self, sizes: np.ndarray | int) -> np.ndarray:
        """Advance by `sizes` in rows with enough bytes remaining, and return the previous positions."""
        start = self._at
        self.ok &= (sizes >= 0) & (sizes <= self._end - start)
        self._at = start + np.where(self.ok, sizes, 0)
        return start


def _encode_field(values: pa.Array) -> pa.Array:
    if pa.types.is_integer(values.type):
        encoded = _encode_varints(values.fill_null(0).to_numpy().astype(np.int64))
    elif pa.types.is_floating(values.type):
        numbers = values.fill_null(0).to_numpy()
        canonical = np.where(np.isnan(numbers), np.nan, numbers).astype("<f8")
        encoded = _build_binary_array(canonical, np.arange(len(values) + 1) * 8)
    else:
        encoded = pc.binary_join_element_wise(
            _encode_field(pc.binary_length(values)), values.cast(pa.binary()), b""
        )
    return pc.if_else(values.is_valid(), encoded, None)


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(0, 64, 7, dtype=np.uint64)
    emit_mask = shifted > 0
    emit_mask[:, 0] = True
    varint_bytes = np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)
    return _build_binary_array(
        varint_bytes[emit_mask], np.append(0, emit_mask.sum(axis=1).cumsum())
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
