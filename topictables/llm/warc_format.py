"""Binary format of Zstandard-compressed WARC files: an optional dictionary frame, then one frame per record."""

import hashlib
import re
import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Zstandard magic numbers, including the skippable-frame magic that WARC files use for their dictionary.
_ZSTD_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

# Headers required by ISO 28500 for all records and for specific record types.
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**13


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Frame:
    """A frame's decompressed `content`, with its byte `offset` and compressed `length` in the file."""

    offset: int
    length: int
    content: bytes


def start_archive(
    sink: BinaryIO, samples: list[bytes], dictionary_bytes: int
) -> zstandard.ZstdCompressor:
    """Train and write a compression dictionary if there are enough samples, and return the record compressor."""
    dictionary = None
    with suppress(zstandard.ZstdError):
        dictionary = zstandard.train_dictionary(dictionary_bytes, samples, k=256, d=8)
    if dictionary:
        compressed = zstandard.compress(dictionary.as_bytes())
        sink.write(
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
        )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_frames(
    source: BinaryIO, start: int, end: int, max_record_bytes: int
) -> Iterator[Frame]:
    """Yield the record frames in `[start, end)`, ignoring skippable frames. `start` must be a frame boundary."""
    offset = start
    try:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=_read_dictionary(source, max_record_bytes)
        )
        while offset < end:
            magic, size = _read_frame_header(source, offset)
            if magic in _SKIPPABLE_MAGIC_RANGE:
                offset += 8 + size
                continue
            frame = _decode_frame(source, offset, decompressor, max_record_bytes)
            offset += frame.length
            yield frame
    except zstandard.ZstdError as error:
        raise ArchiveError(f"unreadable frame at {offset}: {error}") from error
    if offset > end:
        raise ArchiveError(f"a frame runs past the end at {end}")


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest and omitting headers set to None."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = headers | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Validate a record and return its WARC headers, HTTP headers and payload. Header names are lowercased."""
    raw_headers, _, rest = content.partition(BLANK_LINE)
    if not raw_headers.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        raise ArchiveError("no WARC version line")
    headers = _parse_header_fields(raw_headers)
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise ArchiveError(f"no {name} header")
    block = rest.removesuffix(BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError("the block does not end where content-length says")
    _check_digest(headers, "warc-block-digest", block)
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = _parse_header_fields(raw_http_headers)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, http_headers, payload


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest in the conventional WARC header form, `sha1:<base32>`."""
    return f"sha1:{b32encode(sha1).decode()}"


def get_declared_sha1(headers: dict[str, str]) -> str | None:
    """Return the hex-encoded payload digest, or None if the headers do not declare a SHA-1."""
    match = re.fullmatch(
        r"sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))",
        headers.get("warc-payload-digest", "").lower(),
    )
    return match and (match[1] or b32decode(match[2], casefold=True).hex())


def _read_dictionary(
    source: BinaryIO, max_bytes: int
) -> zstandard.ZstdCompressionDict | None:
    magic, size = _read_frame_header(source, 0)
    if magic != _DICTIONARY_FRAME_MAGIC:
        return None
    if size > max_bytes:
        raise ArchiveError(f"the dictionary has more than {max_bytes} bytes")
    content = source.read(size)
    if content.startswith(struct.pack("<I", _ZSTD_FRAME_MAGIC)):
        content = _decode_frame(
            source, 8, zstandard.ZstdDecompressor(), max_bytes
        ).content
    return zstandard.ZstdCompressionDict(content)


def _read_frame_header(source: BinaryIO, offset: int) -> tuple[int, int]:
    source.seek(offset)
    header = source.read(8)
    if len(header) < 8:
        raise ArchiveError(f"the file ends inside the frame at {offset}")
    return struct.unpack("<II", header)


def _decode_frame(
    source: BinaryIO,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> Frame:
    source.seek(offset)
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        compressed = source.read(_READ_BYTES)
        if not compressed:
            raise ArchiveError(f"the file ends inside the frame at {offset}")
        content += decoder.decompress(compressed)
        if len(content) > max_bytes:
            raise ArchiveError(
                f"the frame at {offset} holds more than {max_bytes} bytes"
            )
    return Frame(
        offset, source.tell() - len(decoder.unused_data) - offset, bytes(content)
    )


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, declared_digest = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, content).digest()
        if declared_digest.rstrip("=") not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ArchiveError(f"{name} does not match")
