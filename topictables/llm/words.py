"""Words and word windows of a batch of texts as NumPy arrays, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topictables.llm.memory import release_freed_memory

# Bytes that separate words: ASCII white space, or all of ASCII but letters and digits.
WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_CHUNK_BYTES = 2**21
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def ranges(self) -> Iterator[tuple[int, int]]:
        """For each text, the number of its first word and the number after its last."""
        return pairwise(self.bounds.tolist())

    def has_window(self, width: int) -> np.ndarray:
        """For each run of `width` consecutive words, whether it lies within one text."""
        sizes = np.diff(self.bounds)
        n_cut = np.minimum(sizes, width - 1)
        is_whole = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([sizes - n_cut, n_cut]).ravel(),
        )
        return is_whole[: max(len(is_whole) - width + 1, 0)]

    def owners(self, numbers: np.ndarray) -> np.ndarray:
        """The text that each word lies in, for rising `numbers`."""
        return np.repeat(
            np.arange(len(self.bounds) - 1),
            np.diff(np.searchsorted(numbers, self.bounds)),
        )

    def strings(self) -> pa.Array:
        """The words themselves."""
        offsets = sizes_to_offsets(self.ends - self.starts)
        letters = self.data.translate(None, b" ")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, taken eight bytes at a time."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        owner, step = expand_runs((lengths[long_words] - 1) // 8)
        word, skipped = long_words[owner], 8 * (step + 1)
        rest = (
            chunks[self.starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        np.add.at(
            hashes, word, mix64(rest + skipped.view(np.uint64) * _GOLDEN_RATIO_64)
        )
        return mix64(hashes)

    def hashes_at(self, numbers: np.ndarray) -> np.ndarray:
        """The `hashes` of only these words."""
        return replace(
            self, starts=self.starts[numbers], ends=self.ends[numbers]
        ).hashes()


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """The runs of bytes between separators, with A to Z in lower case on request. No text may be null."""
    data, offsets = concat_padded_texts(texts, b" ", b" ")
    table = bytes.maketrans(separators, b" " * len(separators))
    data = data.translate(table.lower() if lower else table)
    inside = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def concat_padded_texts(
    texts: pa.Array, before: bytes, after: bytes
) -> tuple[bytes, np.ndarray]:
    """All texts in one run of bytes, each between `before` and `after`, and the offsets that delimit them."""
    before, after, nothing = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(
            before, texts.cast(pa.large_binary()), after, nothing
        )
    )


def get_bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """The bytes of an array that was not sliced, and the offsets that delimit its values."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def sliding_uint64_view(data: bytes, filler: int = 0) -> np.ndarray:
    """For every position, the eight bytes from there on as one little-endian number."""
    return np.ndarray(len(data), "<u8", data + bytes([filler] * 8), strides=(1,))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about two megabytes, which bounds the arrays made from them."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    yield from starmap(
        slice, pairwise([*find_run_starts(ends // _CHUNK_BYTES).tolist(), len(texts)])
    )
    release_freed_memory()


def hash_words_per_text(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn."""
    for portion in iter_chunk_slices(texts):
        words = split_words(texts[portion], separators, lower)
        hashes = words.hashes()
        yield from (hashes[first:end] for first, end in words.ranges())


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` consecutive words."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_windows]
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, which scrambles 64-bit numbers one to one."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs of these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of several runs of these sizes, its run and its place in that run."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - sizes_to_offsets(sizes)[owner]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """An Arrow list column of these arrays; numbers that do not fit `dtype` wrap around."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(row) for row in rows]).astype(np.int32), values
    )
