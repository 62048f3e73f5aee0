"""Batch tokenization with a cache, so each distinct word is tokenized once per worker."""

from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topictables.llm.words import Words, expand_runs, sizes_to_offsets, split_words

_SEPARATORS = b" \t\r\n"
_PROBE_TEXT = " It's 12 o'clock,\n\nDear  Émile!\t(x=1) \r\n... done "
_MAX_REMEMBERED = 10_000_000
_WORDS_PER_CALL = 512


class CachingEncoder:
    """An encoder built from a `tokenizers` JSON definition, with a bounded cache of token ids per word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Fall back to encoding whole texts if word-by-word tokenization produces different ids.
        self._ignores_blanks = np.array_equal(
            self._tokenize([_PROBE_TEXT])[0], self._tokenize(_PROBE_TEXT.split())[0]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. No special tokens are added."""
        if not self._ignores_blanks:
            ids, sizes = self._tokenize(texts.to_pylist())
            return ids, sizes_to_offsets(sizes)
        words = split_words(texts, _SEPARATORS)
        dict_encoded = pa.array(words.hashes()).dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        cache_indices = self._entries(dict_encoded.dictionary.to_numpy(), codes, words)
        starts = self._starts[cache_indices]
        sizes = self._sizes[cache_indices]
        word_idx, pos = expand_runs(sizes)
        per_word = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), self._ids[starts[word_idx] + pos]
        )
        token_lists = per_word.take(codes)
        return token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _entries(
        self, hashes: np.ndarray, codes: np.ndarray, words: Words
    ) -> np.ndarray:
        """Add any uncached words to the cache and return the cache index of each distinct word."""
        if len(self._hashes) + len(self._ids) > _MAX_REMEMBERED:
            self._forget()
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_new = positions == np.searchsorted(self._hashes, hashes[order], side="right")
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        ids, sizes = self._tokenize_words(
            words.strings().take(word_indices[order[is_new]])
        )
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[order[is_new]])
        self._starts = np.insert(
            self._starts,
            positions[is_new],
            len(self._ids) + sizes_to_offsets(sizes)[:-1],
        )
        self._sizes = np.insert(self._sizes, positions[is_new], sizes)
        self._ids = np.concatenate([self._ids, ids])
        cache_indices = np.empty_like(positions)
        cache_indices[order] = positions + sizes_to_offsets(is_new)[:-1]
        return cache_indices

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int32)

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word counts. For speed, words are encoded as one text and split by offset."""
        ids = [np.empty(0, np.uint32)]
        sizes = [np.empty(0, np.int64)]
        for batch in (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        ):
            encoding = self._tokenizer.encode(
                " ".join(batch.to_numpy(zero_copy_only=False)), add_special_tokens=False
            )
            starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(
                np.diff(
                    starts.searchsorted(
                        sizes_to_offsets(pc.utf8_length(batch).to_numpy() + 1)
                    )
                )
            )
        return np.concatenate(ids), np.concatenate(sizes)

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._sizes = np.empty(0, np.int32), np.empty(0, np.int32)
