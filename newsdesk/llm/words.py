"""Vectorized tokenization and word n-gram hashing, without creating a Python object per word.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from newsdesk.llm.arrays import (
    to_binary_array,
    interval_mask,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)

SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively. A null text has no words.

    Text ``i`` contains the words from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False
    ) -> None:
        data, offsets = flatten_bytes(pc.ascii_lower(texts) if lower_ascii else texts)
        in_word = self._is_in_word(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        self._data = data
        self._in_word = in_word
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._hashes: np.ndarray | None = None
        self.n_bytes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self._data[self._in_word], counts_to_offsets(self.n_bytes)
        )

    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = hash_spans(self._data, self._starts, self.n_bytes)
        return self._hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def ngram_hashes(self, size: int, seed: int = 0) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        pad_positions = np.repeat(self.bounds[1:], size - 1)
        padded_hashes = np.insert(self.hashes(), pad_positions, 0)
        n_windows = max(len(padded_hashes) - size + 1, 0)
        base = mix_hash64(np.array([seed + 1], np.uint64))[0] | np.uint64(1)
        sums = padded_hashes[:n_windows].copy()
        for offset in range(1, size):
            sums *= base
            sums += padded_hashes[offset : offset + n_windows]
        shift = np.arange(len(self.counts)) * (size - 1)
        return mix_hash64(sums[concat_ranges(self.bounds[:-1] + shift, self.counts)])

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the space-joined words, with a leading and trailing space, and the space offsets."""
        space_offsets = counts_to_offsets(self.n_bytes + 1)
        buffer = np.full(space_offsets[-1] + 1, SPACE, np.uint8)
        is_word_byte = np.ones(len(buffer), bool)
        is_word_byte[space_offsets] = False
        buffer[is_word_byte] = self._data[self._in_word]
        return buffer, space_offsets

    def total_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(word_values)[self.bounds])

    @staticmethod
    def _is_in_word(data: np.ndarray) -> np.ndarray:
        return (data != SPACE) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))


def hash_spans(data: np.ndarray, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]
    hashes = mix_hash64(first_chunk ^ n_bytes.astype(np.uint64) * _GOLDEN_RATIO_64)
    pending = np.flatnonzero(n_bytes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = n_bytes[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix_hash64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] :][: n_bytes[span]])
    return hashes


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values with the SplitMix64 finalizer, which is bijective and adds no collisions."""
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


def flag_distinct_and_repeated(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks over ``hashes``.

    The first selects one occurrence of each distinct hash per text. The second selects every
    occurrence of a hash that appears more than once in its text.
    """
    composite_keys = hashes + mix_hash64(text_indices.astype(np.uint64))
    order = np.argsort(composite_keys)
    is_run_start = run_start_mask(composite_keys[order])
    distinct = np.ones(len(hashes), bool)
    repeated = np.zeros(len(hashes), bool)
    duplicate_indices = np.flatnonzero(~is_run_start)
    distinct[order[duplicate_indices]] = False
    repeated[order[duplicate_indices]] = repeated[order[duplicate_indices - 1]] = True
    return distinct, repeated


def count_repeated_words(words: TokenizedTexts, size: int) -> np.ndarray:
    """Count the words in each text that are covered by a ``size``-word n-gram repeated in that text."""
    text_indices, starts = words.windows(size)
    _, repeated = flag_distinct_and_repeated(
        text_indices, words.ngram_hashes(size)[starts]
    )
    return words.total_per_text(
        interval_mask(starts[repeated], starts[repeated] + size, len(words))
    )
