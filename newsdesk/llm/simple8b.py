"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned integers.

The top 4 bits of each 64-bit word are a selector giving the count and bit width of the values in
the other 60. Selector 0 is an escape for values wider than 60 bits: the escape word stores the
upper bits and the next word the rest. Words are self-describing, so all words with the same
selector are decoded together. No word spans two blocks, so decoding can start at any block.
"""

from __future__ import annotations

import numpy as np

from newsdesk.llm.arrays import counts_to_offsets

BLOCK_VALUES = 1024

ESCAPE = 0
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SINGLE = len(COUNTS) - 1
_DATA_BITS = 60
_DATA_MASK = (1 << _DATA_BITS) - 1


def encode(
    values: np.ndarray, block_size: int = BLOCK_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Encode blocks of ``block_size`` values, returning the words and each block's word offset."""
    best_selectors = _densest_selectors(values, block_size)
    block_starts = np.arange(0, len(values), block_size)

    # Word boundaries are sequential within a block, so vectorize each step across blocks.
    is_word_start = np.zeros(len(values), bool)
    cursors = block_starts
    ends = np.minimum(block_starts + block_size, len(values))
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        starts = word_starts[word_idx]
        packed = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector]):
            packed |= values[slot:][starts].astype(np.uint64) << slot * int(
                WIDTHS[selector]
            )
        words[word_idx] = packed & _DATA_MASK | np.uint64(selector << _DATA_BITS)

    upper_bits = values[word_starts].astype(np.uint64) >> _DATA_BITS
    escape_idx = np.flatnonzero(upper_bits)
    block_offsets = np.searchsorted(word_starts, block_starts)
    words = np.insert(
        words, escape_idx, upper_bits[escape_idx] | np.uint64(ESCAPE << _DATA_BITS)
    )
    return words, block_offsets + np.searchsorted(escape_idx, block_offsets)


def decode(words: np.ndarray, dtype: np.dtype = np.dtype(np.uint64)) -> np.ndarray:
    """Decode the words of one or more complete blocks."""
    selectors = (words >> _DATA_BITS).astype(np.uint8)
    offsets = counts_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], dtype)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        starts = offsets[word_idx]
        packed = words[word_idx]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            values[slot:][starts] = packed >> slot * width & (1 << width) - 1
    escape_idx = np.flatnonzero(selectors == ESCAPE)
    values[offsets[escape_idx]] |= (words[escape_idx] << _DATA_BITS).astype(dtype)
    return values


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    n_blocks = -(-len(values) // block_size)
    # Smallest selector wide enough for each value. Padding gets the widest, so it is never packed.
    min_selectors = np.full(n_blocks * block_size, _SINGLE, np.uint8)
    for width in WIDTHS[1:_SINGLE].tolist():
        min_selectors[: len(values)] -= values < 1 << width
    min_selectors = min_selectors.reshape(n_blocks, block_size)

    best_selectors = np.full(min_selectors.shape, _SINGLE, np.uint8)
    rolling_max, window_size = min_selectors, 1
    for selector in range(_SINGLE - 1, ESCAPE, -1):
        step = COUNTS[selector] - window_size
        window_size = COUNTS[selector]
        rolling_max = np.maximum(rolling_max[:, :-step], rolling_max[:, step:])
        fits = rolling_max <= selector
        if not fits.any():
            break
        best_selectors[:, : fits.shape[1]] -= fits
    return best_selectors.ravel()
