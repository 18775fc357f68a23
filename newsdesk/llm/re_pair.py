"""Vectorized construction of Re-Pair grammars (Larsson and Moffat, 2000) for a batch of texts.

Re-Pair replaces the most frequent adjacent symbol pair with a new symbol until no pair repeats.
A pair that outranks all overlapping pairs is unaffected by earlier replacements, so each round
replaces all such pairs at once. Each text's remaining symbols are then merged into a balanced tree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from newsdesk.llm.arrays import factorize, run_start_mask


class Grammar(NamedTuple):
    """Production rules, one per nonterminal. Nonterminal ids start at the input's word count.

    Each expands to ``left`` and ``right`` and derives ``n_words`` words, ``n_left`` of them from
    ``left``. ``positions`` concatenates the ``n_uses`` start positions of each nonterminal.
    """

    left: np.ndarray
    right: np.ndarray
    n_left: np.ndarray
    n_words: np.ndarray
    n_uses: np.ndarray
    positions: np.ndarray


def re_pair(ids: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Build the grammar for the texts delimited by ``bounds``. Texts must not share word ids."""
    sequence = _Sequence(ids, bounds)
    rng = np.random.default_rng(0)
    is_repeated = np.bincount(ids)[ids] > 1
    gaps = sequence.gaps()
    gaps = gaps[is_repeated[gaps - 1] & is_repeated[gaps]]
    while len(gaps):
        pairs = sequence.pairs_at(gaps)
        is_adjacent = sequence.adjoins(gaps)
        # Skip overlapping occurrences: in "a a a" the pair "a a" can be replaced only once.
        is_replaceable = _alternating_mask(is_adjacent & (pairs[1:] == pairs[:-1]))
        counts = np.bincount(pairs[is_replaceable])
        ranks = counts * len(counts) + rng.permutation(len(counts))
        left_pairs = pairs[:-1][is_adjacent]
        right_pairs = pairs[1:][is_adjacent]
        is_selected = counts > 1
        is_selected[left_pairs[ranks[left_pairs] < ranks[right_pairs]]] = False
        is_selected[right_pairs[ranks[right_pairs] < ranks[left_pairs]]] = False
        merge_mask = is_replaceable & is_selected[pairs]
        sequence.close(gaps[merge_mask], pairs[merge_mask])
        # Drop unique pairs too: they stay unique after any merge on either side.
        gaps = gaps[~merge_mask & (counts[pairs] > 1)]

    gaps = sequence.gaps()
    while len(gaps):
        merge_mask = _alternating_mask(sequence.adjoins(gaps))
        sequence.close(gaps[merge_mask], gaps[merge_mask])
        gaps = gaps[~merge_mask]
    return Grammar(*map(np.concatenate, zip(*sequence.rules)))


class _Sequence:
    """A doubly linked list of symbols, each indexed by the position of its first word.

    A *gap* is the boundary between adjacent symbols of one text, indexed by the right-hand symbol.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        self.rules = [Grammar(*[np.zeros(0, np.int64)] * len(Grammar._fields))]
        self._symbols = ids.copy()
        self._n_symbols = len(ids)
        self._before = np.arange(-1, len(ids))
        self._after = np.arange(1, len(ids) + 1)
        self._is_gap = np.ones(len(ids) + 1, bool)
        self._is_gap[bounds] = False

    def gaps(self) -> np.ndarray:
        return np.flatnonzero(self._is_gap)

    def pairs_at(self, gaps: np.ndarray) -> np.ndarray:
        return factorize(
            self._symbols[self._before[gaps]] * self._n_symbols + self._symbols[gaps]
        )

    def adjoins(self, gaps: np.ndarray) -> np.ndarray:
        """Return whether each gap is exactly one symbol away from the next one in ``gaps``."""
        return self._before[gaps[1:]] == gaps[:-1]

    def close(self, gaps: np.ndarray, pairs: np.ndarray) -> None:
        """Merge the symbols around each gap, adding one nonterminal per distinct pair id."""
        order = np.argsort(pairs, kind="stable")
        gaps = gaps[order]
        is_new_rule = run_start_mask(pairs[order])
        starts = self._before[gaps]
        ends = self._after[gaps]
        first_idx = np.flatnonzero(is_new_rule)
        start = starts[first_idx]
        gap = gaps[first_idx]
        end = ends[first_idx]
        children = self._symbols[[start, gap]]
        n_uses = np.diff(first_idx, append=len(gaps))
        self.rules.append(Grammar(*children, gap - start, end - start, n_uses, starts))
        self._symbols[starts] = self._n_symbols + np.cumsum(is_new_rule) - 1
        self._n_symbols += len(first_idx)
        self._after[starts], self._before[ends], self._is_gap[gaps] = (
            ends,
            starts,
            False,
        )


def _alternating_mask(is_linked: np.ndarray) -> np.ndarray:
    """Mark the items at even offsets in each chain, given which items link to the next."""
    indices = np.arange(len(is_linked) + 1)
    chain_starts = np.maximum.accumulate(indices * np.append(True, ~is_linked))
    return (indices - chain_starts) & 1 == 0
