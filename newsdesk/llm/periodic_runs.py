"""Detect and collapse periodic runs, which are consecutive repetitions of a word sequence.

A *run* is a maximal repetition: words one period apart are equal, using the smallest such period,
and the span cannot be extended in either direction. Runs are found from the text's Re-Pair grammar.
Each run has a unique lowest node in the derivation tree that contains it, and it crosses the
boundary between that node's two children. The algorithm is:

1. Compute the runs crossing each nonterminal's boundary once, regardless of how often it is used.
2. Shift those runs to every occurrence of the nonterminal.
3. Merge partial runs that share a period and overlap by at least that period into maximal runs.

Words are compared exactly, never by hash. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from newsdesk.llm.arrays import (
    interval_mask,
    factorize,
    counts_to_offsets,
    concat_ranges,
    chunk_by_size,
    run_start_mask,
)
from newsdesk.llm.per_text import apply_text_udf
from newsdesk.llm.re_pair import Grammar, re_pair
from newsdesk.llm.words import TokenizedTexts

_FOUND_TYPE = (
    "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"
)
_PERIODS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run spans at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run must hold its period at least twice")


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Add or replace the ``runs`` and ``collapsed`` columns, computed from ``text``.

    ``runs`` lists ``start, length, period`` in words, sorted by zero-based start and then by period.
    Runs may overlap. ``collapsed`` drops every word that falls in a run after its first period, and
    joins the remaining words with single spaces.

    Null or empty text has no runs and collapses to an empty string. All rows, including duplicates,
    and all other columns are preserved. Empty input produces empty output. Each text is loaded fully
    into task memory and uses about 300 bytes per word.
    """

    def periodic_runs(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        strings = words.strings()
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        ids = factorize(factorize(strings) * len(texts) + text_indices)
        start, end, period = find_runs(ids, words.bounds, settings)
        fields = [start - words.bounds[text_indices[start]], end - start, period]
        runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        keep_mask = ~interval_mask(start + period, end, len(words))
        remaining_words = pa.ListArray.from_arrays(
            counts_to_offsets(keep_mask)[words.bounds], strings.filter(keep_mask)
        )
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(np.searchsorted(start, words.bounds), runs),
                pc.binary_join(remaining_words, b" ").view(pa.string()),
            ],
            ["runs", "text"],
        )

    result = apply_text_udf(periodic_runs, _FOUND_TYPE, "text")
    return docs.withColumns({"runs": result["runs"], "collapsed": result["text"]})


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions (the first on ties), or null if there are no runs."""

    def select_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), select_more_repeated)


def find_runs(
    ids: np.ndarray, text_offsets: np.ndarray, settings: RunSettings
) -> np.ndarray:
    """Return the starts, ends and periods of all runs. Texts must not share any word ids."""
    grammar = re_pair(ids, text_offsets)
    rule, start, end, period = _find_crossing_runs(grammar, ids, settings)
    n_uses = grammar.n_uses[rule]
    shift = grammar.positions[
        concat_ranges(counts_to_offsets(grammar.n_uses)[rule], n_uses)
    ]
    start, end, period = np.repeat([start, end, period], n_uses, axis=1)
    return _merge_runs(start + shift, end + shift, period)


def _find_crossing_runs(
    grammar: Grammar, ids: np.ndarray, settings: RunSettings
) -> np.ndarray:
    """Return the nonterminal, start, end and period of each run crossing a nonterminal's boundary.

    Positions are relative to the nonterminal and clipped to its span. In such a run, the first word
    after the boundary also occurs one period earlier or later, so only nearby occurrences of that
    word need to be checked.
    """
    rules = np.flatnonzero(grammar.n_words >= settings.min_words)
    rule_start = grammar.positions[counts_to_offsets(grammar.n_uses)[rules]]
    boundary = rule_start + grammar.n_left[rules]
    rule_end = rule_start + grammar.n_words[rules]
    max_period = grammar.n_words[rules] // settings.min_repeats
    sorted_keys = np.sort(ids * len(ids) + np.arange(len(ids)))
    base_key = ids[boundary] * len(ids)
    first_indices = np.searchsorted(
        sorted_keys, base_key + np.maximum(rule_start, boundary - max_period)
    )
    counts = (
        np.searchsorted(
            sorted_keys, base_key + np.minimum(rule_end, boundary + max_period + 1)
        )
        - first_indices
    )

    lce = _LongestCommonExtension(ids)
    run_batches = [np.zeros((4, 0), np.int64)]
    for low, high in chunk_by_size(counts, _PERIODS_AT_ONCE):
        rule_idx = np.repeat(np.arange(low, high), counts[low:high])
        candidates = (
            sorted_keys[concat_ranges(first_indices[low:high], counts[low:high])]
            - base_key[rule_idx]
        )
        rule_idx, candidates = (
            rule_idx[candidates != boundary[rule_idx]],
            candidates[candidates != boundary[rule_idx]],
        )
        left = np.minimum(candidates, boundary[rule_idx])
        right = np.maximum(candidates, boundary[rule_idx])
        start = np.maximum(left - lce.before(left, right), rule_start[rule_idx])
        end = np.minimum(right + lce.after(left, right), rule_end[rule_idx])
        min_length = np.maximum(
            settings.min_words, settings.min_repeats * (right - left)
        )
        runs = np.stack(
            [
                rules[rule_idx],
                start - rule_start[rule_idx],
                end - rule_start[rule_idx],
                right - left,
            ]
        )
        runs = runs[:, (end - start >= min_length) & (start < boundary[rule_idx])]
        # Multiples of a period produce the same span, so deduplicate and keep the smallest period.
        runs = runs[:, np.lexsort(runs[::-1])]
        run_batches.append(
            runs[
                :,
                run_start_mask(runs[0])
                | run_start_mask(runs[1])
                | run_start_mask(runs[2]),
            ]
        )
    return np.hstack(run_batches)


def _merge_runs(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    order = np.lexsort([start, period])
    start = start[order]
    end = end[order]
    period = period[order]
    # Offset each period into a disjoint range so that one cumulative maximum handles all periods.
    period_offset = period * end.max(initial=0)
    max_end = np.maximum.accumulate(end + period_offset)
    group_starts = np.flatnonzero(
        start + period_offset + period > np.append(0, max_end)[:-1]
    )
    runs = np.stack(
        [
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
            period[group_starts],
        ]
    )
    return runs[:, np.lexsort([runs[2], runs[0]])]


class _LongestCommonExtension:
    """Compute match lengths between two positions by prefix doubling (Karp-Miller-Rosenberg).

    Level k assigns the same label to equal spans of 2^k words, and -1 to spans that occur only once.
    """

    def __init__(self, ids: np.ndarray) -> None:
        self._levels: list[tuple[int, np.ndarray]] = []
        starts, labels, size = np.arange(len(ids)), ids, 1
        while (is_repeated := np.bincount(labels)[labels] > 1).any():
            starts = starts[is_repeated]
            level = np.full(len(ids) + 1, -1, np.int32)
            level[starts] = labels[is_repeated]
            self._levels.insert(0, (size, level))
            starts = starts[level[starts + size] >= 0]
            labels = factorize(
                level[starts].astype(np.int64) * len(ids) + level[starts + size]
            )
            size *= 2

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros_like(left)
        for size, level in self._levels:
            label = level[left + length]
            length += size * ((label >= 0) & (label == level[right + length]))
        return length

    def before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros_like(left)
        for size, level in self._levels:
            left_label, right_label = (
                level[np.maximum(pos - length - size, -1)] for pos in (left, right)
            )
            length += size * ((left_label >= 0) & (left_label == right_label))
        return length
