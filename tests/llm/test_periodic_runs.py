"""Test Re-Pair grammars and periodic run detection against brute-force references."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from newsdesk.llm import periodic_runs
from newsdesk.llm.arrays import factorize, counts_to_offsets
from newsdesk.llm.periodic_runs import (
    RunSettings,
    collapse_runs,
    find_runs,
    most_repeated_run,
)
from newsdesk.llm.re_pair import re_pair
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

repeats = st.builds(
    lambda unit, n: unit * n, st.text("abc", max_size=7), st.integers(1, 9)
)
stretches = st.lists(repeats, max_size=4).map("".join)
passages = st.builds(lambda segment, n: segment * n, stretches, st.integers(1, 3))
texts = st.lists(passages, max_size=3).map("".join)


def brute_force_runs(words, run_settings=RunSettings()):
    """Return ``(start, length, period)`` for every run by trying each period at each position."""
    periods_by_span = {}
    ids = np.unique(list(words), return_inverse=True)[1]
    for period in range(1, len(ids) // run_settings.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long = lengths >= max(
            run_settings.min_words, run_settings.min_repeats * period
        )
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda r: r[::2],
    )


def collapsed(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def encode_batch(batch):
    keys = np.array(
        [256 * n + ord(letter) for n, text in enumerate(batch) for letter in text], int
    )
    return factorize(keys), counts_to_offsets([len(text) for text in batch])


def assert_finds_all_runs(batch, run_settings):
    ids, offsets = encode_batch(batch)
    expected = [
        [offset + start, offset + start + length, period]
        for text, offset in zip(batch, offsets.tolist())
        for start, length, period in brute_force_runs(text, run_settings)
    ]
    assert find_runs(ids, offsets, run_settings).T.tolist() == expected


def expand_grammar(grammar, ids):
    expansions = [[word] for word in range(len(ids))]
    for left, right in zip(grammar.left, grammar.right):
        expansions.append(expansions[left] + expansions[right])
    return expansions


@given(st.lists(texts, max_size=4))
@settings(max_examples=200)
def test_nonterminal_expansions_match_input_at_each_occurrence(batch):
    ids, offsets = encode_batch(batch)
    grammar = re_pair(ids, offsets)
    expansions = expand_grammar(grammar, ids)
    rule_offsets = counts_to_offsets(grammar.n_uses)
    for rule, words in enumerate(expansions[len(ids) :]):
        assert len(words) == grammar.n_words[rule]
        assert len(expansions[grammar.left[rule]]) == grammar.n_left[rule]
        for pos in grammar.positions[rule_offsets[rule] : rule_offsets[rule + 1]]:
            assert ids[pos : pos + len(words)].tolist() == words
    assert grammar.n_uses.sum() == sum(len(text) - 1 for text in batch if text)


@given(texts)
@settings(max_examples=200)
def test_rules_match_sequential_most_frequent_pair_replacement(text):
    ids, offsets = encode_batch([text])
    grammar, sequence = re_pair(ids, offsets), ids.tolist()
    rules = enumerate(zip(grammar.left, grammar.right, grammar.n_uses), len(ids))
    unused_rules = {
        (left, right): (n, symbol) for symbol, (left, right, n) in rules if n > 1
    }
    while True:
        counts = Counter(pair for pair in pairwise(sequence) if pair[0] != pair[1])
        for symbol, group in groupby(sequence):
            counts[symbol, symbol] += len(list(group)) // 2
        if (max_count := max(counts.values(), default=0)) < 2:
            break
        pair = next(
            pair
            for pair, (n, _) in unused_rules.items()
            if n == counts[pair] == max_count
        )
        (_, symbol), remaining, sequence = unused_rules.pop(pair), sequence[::-1], []
        while remaining:
            sequence.append(remaining.pop())
            if tuple(sequence[-2:]) == pair:
                sequence[-2:] = [symbol]
    assert not unused_rules


@given(st.lists(texts, max_size=4), st.integers(1, 24), st.integers(2, 4))
@settings(max_examples=500)
def test_runs_match_brute_force(batch, min_words, min_repeats):
    assert_finds_all_runs(batch, RunSettings(min_words, min_repeats))


@pytest.mark.parametrize("rules", [RunSettings(), RunSettings(2, 2)])
def test_finds_all_runs_in_highly_repetitive_strings(rules, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PERIODS_AT_ONCE", 500)
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(2048))
    increasing_runs = "".join("a" * n + "b" for n in range(60))
    noise = "".join(random.Random(1).choices("ab", k=2000))
    nested = (("ab" * 13 + "c") * 4 + "d") * 5
    assert_finds_all_runs(
        [fibonacci, thue_morse, increasing_runs, noise, nested, "a" * 1001], rules
    )


def test_run_in_repeated_passage_is_computed_once():
    ids, offsets = encode_batch(["".join(chr(n) + "xy" * 20 for n in range(50))])
    assert len(find_runs(ids, offsets, RunSettings()).T) == 50
    assert (
        len(
            periodic_runs._find_crossing_runs(
                re_pair(ids, offsets), ids, RunSettings()
            ).T
        )
        <= 3
    )


def test_collapse_runs_handles_edge_cases_and_preserves_columns(spark):
    periodic_text = (
        generate_text(1, 30) + " " + (generate_text(2, 11) + "\n") * 4 + "Tail"
    )
    rows = [
        (1, periodic_text),
        (2, "a " * 23),
        (3, "a " * 24),
        (4, "é\0 É\0\t" * 12),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows).withColumn("runs", lit("extra"))
    result = collapse_runs(docs)
    assert result.columns == [*docs.columns, "collapsed"]
    result = result.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        runs = brute_force_runs(split_words(row.text))
        assert (row.runs, row.collapsed) == (
            runs,
            collapsed(split_words(row.text), runs),
        )
    assert not collapse_runs(documents(spark, [])).count()


def test_collapses_multi_megabyte_run(spark):
    segment = generate_text("loop", 9000).replace("\n", " ")
    (result,) = collapse_runs(
        documents(spark, [(1, "First " + f"{segment} " * 60)])
    ).collect()
    assert (result.runs, result.collapsed) == ([(1, 540_000, 9000)], f"First {segment}")


def test_most_repeated_run_uses_exact_ratio_and_picks_first_on_ties(spark):
    rows = [
        (1, "a b " * 13 + "x " + "c d e f " * 13),
        (2, "a b c " * 20 + "d e " * 20 + "d"),
    ]
    result = collapse_runs(documents(spark, [*rows, (3, "")]))
    top_runs = result.select("doc_id", most_repeated_run(col("runs")))
    assert dict(top_runs.collect()) == {1: (0, 26, 2), 2: (60, 41, 2), 3: None}
