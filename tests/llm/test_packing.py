from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from tokenizers import Tokenizer

from newsdesk.llm.cutting_stock import plan_bins, solve_relaxation
from newsdesk.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    assign_chunks_to_sequences,
)
from newsdesk.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def make_histogram(capacity, counts):
    return np.array([counts.get(size + 1, 0) for size in range(capacity)])


@settings(max_examples=150)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 3, 50, 997, 10**10]), min_size=1, max_size=40)
)
def test_plan_meets_demand_exactly_and_is_close_to_lp_bound(demand):
    demand = np.array(demand)
    plan = plan_bins(demand)
    sizes = np.arange(len(demand)) + 1
    assert (sum(pattern * count for pattern, count in plan) == demand).all()
    assert all(count > 0 and pattern @ sizes <= len(demand) for pattern, count in plan)
    assert (
        sum(count for _, count in plan)
        <= solve_relaxation(demand)[1].sum() * (1 + 2e-6) + 3
    )


@settings(max_examples=40)
@given(st.lists(st.integers(0, 60), min_size=2, max_size=6))
def test_column_generation_reaches_optimum_over_all_patterns(demand):
    capacity = len(demand)
    sizes = np.arange(len(demand)) + 1
    patterns = product(*(range(capacity // size + 1) for size in sizes))
    # Full patterns suffice: any pattern can be padded with size-1 items, and surplus is allowed.
    full_patterns = [pattern for pattern in patterns if pattern @ sizes == capacity]
    constraints = np.vstack([full_patterns, -np.eye(capacity)])
    limits = np.r_[[1] * len(full_patterns), [0] * capacity]
    bases = np.array([*combinations(range(len(constraints)), capacity)])
    bases = bases[np.abs(np.linalg.det(constraints[bases])) > 0.5]
    duals = np.linalg.solve(constraints[bases], limits[bases, None])[..., 0]
    optimum = (
        duals[(duals @ constraints.T <= limits + 1e-9).all(axis=1)] @ demand
    ).max()
    assert solve_relaxation(np.array(demand))[1].sum() == pytest.approx(
        optimum, abs=1e-3
    )


def test_lp_relaxation_matches_textbook_solution():
    _, pattern_counts = solve_relaxation(
        make_histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    )
    assert pattern_counts.sum() == pytest.approx(452.25)


def test_column_generation_outperforms_first_fit_decreasing():
    # Known worst case for first-fit decreasing, which uses 11,000 bins.
    plan = plan_bins(make_histogram(100, {51: 6000, 27: 6000, 26: 6000, 23: 12000}))
    assert sum(count for _, count in plan) == 9000


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [
        (n, generate_text(n, n * 37 % 200)) for n in range(200)
    ] + make_edge_case_rows()
    path = tokenizer_file("word_bpe_49k.json")
    capacity = 256
    assigned = assign_chunks_to_sequences(
        tokenize_into_chunks(documents(spark, rows), path, 2, capacity), capacity
    )
    chunks = assigned.orderBy("sequence_id", "offset").collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned, 9, capacity).collect()
    }

    encode = Tokenizer.from_file(path).encode
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            expected[doc_id, start, len(ids), tuple(ids[start : start + capacity])] += 1
    actual, lengths = Counter(), defaultdict(list)
    for chunk in chunks:
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :]
        actual[
            chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids[: chunk.length])
        ] += 1
        lengths[chunk.sequence_id].append(chunk.length)
    assert actual == expected

    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, sequence in sequences.items():
        assert [*sequence.offsets, sequence.n_tokens] == [
            0,
            *accumulate(lengths[sequence_id]),
        ]
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
        assert padding == [9] * (capacity - sequence.n_tokens) * (
            sequence.n_tokens.bit_count() > 1
        )
    assert sum(chunk.length for chunk in chunks) > 0.98 * capacity * len(sequences)


def test_packs_skewed_chunk_lengths_efficiently_and_preserves_columns(spark):
    length = when(col("id") % 3 == 0, 700).otherwise(pmod(xxhash64("id"), 3000) + 1)
    chunks = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length.alias("length")
    )
    assigned = assign_chunks_to_sequences(
        add_conflicting_columns(chunks).withColumn("offset", lit("replaced"))
    )
    assert assigned.columns == [
        *add_conflicting_columns(chunks).columns,
        "sequence_id",
        "offset",
    ]
    assert assigned.count() == assigned.select("doc_id").distinct().count() == 20_000
    sequence_lengths = [
        row[1] for row in assigned.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.995 * 4096 * len(
        sequence_lengths
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError):
        assign_chunks_to_sequences(
            spark.sql("SELECT 1L AS doc_id, 0 AS start, 4097 AS length")
        )


def test_empty_input_returns_no_sequences(spark):
    chunks = tokenize_into_chunks(
        documents(spark, []), tokenizer_file("word_bpe_49k.json"), 2
    )
    assert not assemble_sequences(assign_chunks_to_sequences(chunks)).count()
