import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from newsdesk.llm import jaccard_join, shards
from newsdesk.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    near_duplicate_components,
)
from newsdesk.llm.token_groups import Group, find_links
from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)

with_link_counts = partial(near_duplicate_components, count_links=True)


def brute_force_components(rows, size=5, percent=80):
    shingles = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - size + 1, bool(words)))
        shingles.append({tuple(words[start : start + size]) for start in starts})
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update([a, b])
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min({ids[i] for i in members} - {None}, default=None) for members in components
    ]
    return Counter(
        (ids[n], len(shingles[n]), component_ids[n], n_links[n])
        for n in range(len(rows))
    )


def make_near_duplicate_rows():
    """Return rows covering several near-duplicate patterns.

    Includes a chain of edits with dissimilar endpoints, a cluster of near duplicates, documents
    with shared boilerplate, and documents generated from two templates.
    """
    chain = [generate_text("chain", 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 3))
    cluster = [
        apply_random_edits(generate_text("crowd", 120), seed, seed % 5)
        for seed in range(90)
    ]
    boilerplate = [
        f"{generate_text('notice', 40)} {generate_text(seed, seed % 12)}"
        for seed in range(60)
    ]
    templated = [
        f"{generate_text(length, length)} number{n}"
        for length in (11, 12)
        for n in range(10)
    ]
    texts = chain + cluster + boilerplate + templated
    return list(zip(random.Random(0).sample(range(800), len(texts)), texts))


def test_components_and_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    assert collect_row_counts(
        with_link_counts(documents(spark, rows))
    ) == brute_force_components(rows)


def test_small_groups_and_shards_without_broadcast_match_brute_force(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", 6)
    configure({BROADCAST_LIMIT_SETTING: "-1"})
    settings = JaccardSettings(group_members=4, group_tokens=300, shard_bytes=1500)
    result = with_link_counts(documents(spark, make_near_duplicate_rows()), settings)
    assert collect_row_counts(result) == brute_force_components(
        make_near_duplicate_rows()
    )


def test_handles_small_vocabulary_with_only_frequent_tokens(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randrange(14)))) for n in range(250)
    ]
    settings = JaccardSettings(shingle_words=2, threshold=0.6, group_members=16)
    result = with_link_counts(documents(spark, rows), settings)
    assert collect_row_counts(result) == brute_force_components(
        rows, size=2, percent=60
    )


def test_texts_differing_by_one_unique_word_collapse_to_one_node(spark, monkeypatch):
    group_sizes = []
    original_links = jaccard_join._links

    def links_spy(groups, *args):
        group_sizes.extend(len(group.nodes) for group in groups.collect())
        return original_links(groups, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    rows = [(n, f"{generate_text('form', 60)} number{n}") for n in range(3000)]
    result = with_link_counts(documents(spark, rows))
    assert collect_row_counts(result, "component_id", "n_links") == {
        (0, 2999): 3000
    } and group_sizes == [1]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    result = with_link_counts(documents(spark, list(enumerate(texts))))
    assert dict(collect_row_counts(result, "doc_id", "component_id").keys()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_group_with_low_token_overlap_is_pruned_without_reading_its_bitmap():
    ones = np.ones(1, np.int64)
    query = Group(
        np.arange(10), ones, 10 * ones, ones, np.full((10, 1), 0x80, np.uint8)
    )
    group_without_bitmap = Group(np.arange(3, 13), 2 * ones, 10 * ones, ones, bits=None)
    assert not find_links(query, group_without_bitmap, Fraction(4, 5)).any()


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [900, 901, 902, 903, 905, 905, 908, 910, 911, None, None, -(2**63)]
    )


def test_components_spanning_many_groups_match_brute_force_without_link_counts(spark):
    rows = make_near_duplicate_rows()
    result = near_duplicate_components(
        documents(spark, rows), JaccardSettings(group_members=4)
    )
    assert collect_row_counts(result) == {
        (*row[:3], row[3] > 0): 1 for row in brute_force_components(rows)
    }


def test_group_pair_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(groups, within, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_links(groups, within, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    rows = [
        (n, f"from{n % 40} {generate_text('form', 200)} to{n // 40}")
        for n in range(1600)
    ]
    result = near_duplicate_components(
        documents(spark, rows), JaccardSettings(group_members=16)
    )
    assert collect_row_counts(result, "component_id", "has_link") == {
        (0, True): len(rows)
    }
    assert sum(pair_counts) < 2 * len(rows) / 16


def test_empty_input_returns_no_rows(spark):
    assert not drop_near_duplicates(documents(spark, [])).count()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        JaccardSettings(threshold=0)
