"""Test the epsilon grid order join against a brute-force comparison of all vector pairs."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from newsdesk.llm import embedding_dedup, queries
from newsdesk.llm.embedding_dedup import (
    GridSettings,
    find_near_duplicate_vectors,
    find_candidate_box_pairs,
)
from newsdesk.llm.epsilon_grid import (
    Grid,
    Interval,
    find_candidate_intervals,
    normalize_rows,
)
from newsdesk.llm.tables import EMBEDDINGS
from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING
from newsdesk.sources.dataset import read_table
from tests.llm.corpus import collect_row_counts, add_conflicting_columns

SMALL_SETTINGS = {"n_axes": 4, "block_vectors": 16, "leaf_vectors": 4, "fan_out": 4}
EDGE_CASE_ROWS = [
    *[
        (900, None),
        (901, []),
        (902, [0.0, 0.0]),
        (903, [0.0, -0.0]),
        (904, [1.0, None]),
    ],
    *[(905, [1.0, math.nan]), (906, [math.inf, 1.0]), (907, [-math.inf, 1.0])] * 2,
    *[(908, [1.0]), (909, [2.0]), (910, [-1.0]), (911, [1.0, 0.0]), (911, [1.0, 0.0])],
    *[(911, [0.0, 1.0]), (None, [1.0, 0.1]), (None, [-1.0, -1.0]), (None, None)],
    *[(-(2**63), [3e38, -3e38]), (2**63 - 1, [1e-44, -1e-44])],
]


def vectors(spark, rows, element_type=pa.float32()):
    ids, values = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(values, pa.list_(element_type))]
    return add_conflicting_columns(
        spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    )


def generate_clustered_vectors(seed, n_rows, dim, noise, n_clusters=12):
    rng = np.random.default_rng(seed)
    centroids = rng.choice(normalize_rows(rng.normal(size=(n_clusters, dim))), n_rows)
    points = centroids + rng.normal(size=(n_rows, dim)) * noise / math.sqrt(dim)
    return (points * rng.uniform(0.1, 9, (n_rows, 1))).tolist()


def brute_force_duplicates(df, threshold=0.9):
    rows = df.select("vec_id", "embedding").collect()
    adjacency = np.zeros((len(rows), len(rows)), bool)
    indices_by_dim = {}
    for i, (_, vector) in enumerate(rows):
        if vector and None not in vector and any(vector) and np.isfinite(vector).all():
            indices_by_dim.setdefault(len(vector), []).append(i)
    for indices in indices_by_dim.values():
        matrix = np.array([rows[i].embedding for i in indices])
        squared_norms = (matrix * matrix).sum(axis=1)
        cosines = matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms))
        adjacency[np.ix_(indices, indices)] = cosines >= threshold
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(rows))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(rows)).min(axis=1))
    ).any():
        labels = min_labels
    expected = Counter()
    for (vec_id, _), label, links in zip(rows, labels, adjacency):
        ids = {rows[i].vec_id for i in np.flatnonzero(labels == label)} - {None}
        component_id = min(ids, default=None)
        expected[vec_id, links.sum() - 1, component_id, vec_id == component_id] += 1
    return expected


@pytest.mark.parametrize(
    "settings", [GridSettings(), GridSettings(0.8, **SMALL_SETTINGS)]
)
def test_links_and_components_match_brute_force(spark, configure, settings):
    if settings != GridSettings():
        configure({BROADCAST_LIMIT_SETTING: "0"})
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    chain = [[math.cos(n / 3), math.sin(n / 3), 0.0] for n in range(14)]
    duplicates = generate_clustered_vectors(3, 4, 32, 0.3, 1) * 30
    clusters = (
        generate_clustered_vectors(1, 400, 32, 0.33)
        + generate_clustered_vectors(4, 200, 32, 0.05, 2)
        + generate_clustered_vectors(2, 200, 5, 1)
    )
    df = vectors(
        spark, [*enumerate(clusters + chain + duplicates), *EDGE_CASE_ROWS]
    ).repartition(3)
    result = find_near_duplicate_vectors(df, settings)
    assert collect_row_counts(result) == brute_force_duplicates(df, settings.threshold)


def test_threshold_comparison_uses_double_precision(spark):
    below_threshold = [0.9 - 1e-12, math.sqrt(0.19)]
    rows = [
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (3, [1.0, 0.0]),
        (4, below_threshold),
    ]
    rows += [(5, [-1e300, -1e300]), (6, [-1e-300, -1e-300])]
    result = find_near_duplicate_vectors(vectors(spark, rows, pa.float64()))
    assert [row.component_id for row in sorted(result.collect())] == [1, 1, 3, 4, 5, 5]


def test_sketches_upper_bound_cosine_similarity_and_prune_dissimilar_pairs():
    rng = np.random.default_rng(8)
    unit_vectors = normalize_rows(rng.normal(size=(1000, 96)))
    grid = Grid.fit(unit_vectors.mean(axis=0), np.cov(unit_vectors.T), 16, 0.9)
    sketches, _ = grid.rough_forms(unit_vectors)
    assert (
        sketches.shape[1] < 40 and np.triu(sketches @ sketches.T >= 0.9, 1).sum() < 100
    )
    for dim in (1, 20, 96, 150):
        unseen_vectors = normalize_rows(rng.normal(size=(200, dim)))
        sketches, _ = grid.rough_forms(unseen_vectors)
        assert (sketches @ sketches.T >= unseen_vectors @ unseen_vectors.T - 1e-6).all()


def test_sketches_preserve_links_at_threshold_and_banding_reduces_reads(
    spark, monkeypatch
):
    rng = np.random.default_rng(9)
    base = normalize_rows(rng.normal(size=(320, 96)))
    orthogonal = rng.normal(size=(320, 96))
    orthogonal = normalize_rows(
        orthogonal - base * np.vecdot(base, orthogonal)[:, None]
    )
    cosines = 0.9 + rng.choice([-1e-2, -1e-6, -1e-10, 1e-10, 1e-6, 1e-2], (320, 1))
    embeddings = np.vstack(
        [base, base * cosines + orthogonal * np.sqrt(1 - cosines**2)]
    )
    df = vectors(spark, list(enumerate(embeddings.tolist())), pa.float64())
    original_compare = embedding_dedup._compare
    original_open_file = embedding_dedup.open_file
    pair_counts = []
    n_reads = spark.sparkContext.accumulator(0)

    def compare_in_single_task(pairs, band_blocks, grid, settings):
        assert grid.sketch_axes is not None
        pair_counts.append(pairs.count())
        return original_compare(pairs.coalesce(1), band_blocks, grid, settings)

    def open_file_spy(path):
        n_reads.add(1)
        return original_open_file(path)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_in_single_task)
    monkeypatch.setattr(embedding_dedup, "open_file", open_file_spy)
    result = find_near_duplicate_vectors(
        df, GridSettings(block_vectors=20, leaf_vectors=8)
    )
    assert collect_row_counts(result) == brute_force_duplicates(df)
    assert 0 < n_reads.value < pair_counts[0] / 4


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    original_compare = embedding_dedup._compare
    pair_counts = []

    def compare_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_spy)
    cluster_df = vectors(
        spark, list(enumerate(generate_clustered_vectors(5, 300, 24, 0.05, 1) * 2))
    )
    result = find_near_duplicate_vectors(cluster_df, GridSettings(block_vectors=20))
    assert collect_row_counts(result, "n_links", "component_id") == {
        (599, 0): 600
    } and pair_counts == [0]


def test_candidate_box_pairs_match_brute_force(spark):
    lower_bounds = np.cumsum(
        np.random.default_rng(6).uniform(-0.1, 0.2, (70, 2)), axis=0
    )
    rows = [
        (i, low.tolist(), (low + 0.1).tolist()) for i, low in enumerate(lower_bounds)
    ]
    boxes = spark.createDataFrame(
        rows, "place long, low array<double>, high array<double>"
    )
    expected = Counter(
        (a, b)
        for a, b in combinations_with_replacement(range(70), 2)
        if np.linalg.norm(np.maximum(abs(lower_bounds[a] - lower_bounds[b]) - 0.1, 0))
        <= 0.3
    )
    assert (
        collect_row_counts(find_candidate_box_pairs(boxes, 70, 0.3, fan_out=5))
        == expected
    )


def test_grid_order_prunes_most_interval_pairs_for_low_dimensional_data():
    unit_vectors = normalize_rows(np.random.default_rng(7).normal(size=(4096, 3)))
    grid = Grid(np.zeros(3), np.eye(3), threshold=0.99)
    keys = grid.order_keys(pa.array(unit_vectors.tolist())).to_pylist()
    sorted_vectors = unit_vectors[sorted(range(len(keys)), key=keys.__getitem__)]
    cells = np.floor(sorted_vectors / grid.epsilon).tolist()
    assert cells == sorted(cells)
    interval = Interval(sorted_vectors, 0)
    assert (
        len(list(find_candidate_intervals(interval, interval, grid.epsilon, 32)))
        < 0.15 * 128 * 129 / 2
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_handles_input_without_valid_vectors(spark, rows):
    result = find_near_duplicate_vectors(vectors(spark, rows))
    assert collect_row_counts(result) == Counter(
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    )


def test_embedding_components_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = brute_force_duplicates(read_table(spark, data_dir, EMBEDDINGS))
    assert collect_row_counts(queries.embedding_components(spark, data_dir)) == expected
