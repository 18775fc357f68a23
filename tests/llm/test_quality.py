import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from newsdesk.llm import quality
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: f"{text.split()[0]} " * 90,
)


def generate_labeled_texts(n_rows):
    """Generate synthetic ``(doc_id, text)`` rows, corrupting every fifth in one of four ways."""
    texts = (generate_text(n, 40 + n % 90) for n in range(n_rows))
    return [
        (n, text if n % 5 else TEXT_CORRUPTIONS[n // 5 % 4](text))
        for n, text in enumerate(texts)
    ]


def plain_features(text):
    data = (text or "").encode()
    words = [word.encode().lower() for word in split_words(text)]
    class_counts = [
        sum(map(data.count, chars.encode())) for chars in quality.CHARACTER_CLASSES
    ]

    def per_word(count):
        return count / max(len(words), 1)

    def find_repeated_positions(size):
        ngrams = [*zip(*(words[offset:] for offset in range(size)))]
        counts = Counter(ngrams)
        return {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(size)
        }

    return [
        *(
            math.sqrt(count / max(len(data), 1))
            for count in [len(data) - sum(class_counts), *class_counts]
        ),
        math.log1p(len(words)),
        math.log1p(per_word(sum(map(len, words)))),
        per_word(sum(len(word) <= 3 for word in words)),
        per_word(sum(len(word) > 20 for word in words)),
        per_word(len(set(words))),
        per_word(sum(first == second for first, second in pairwise(words))),
        *(per_word(len(find_repeated_positions(size))) for size in (2, 8)),
    ]


def test_features_match_reference_implementation():
    texts = [text for _, text in generate_labeled_texts(40) + make_edge_case_rows()]
    expected = np.array([*map(plain_features, texts)])
    assert quality.extract_text_features(pa.array(texts)) == pytest.approx(expected)


def test_ranker_strengths_match_reference_newton_fit(spark):
    rows = generate_labeled_texts(60)
    pairs = [(n, (n * step + 1) % 60) for n in range(60) for step in (5, 7, 11, 13)]
    features = np.array([plain_features(text) for _, text in rows])
    scaled = (features - features.mean(axis=0)) / np.maximum(features.std(axis=0), 0.02)
    diffs = np.array([scaled[a] - scaled[b] for a, b in pairs])
    weights = 0 * scaled[0]
    for _ in range(30):
        residuals = 1 / (1 + np.exp(diffs @ weights))
        penalty = 1e-4 * len(pairs)
        hessian = diffs.T * residuals * (1 - residuals) @ diffs + penalty * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(hessian, residuals @ diffs - penalty * weights)

    docs = documents(spark, rows)
    ranker = quality.fit_ranker(
        docs, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    actual = sorted(docs.select("doc_id", ranker.strength("text")).collect())
    assert [strength for _, strength in actual] == pytest.approx(
        scaled @ weights, abs=1e-3
    )


def test_filter_drops_unlabeled_low_quality_rows_and_preserves_columns(spark):
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 0),
        (4, 1),
        (4, 1),
        (12345, 0),
        (900, 0),
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(150)] + edge_case_labels
    docs = documents(spark, generate_labeled_texts(400) + make_edge_case_rows())
    filtered = quality.filter_quality_documents(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert filtered.columns == docs.columns
    assert collect_row_counts(
        filtered.filter("doc_id BETWEEN 0 AND 399"), "doc_id"
    ) == {(n,): 1 for n in range(400) if n % 5}
    assert filtered.filter("doc_id = 905").count() == 3


def test_ranker_learns_full_order_from_adjacent_grade_preferences(spark):
    rows = [
        (n, generate_text(n, 300).replace(" ", "# ", n % 5 * 60)) for n in range(100)
    ]
    pairs = [(n, n + 1) for n in range(60) if n % 5 < 4] + [(None, 1), (1, 777)]
    docs = documents(spark, rows)
    ranker = quality.fit_ranker(
        docs, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    ranked = docs.select("doc_id", ranker.strength("text").alias("s")).orderBy(
        desc("s")
    )
    grades = [row.doc_id % 5 for row in ranked.collect()]
    assert grades == sorted(grades)


@pytest.mark.parametrize(
    ("share", "n_below"), [(0, 0), (0.25, 25), (0.7, 60), (1, 100)]
)
def test_threshold_matches_requested_quantile_without_splitting_ties(
    spark, share, n_below
):
    scored = spark.range(100).selectExpr(
        "id AS doc_id", "least(id, 60) / 10 - 3 AS strength"
    )
    threshold = quality.compute_quantile_threshold(
        scored, spark.createDataFrame([], LABEL_SCHEMA), share
    )
    assert (
        scored.filter(~threshold.accepts(col("strength"))).count()
        == n_below
        == 100 * threshold.share
    )


def test_preference_pairs_respect_max_examples(spark):
    labels = spark.range(1000).selectExpr("id AS doc_id", "int(id % 10 > 0) AS quality")
    pairs = quality.build_preference_pairs(labels, max_examples=40).collect()
    assert len(set(pairs)) == len(pairs) == 20 * quality.PAIRS_PER_EXAMPLE
    assert all(winner % 10 and not loser % 10 for winner, loser in pairs)


@pytest.mark.parametrize("labels", [[], [(905, 1)], [(905, 0)]])
def test_filter_keeps_all_rows_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert quality.filter_quality_documents(docs, labels).count() == len(
        make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], LABEL_SCHEMA)
    assert not quality.filter_quality_documents(documents(spark, []), labels).count()
