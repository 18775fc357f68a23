"""Rank documents by quality with a Bradley-Terry model and filter them at a score quantile.

A text's *strength* is a linear function of its style features. The probability that one text is
preferred to another is the logistic function of their strength difference, so the weights are fitted
on the feature differences of preference pairs. Pairs only determine relative strength, so the
threshold is derived from the corpus.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    xxhash64,
)

from newsdesk.llm.arrays import flatten_bytes, counts_to_offsets, run_start_mask
from newsdesk.llm.optimize import minimize
from newsdesk.llm.per_text import (
    list_array_to_matrix,
    matrix_to_list_array,
    apply_text_udf,
)
from newsdesk.llm.words import (
    TokenizedTexts,
    count_repeated_words,
    flag_distinct_and_repeated,
)
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.staging import materialize

MAX_EXAMPLES = 100_000
PAIRS_PER_EXAMPLE = 4
SCORE_AT_THRESHOLD = 0.3

# ASCII character classes whose relative frequencies are features. Other bytes form one extra class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"-()",
    "#*$%&",
    "|",
    "<>[]{}=_~^`\\/@+",
)
N_FEATURES = len(CHARACTER_CLASSES) + 1 + 8

# Bin width and clipping limit for the strength histogram. Ranking needs no resolution past the limit.
_BIN_WIDTH = 1 / 256
_MAX_STRENGTH = 64.0


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray
    centre: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the log-odds that ``text`` is preferred to an average training text.

        Null text is treated as empty.
        """

        def strength(texts: pa.Array) -> pa.Array:
            strengths = (
                (extract_text_features(texts) - self.centre) * self.weights
            ).sum(axis=1)
            return pa.array(np.clip(strengths, -_MAX_STRENGTH, _MAX_STRENGTH))

        return apply_text_udf(strength, "double", text)


@dataclass(frozen=True)
class QualityThreshold:
    """A ``strength`` threshold and the fraction of the corpus (``share``) that falls below it."""

    strength: float
    share: float

    def score(self, strength: Column) -> Column:
        """Map a strength to a score from 0 to 1, with the threshold at ``SCORE_AT_THRESHOLD``."""
        log_odds = (
            strength
            - self.strength
            + math.log(SCORE_AT_THRESHOLD / (1 - SCORE_AT_THRESHOLD))
        )
        return 1 / (1 + exp(-log_odds))

    def accepts(self, strength: Column) -> Column:
        return self.score(strength) >= SCORE_AT_THRESHOLD


def filter_quality_documents(
    docs: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> DataFrame:
    """Fit a ranker on ``doc_id, quality`` labels and keep the rows that meet the quality threshold.

    All columns are preserved, and identical texts get the same result regardless of id. Unless there
    is at least one good and one bad label, no model is trained and all rows are kept. Texts are
    scored twice, to compute the threshold and to apply it, which is cheaper than materializing the
    corpus in between.

    Null text is treated as empty, and empty input produces empty output. Each text is loaded fully
    into task memory regardless of length, and uses about 30 times its size.
    """
    strength = fit_ranker(docs, build_preference_pairs(labels)).strength("text")
    threshold = compute_quantile_threshold(
        docs.select("doc_id", strength.alias("strength")), labels, reject_fraction
    )
    return docs.filter(threshold.accepts(strength))


def build_preference_pairs(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Build ``winner_id, loser_id`` pairs from ``doc_id, quality`` labels, preferring 1 over 0.

    Samples at most ``max_examples`` documents by id hash, up to half from each class. Each document
    is paired with a few from the other class instead of the full cross product. Null and conflicting
    labels are skipped.
    """
    shuffled_labels = _get_consistent_labels(labels).orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    good_ids, bad_ids = (
        shuffled_labels.filter(col("is_good") == is_good)
        .limit(max_examples // 2)
        .toArrow()["doc_id"]
        for is_good in (True, False)
    )
    n_pairs = max(len(good_ids), len(bad_ids)) * min(
        PAIRS_PER_EXAMPLE, len(good_ids), len(bad_ids)
    )
    shift, position = np.divmod(np.arange(n_pairs), max(len(good_ids), len(bad_ids), 1))
    winners = position % max(len(good_ids), 1)
    losers = (position + shift) % max(len(bad_ids), 1)
    pairs = pa.table(
        {"winner_id": good_ids.take(winners), "loser_id": bad_ids.take(losers)}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_EXAMPLES // 2 * PAIRS_PER_EXAMPLE,
    l2_penalty: float = 1e-4,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` rows of ``winner_id, loser_id``, sampled by hash.

    Features are derived from the text only. Pairs that reference a missing document are skipped, and
    documents are deduplicated by id. If there are no usable pairs, all texts get the same strength.
    """
    pairs = pairs.select("winner_id", "loser_id").dropna()
    pairs = materialize(
        pairs.orderBy(xxhash64("winner_id", "loser_id")).limit(max_pairs)
    )
    referenced_ids = pairs.select(
        explode(array("winner_id", "loser_id")).alias("doc_id")
    ).distinct()

    def features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(extract_text_features(texts))

    doc_features = (
        docs.join(broadcast(referenced_ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            apply_text_udf(features, "array<double>", "text").alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = doc_features["doc_id"].to_numpy()
    feature_matrix = list_array_to_matrix(doc_features["features"], N_FEATURES)
    pair_ids = np.array([column.to_numpy() for column in pairs.toArrow().columns])
    winners, losers = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    if not len(winners):
        return Ranker(np.zeros(N_FEATURES), np.zeros(N_FEATURES))

    scale = np.maximum(feature_matrix.std(axis=0), 0.02)
    differences = (feature_matrix[winners] - feature_matrix[losers]) / scale

    def logistic_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -differences @ weights)
        gradient = np.expm1(-losses) @ differences / len(losses) + l2_penalty * weights
        return losses.mean() + l2_penalty / 2 * weights @ weights, gradient

    return Ranker(
        minimize(logistic_loss, np.zeros(N_FEATURES), 1e-7) / scale,
        feature_matrix.mean(axis=0),
    )


def compute_quantile_threshold(
    scored_docs: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> QualityThreshold:
    """Compute the threshold at the ``reject_fraction`` quantile of ``doc_id, strength`` rows.

    By default, the fraction is chosen to misclassify the fewest labelled rows. Quantiles come from a
    fine-grained histogram of all rows. Bins are never split, so the fraction below the threshold may
    be smaller than requested.
    """
    bin_col = floor(col("strength") / _BIN_WIDTH).alias("level")
    histogram = (
        Lookup.of(_get_consistent_labels(labels))
        .join_to(scored_docs.select("doc_id", bin_col), ["doc_id"], "left")
        .groupBy("level")
        .agg(count("*"), count_if("is_good"), count_if(~col("is_good")))
        .toArrow()
        .sort_by("level")
    )
    bins, n_rows, n_good, n_bad = (column.to_numpy() for column in histogram.columns)
    fraction_below = np.append(0, np.cumsum(n_rows)) / max(n_rows.sum(), 1)
    if reject_fraction is None:
        reject_fraction = fraction_below[_count_bins_to_reject(bins, n_good, n_bad)]
    n_rejected_bins = np.searchsorted(fraction_below, reject_fraction, "right") - 1
    lower_edges = [-_MAX_STRENGTH - 2, *(bins * _BIN_WIDTH).tolist(), _MAX_STRENGTH + 2]
    midpoint = (
        lower_edges[n_rejected_bins] + _BIN_WIDTH + lower_edges[n_rejected_bins + 1]
    ) / 2
    return QualityThreshold(midpoint, float(fraction_below[n_rejected_bins]))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract character class, word count, word length and repetition features for each text."""
    data, offsets = flatten_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    n_classes = len(CHARACTER_CLASSES) + 1
    n_bytes = np.diff(offsets)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, n_bytes) + byte_to_class[data]
    )
    class_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    words = TokenizedTexts(texts, lower_ascii=True)
    text_indices, _ = words.windows(1)
    is_distinct, _ = flag_distinct_and_repeated(text_indices, words.hashes())
    same_as_previous = ~run_start_mask(words.hashes()) & ~run_start_mask(text_indices)
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
            np.log1p(words.counts),
            np.log1p(words.total_per_text(words.n_bytes) / n_words),
            words.total_per_text(words.n_bytes <= 3) / n_words,
            words.total_per_text(words.n_bytes > 20) / n_words,
            words.total_per_text(is_distinct) / n_words,
            words.total_per_text(same_as_previous) / n_words,
            count_repeated_words(words, 2) / n_words,
            count_repeated_words(words, 8) / n_words,
        ]
    )


def _count_bins_to_reject(
    bins: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
) -> int:
    """Return how many of the lowest bins to reject for the fewest misclassifications.

    Ties are broken by the widest gap between bins. At least one bin is always kept.
    """
    if not len(bins):
        return 0
    net_errors = counts_to_offsets(n_good - n_bad)[:-1]
    return int(np.lexsort([-np.diff(bins, prepend=bins[0]), net_errors])[0])


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id, is_good`` for documents whose labels all agree."""
    return (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("mean"))
        .filter(col("mean").isin(0, 1))
        .select("doc_id", (col("mean") == 1).alias("is_good"))
    )
