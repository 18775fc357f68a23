"""Text classifier that predicts a probability for each domain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from newsdesk.llm.arrays import flatten_bytes, counts_to_offsets, concat_ranges
from newsdesk.llm.optimize import minimize
from newsdesk.llm.per_text import (
    list_array_to_matrix,
    matrix_to_list_array,
    apply_text_udf,
)
from newsdesk.operators.staging import materialize

MAX_EXAMPLES = 8_000
PASSAGE_BYTES = 1024

_EXAMPLE_KEY_COLUMNS = ["domain", "key"]
_FEATURE_BITS = 9
N_FEATURES = 1 << _FEATURE_BITS

# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression over the hashed byte trigrams of a text."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        domains: Sequence[str],
        max_examples: int = MAX_EXAMPLES,
        l2_penalty: float = 1e-4,
    ) -> DomainClassifier:
        """Train on at most ``max_examples`` rows of ``text, domain``, split evenly across domains.

        Rows are sampled and deduplicated by text hash. Rows with a null or unlisted domain are
        skipped. Domains with no examples are omitted from the model.
        """
        keyed = examples.select("text", "domain", xxhash64("text").alias("key"))
        keys = materialize(
            keyed.filter(col("domain").isin(*domains))
            .groupBy(*_EXAMPLE_KEY_COLUMNS)
            .count()
        )
        counts = dict(sorted(keys.groupBy("domain").agg(F.sum("count")).collect()))
        if not counts:
            return cls((), np.zeros((N_FEATURES, 0)), np.zeros(0))

        def featurize(texts: pa.Array) -> pa.Array:
            return matrix_to_list_array(_trigram_features(*flatten_bytes(texts)))

        quota = max(max_examples // len(counts), 1)
        sampled_keys = [
            keys.filter(keys.domain == name).orderBy("key").limit(quota)
            for name in counts
        ]
        sample = (
            keyed.join(
                broadcast(reduce(DataFrame.union, sampled_keys)),
                _EXAMPLE_KEY_COLUMNS,
                "left_semi",
            )
            .dropDuplicates(_EXAMPLE_KEY_COLUMNS)
            .select(
                *_EXAMPLE_KEY_COLUMNS,
                apply_text_udf(featurize, "array<float>", "text").alias("features"),
            )
            .toArrow()
            .sort_by([(column, "ascending") for column in _EXAMPLE_KEY_COLUMNS])
        )
        features = list_array_to_matrix(sample["features"], N_FEATURES)
        labels = pc.index_in(sample["domain"], pa.array(list(counts))).to_numpy()
        priors = np.array(list(counts.values())) / sum(counts.values())
        return cls(tuple(counts), *_fit_softmax(features, labels, priors, l2_penalty))

    def posteriors(self, text: Column | str) -> Column:
        """Return one probability per entry in ``domains``. Null text is treated as empty.

        Probabilities are averaged over passages. If scored as a whole, a bilingual text would be
        assigned almost entirely to whichever language has a slight majority.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(texts)
            n_passages = np.maximum(-(-np.diff(offsets) // PASSAGE_BYTES), 1)
            text_idx = np.repeat(np.arange(len(texts)), n_passages)
            local_offsets = (
                np.diff(offsets)[text_idx]
                * concat_ranges(0 * n_passages, n_passages)
                // n_passages[text_idx]
            )
            features = _trigram_features(
                data, np.append(offsets[text_idx] + local_offsets, len(data))
            )
            logits = features @ self.weights + self.bias
            weighted_probs = np.exp(_log_softmax(logits)) / n_passages[text_idx, None]
            return matrix_to_list_array(
                np.add.reduceat(weighted_probs, counts_to_offsets(n_passages)[:-1])
            )

        return apply_text_udf(predict_proba, "array<double>", text)


def _fit_softmax(
    features: np.ndarray, labels: np.ndarray, priors: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights and bias. Each domain's sample weights sum to its class prior."""
    sample_weights = priors[labels] / np.bincount(labels, minlength=len(priors))[labels]
    feature_means = sample_weights @ features
    design = np.column_stack([features - feature_means, np.ones(len(features))])
    one_hot = np.eye(len(priors))[labels]

    def cross_entropy(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(design @ weights)
        loss = -sample_weights @ (log_probs * one_hot).sum(
            axis=1
        ) + l2_penalty / 2 * np.vdot(weights, weights)
        return (
            loss,
            design.T @ ((np.exp(log_probs) - one_hot) * sample_weights[:, None])
            + l2_penalty * weights,
        )

    coefficients = minimize(cross_entropy, np.zeros((N_FEATURES + 1, len(priors))))
    return coefficients[:-1], coefficients[-1] - feature_means @ coefficients[:-1]


def _trigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return square roots of trigram frequencies. Rows have L2 norm 1, or 0 with no trigrams."""
    n_rows = len(offsets) - 1
    padded = np.append(data, np.zeros(4, np.uint8))
    trigrams = np.ndarray(len(data), "<u4", padded, strides=(1,)) & 0xFFFFFF
    buckets = np.repeat(np.arange(n_rows) * N_FEATURES, np.diff(offsets))
    buckets += trigrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
    sentinel = n_rows * N_FEATURES
    for bytes_from_end in (1, 2):
        buckets[offsets[offsets >= bytes_from_end] - bytes_from_end] = sentinel
    counts = np.bincount(buckets, minlength=sentinel + 1)[:sentinel].reshape(
        -1, N_FEATURES
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
