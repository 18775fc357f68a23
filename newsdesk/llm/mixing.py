"""Resample a corpus to match target domain weights, using soft domain memberships.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes ``r * t * p[d]``
expected tokens to domain ``d``. Rates are fitted by projected gradient descent to minimise the
squared error between the domain totals and their targets. Each step runs one aggregation over the
whole corpus.

A document's gradient is the dot product of its posteriors and a small error vector shared by all
documents. The sequence of error vectors therefore determines every rate, so the fitted model can be
applied without a join.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    zeroifnull,
)

from newsdesk.llm.domains import DomainClassifier
from newsdesk.llm.expressions import array_literal, uniform
from newsdesk.llm.per_text import apply_text_udf
from newsdesk.llm.words import TokenizedTexts
from newsdesk.operators.staging import materialize

_STEPS_PER_CHECKPOINT = 10


def count_words(text: Column) -> Column:
    def n_words(texts: pa.Array) -> pa.Array:
        return pa.array(TokenizedTexts(texts).counts)

    return apply_text_udf(n_words, "long", text)


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``expected`` tokens per domain differ from ``targets`` when infeasible."""

    first_rate: float
    max_rate: float
    steps: tuple[list[float], ...]
    expected: dict[str, float]
    targets: dict[str, float]
    scale: float = 1.0

    def rate(self, posteriors: Column) -> Column:
        return (
            _apply_gradient_steps(
                lit(self.first_rate), posteriors, self.steps, self.max_rate
            )
            * self.scale
        )


def compute_domain_memberships(
    docs: DataFrame,
    classifier: DomainClassifier,
    count_tokens: Callable[[Column], Column] = count_words,
    seed: int = 0,
) -> DataFrame:
    """Materialize ``doc_id, n_tokens, posteriors, draw`` for every row.

    ``draw`` is the uniform sample used for stochastic rounding of the row's sampling rate.

    Null text is treated as empty and has zero tokens. Duplicate rows and rows with null ids are
    kept, other columns are ignored, and empty input produces empty output.
    """
    return materialize(
        docs.select(
            "doc_id",
            zeroifnull(count_tokens(col("text"))).alias("n_tokens"),
            classifier.posteriors("text").alias("posteriors"),
            _uniform_draw(seed).alias("draw"),
        )
    )


def fit_mixture(
    memberships: DataFrame,
    domains: tuple[str, ...],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit nonnegative sampling rates for rows of ``n_tokens, posteriors``.

    ``total_tokens`` defaults to the corpus size and is split across domains in proportion to
    ``weights``. Each domain's squared error is weighted by the inverse of its available tokens, and
    gradients are computed per token. This bounds the curvature by 1, so a step size of 1 always
    decreases the loss.

    Rates are unbounded unless ``max_rate`` is set. If the capped fit misses the targets, the rates
    are refitted without the cap and scaled down uniformly until the highest is within it. This
    preserves the weights but lowers the token total, which triggers a warning.

    Fitting stops when every domain total is within ``tolerance * total_tokens`` of its target, or
    when the totals stop changing. Warns if the targets are infeasible or are not reached within
    ``max_steps``.
    """
    if any(weight < 0 for weight in weights.values()) or not sum(weights.values()) > 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def compute_domain_totals(df: DataFrame, rate: Column) -> np.ndarray:
        weighted = df.select((rate * col("n_tokens")).alias("tokens"), "posteriors")
        sums = [
            F.sum(col("tokens") * col("posteriors")[i]) for i in range(len(domains))
        ]
        return np.array(weighted.agg(array(*map(zeroifnull, sums))).first()[0], float)

    available_tokens = compute_domain_totals(memberships, lit(1.0))
    domain_weights = np.array([weights.get(domain, 0.0) for domain in domains])
    if not available_tokens.sum() or not domain_weights.sum():
        zero_totals = dict.fromkeys(domains, 0.0)
        return Mixture(
            0.0 if available_tokens.sum() else min(1.0, max_rate),
            max_rate,
            (),
            zero_totals,
            zero_totals,
        )

    total_tokens = available_tokens.sum() if total_tokens is None else total_tokens
    targets, abs_tolerance = (
        domain_weights / domain_weights.sum() * total_tokens,
        tolerance * total_tokens,
    )

    def fit_with_cap(cap: float) -> tuple[float, list[list[float]], np.ndarray]:
        initial_rate = float(min(total_tokens / available_tokens.sum(), cap))
        state = memberships.select(
            "n_tokens", "posteriors", lit(initial_rate).alias("rate")
        )
        steps = []
        n_checkpointed = 0
        totals = available_tokens * initial_rate
        while np.abs(totals - targets).max() > abs_tolerance and len(steps) < max_steps:
            steps.append(
                (
                    (totals - targets)
                    / np.maximum(available_tokens, np.finfo(float).eps)
                ).tolist()
            )
            rate = _apply_gradient_steps(
                col("rate"), col("posteriors"), steps[n_checkpointed:], cap
            )
            if len(steps) - n_checkpointed == _STEPS_PER_CHECKPOINT:
                state = materialize(state.withColumn("rate", rate))
                rate, n_checkpointed = col("rate"), len(steps)
            totals, prev_totals = compute_domain_totals(state, rate), totals
            if np.abs(totals - prev_totals).max() <= abs_tolerance / 100:
                break
        return initial_rate, steps, totals

    cap, scale = max_rate, 1.0
    initial_rate, steps, totals = fit_with_cap(cap)
    if cap < math.inf and np.abs(totals - targets).max() > abs_tolerance:
        cap = math.inf
        initial_rate, steps, totals = fit_with_cap(cap)
        rate = _apply_gradient_steps(lit(initial_rate), col("posteriors"), steps, cap)
        if (highest_rate := memberships.agg(F.max(rate)).first()[0]) > max_rate:
            scale = math.nextafter(max_rate / highest_rate, 0)
            size_change = (
                f"from {total_tokens:.0f} to {total_tokens * scale:.0f} tokens"
            )
            warnings.warn(
                f"max_rate lowers the mix {size_change}", RuntimeWarning, stacklevel=2
            )
            totals, targets, abs_tolerance = (
                totals * scale,
                targets * scale,
                abs_tolerance * scale,
            )
    if (max_error := np.abs(totals - targets).max()) > abs_tolerance:
        message = f"after {len(steps)} steps a domain is still {max_error:.0f} tokens off its target"
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    by_domain = (dict(zip(domains, values.tolist())) for values in (totals, targets))
    return Mixture(initial_rate, cap, tuple(steps), *by_domain, scale)


def n_copies(rate: Column, draw: Column) -> Column:
    """Round ``rate`` stochastically so that the expected number of copies equals the rate."""
    return floor(rate + draw).cast("int")


def mix_documents(
    docs: DataFrame,
    examples: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    count_tokens: Callable[[Column], Column] = count_words,
    seed: int = 0,
) -> DataFrame:
    """Upsample and downsample rows to match the target domain weights, preserving all columns.

    ``examples`` has columns ``text, domain``. Weights of domains without examples are redistributed
    to the other domains. If there are no examples or no tokens, every row is returned once.

    Null or empty text has zero tokens but is still assigned a sampling rate. Rows with the same id
    and text get the same number of copies, and a null id is treated like any other value. Empty
    input produces empty output. Each text is loaded fully into task memory regardless of length,
    and uses about 20 times its size.
    """
    classifier = DomainClassifier.fit(examples, list(weights))
    memberships = compute_domain_memberships(docs, classifier, count_tokens, seed)
    mixture = fit_mixture(
        memberships, classifier.domains, weights, total_tokens, max_rate
    )
    copies = n_copies(mixture.rate(col("posteriors")), col("draw"))
    posteriors = classifier.posteriors("text").alias("posteriors")
    return docs.select(
        struct("*").alias("row"), posteriors, _uniform_draw(seed).alias("draw")
    ).select(inline(array_repeat("row", copies)))


def _apply_gradient_steps(
    rate: Column, posteriors: Column, steps: Sequence[list[float]], max_rate: float
) -> Column:
    """Apply the gradient steps to ``rate``, clipping to ``[0, max_rate]`` after each one."""

    def apply_step(current_rate: Column, errors: Column) -> Column:
        gradient = sum(
            (posteriors[i] * errors[i] for i in range(len(steps[0]))), lit(0.0)
        )
        return least(greatest(current_rate - gradient, lit(0.0)), lit(float(max_rate)))

    return (
        aggregate(array_literal(list(steps), "array<double>"), rate, apply_step)
        if steps
        else rate
    )


def _uniform_draw(seed: int) -> Column:
    return uniform("doc_id", "text", lit(seed))
