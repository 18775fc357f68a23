"""Batch scoring with a fitted classifier, without building per-row feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, transform, xxhash64

from newsdesk.models.linear import (
    Coefficients,
    StoredClassifier,
    StoredCoefficients,
    extract_coefficients,
)

_ScoringTable = tuple[np.ndarray, np.ndarray, np.ndarray]


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with ``terms``. Stored coefficients are read only on executors."""
    if not isinstance(model, StoredClassifier):
        return model.transform(df)
    hashes = transform("terms", lambda term: xxhash64(term))
    return df.withColumn(
        "predicted", Scorer.of(df.sparkSession, model).best_target(hashes)
    )


@dataclass(frozen=True)
class Scorer:
    """Scores terms hashed by Spark, summing their slots' coefficients on the executors."""

    targets: list[str]
    n_slots: int
    table: Broadcast | _LazyScoringTable
    """The slot-to-column mapping, the weight matrix (one row per target) and the intercepts."""

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        model: PipelineModel,
        targets: Sequence[str] | None = None,
    ) -> Scorer:
        """Create a scorer for ``targets``, defaulting to the model's own targets."""
        if isinstance(model, StoredClassifier):
            targets = list(model.stored.targets if targets is None else targets)
            return cls(
                targets, model.stored.n_slots, _LazyScoringTable(model.stored, targets)
            )
        coefficients = extract_coefficients(model)
        targets = list(coefficients.targets if targets is None else targets)
        table = spark.sparkContext.broadcast(
            _build_scoring_table(coefficients, targets)
        )
        return cls(targets, coefficients.n_slots, table)

    def scores(self, hashes: pa.Array) -> np.ndarray:
        """Return unnormalized log-probabilities per target for each list of ``xxhash64`` hashes.

        Duplicate slots in a list count once. Targets unseen in training score negative infinity.
        """
        slot_to_column, weights, intercepts = self.table.value
        row_indices = np.arange(len(hashes)).repeat(hashes.value_lengths().to_numpy())
        row_offsets = row_indices * self.n_slots
        keys = np.sort(row_offsets + hashes.flatten().to_numpy() % self.n_slots)
        columns = slot_to_column.take(keys - row_offsets).astype(np.intp)
        columns[1:][keys[1:] == keys[:-1]] = 0
        sums = [
            np.bincount(row_indices, target_weights.take(columns), len(hashes))
            for target_weights in weights
        ]
        return np.column_stack(sums) + intercepts

    def best_target(self, hashes: Column) -> Column:
        """Return the most likely target for hashed terms, or null if there are no targets."""

        @arrow_udf("string")
        def predict(hash_lists: pa.Array) -> pa.Array:
            return pa.array(self.targets).take(self.scores(hash_lists).argmax(axis=1))

        return predict(hashes) if self.targets else lit(None).cast("string")


@dataclass
class _LazyScoringTable:
    """A scoring table that each task loads from shared storage on first access."""

    stored: StoredCoefficients
    targets: list[str]
    loaded: _ScoringTable | None = None

    @property
    def value(self) -> _ScoringTable:
        self.loaded = self.loaded or _build_scoring_table(
            self.stored.read(), self.targets
        )
        return self.loaded


def _build_scoring_table(
    coefficients: Coefficients, targets: list[str]
) -> _ScoringTable:
    # Column 0 holds zero weights for slots unseen in training.
    slot_to_column = np.zeros(coefficients.n_slots, np.int32)
    slot_to_column[coefficients.slots] = np.arange(len(coefficients.slots)) + 1
    weights = np.zeros((len(targets), len(coefficients.slots) + 1))
    intercepts = np.full(len(targets), -np.inf)
    for target, target_weights, intercept in zip(
        coefficients.targets, coefficients.weights, coefficients.intercepts
    ):
        if target in targets:
            weights[targets.index(target), 1:] = target_weights
            # A single-class model has an infinite intercept.
            intercepts[targets.index(target)] = np.nan_to_num(intercept, posinf=0)
    return slot_to_column, weights, intercepts
