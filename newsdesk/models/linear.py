"""Linear models over sets of string features.

Training rows have ``terms``, an array of strings, and ``target``. A fitted model takes ``terms``
and adds ``predicted``; it is a Spark ML model that can be saved and loaded.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, concat_ws, explode, expr, lit

from newsdesk.models.blockwise import (
    Examples,
    LossFunction,
    StoredFit,
    fit_blockwise,
    log_loss,
    squared_loss,
)
from newsdesk.operators.staging import (
    evaluate_once,
    materialize,
    materialize_and_measure,
)

log = logging.getLogger(__name__)

# The optimizer runs a job per iteration, so each task needs enough rows to justify its overhead.
MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class Fitting:
    """Training hyperparameters. They apply regardless of the number of examples or terms."""

    penalty: float
    """L2 regularization strength relative to the summed loss, so it weakens as data grows."""
    n_slots: int = 1 << 20
    """Number of feature hashing slots, which bounds the model size without dropping any term."""
    tolerance: float = 1e-2
    """Stop when the improvement over 20 iterations is below this fraction of the initial loss."""
    max_steps: int = 300
    """Maximum number of iterations. Reaching it logs a convergence warning."""
    max_driver_coefficients: int = 1 << 18
    """Models with more coefficients are fitted blockwise on the cluster, with the same result."""


def feature(name: str, *values: Column | str) -> Column:
    """Build a feature term such as ``hour=7``, skipping null values."""
    return concat(lit(f"{name}="), concat_ws("|", *values))


def fit_classifier(examples: DataFrame, fitting: Fitting) -> PipelineModel:
    """Fit a logistic regression to a string target. Without examples it predicts null."""

    def fit(trainer: _Training) -> PipelineModel:
        rows = trainer.examples.rows
        indexer = StringIndexer(inputCol="target", outputCol="label").fit(rows)
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        # A binary model references the session, which Spark 4.1 cannot serialize once it has
        # observed a metric. Declaring a third class, which is never predicted, avoids that.
        n_classes = max(len(indexer.labels), 3)
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        labelled = indexer.transform(rows).withMetadata("label", label_metadata)
        # A single class needs no iterations, regardless of the number of terms.
        if trainer.is_narrow(n_classes) or len(indexer.labels) == 1:
            regression = trainer.on_driver(
                labelled, LogisticRegression(family="multinomial")
            )
            return trainer.features.followed_by(regression, label_converter)
        log_priors = np.log1p(
            [n for _, n in sorted(labelled.groupBy("label").count().collect())]
        )
        initial_intercepts = np.pad(
            log_priors - log_priors.mean(), (0, n_classes - len(log_priors))
        )
        stored_fit = trainer.in_blocks(labelled, log_loss, initial_intercepts)
        coefficients = StoredCoefficients(fitting.n_slots, indexer.labels, stored_fit)
        return StoredClassifier(trainer.features, coefficients, label_converter)

    return _fit(examples, fitting, fit, untrained="CAST(NULL AS STRING)")


class Coefficients(NamedTuple):
    """Classifier parameters. ``weights`` has a row per target and a column per active slot."""

    n_slots: int
    slots: np.ndarray
    targets: list[str]
    weights: np.ndarray
    intercepts: np.ndarray


class StoredCoefficients(NamedTuple):
    """A lightweight reference to persisted :class:`Coefficients` that any task can load."""

    n_slots: int
    targets: list[str]
    fitted: StoredFit

    def read(self) -> Coefficients:
        slots, weights, intercepts = self.fitted.read()
        centred_intercepts = intercepts - intercepts.mean()
        return Coefficients(
            self.n_slots, slots, self.targets, weights, centred_intercepts
        )


class StoredClassifier(PipelineModel):
    """A high-dimensional classifier whose coefficients stay in shared storage for scoring tasks.

    The driver reads them only when Spark ML needs the ``stages``, as ``save`` and ``transform`` do.
    """

    def __init__(
        self,
        features: _Features,
        coefficients: StoredCoefficients,
        label_converter: Transformer,
    ) -> None:
        Model.__init__(self)
        self._features = features
        self.stored = coefficients
        self._namer = label_converter

    @cached_property
    def stages(self) -> list[Transformer]:
        coefficients = self.stored.read()
        weights = self._features.in_order(coefficients.slots, coefficients.weights)
        matrix = DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True)
        intercepts = DenseVector(coefficients.intercepts)
        regression = _build_spark_model(
            LogisticRegressionModel, matrix, intercepts, len(intercepts), True
        )
        return self._features.followed_by(regression, self._namer).stages


def extract_coefficients(classifier: PipelineModel) -> Coefficients:
    """Extract a fitted or loaded classifier's coefficients. An untrained one has no targets."""
    if not isinstance(classifier.stages[-1], IndexToString):
        return Coefficients(1, np.zeros(0, np.intp), [], np.zeros((0, 0)), np.zeros(0))
    hasher, vectorizer, regression, label_converter = classifier.stages
    return Coefficients(
        int(re.search(r"xxhash64\(term\), (\d+)", hasher.getStatement())[1]),
        _get_vocabulary_slots(vectorizer),
        label_converter.getLabels(),
        regression.coefficientMatrix.toArray(),
        regression.interceptVector.toArray(),
    )


def fit_regressor(examples: DataFrame, fitting: Fitting) -> PipelineModel:
    """Fit a ridge regression to a numeric target. Without examples it predicts zero."""

    def fit(trainer: _Training) -> PipelineModel:
        rows = trainer.examples.rows
        target = col("target").cast("double")
        if not trainer.is_narrow(1):
            mean, stddev = rows.agg(F.mean(target), F.stddev(target)).first()
            # A constant target needs no iterations, regardless of the number of terms.
            if stddev:
                labelled = rows.withColumn("label", (target - mean) / stddev)
                stored_fit = trainer.in_blocks(
                    labelled, squared_loss, np.zeros(1), stddev
                )
                slots, slot_weights, (intercept,) = stored_fit.read()
                (weights,) = trainer.features.in_order(slots, slot_weights)
                model_args = DenseVector(weights * stddev), float(
                    mean + intercept * stddev
                )
                regression = _build_spark_model(
                    LinearRegressionModel, *model_args
                ).setPredictionCol("predicted")
                return trainer.features.followed_by(regression)
        regression = LinearRegression(
            labelCol="target", predictionCol="predicted", solver="l-bfgs"
        )
        return trainer.features.followed_by(trainer.on_driver(rows, regression))

    return _fit(examples, fitting, fit, untrained="CAST(0 AS DOUBLE)")


@dataclass(frozen=True)
class _Features:
    """The Spark ML stages that convert terms to a feature vector."""

    hasher: Transformer
    used: DataFrame
    """The distinct ``slot`` values in the training data."""
    n_slots: int

    @cached_property
    def vectorizer(self) -> Transformer:
        """Map active slots to contiguous indices, so a small model is quick to fit.

        This collects them all to the driver as strings, so it is built only when Spark ML needs it.
        """
        return CountVectorizer(
            inputCol="slots", outputCol="features", vocabSize=self.n_slots, binary=True
        ).fit(self.used.select(array(col("slot").cast("string")).alias("slots")))

    def followed_by(self, *stages: Transformer) -> PipelineModel:
        return PipelineModel([self.hasher, self.vectorizer, *stages])

    def in_order(self, slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Reorder the columns of ``weights`` from ``slots`` order to feature vector order."""
        slot_to_column = np.zeros(slots.max(initial=0) + 1, np.int32)
        slot_to_column[slots] = np.arange(len(slots))
        return weights[:, slot_to_column[_get_vocabulary_slots(self.vectorizer)]]


@dataclass(frozen=True)
class _Training:
    """Fits coefficients to hashed examples, either with Spark ML or blockwise on the cluster."""

    examples: Examples
    features: _Features
    fitting: Fitting

    def is_narrow(self, n_outputs: int) -> bool:
        return n_outputs * self.examples.n_used <= self.fitting.max_driver_coefficients

    def on_driver(self, rows: DataFrame, estimator: Estimator) -> Transformer:
        """Fit with Spark ML: tasks compute the gradient; the driver collects it each iteration."""
        with_string_slots = rows.withColumn("slots", col("slots").cast("array<string>"))
        vectors = materialize(
            self.features.vectorizer.transform(with_string_slots).drop("slots")
        )
        model = estimator.setParams(
            regParam=self.fitting.penalty / self.examples.n_rows,
            standardization=False,
            tol=self.fitting.tolerance,
            maxIter=self.fitting.max_steps,
        ).fit(vectors.coalesce(self.examples.n_tasks))
        self._check_steps(model.summary.totalIterations)
        return model

    def in_blocks(
        self,
        rows: DataFrame,
        loss_fn: LossFunction,
        start: np.ndarray,
        label_scale: float = 1.0,
    ) -> StoredFit:
        """Fit blockwise, dividing the penalty by ``label_scale`` to match Spark ML."""
        examples = self.examples._replace(rows=rows)
        config = self.fitting
        stored_fit, n_iter = fit_blockwise(
            examples,
            loss_fn,
            start,
            config.penalty / label_scale,
            config.tolerance,
            config.max_steps,
        )
        self._check_steps(n_iter)
        return stored_fit

    def _check_steps(self, n_iter: int) -> None:
        if n_iter >= self.fitting.max_steps:
            log.warning("the fit did not converge in %d steps", self.fitting.max_steps)


def _fit(
    examples: DataFrame,
    fitting: Fitting,
    fit: Callable[[_Training], PipelineModel],
    untrained: str,
) -> PipelineModel:
    slot_expr = f"pmod(xxhash64(term), {fitting.n_slots})"
    hasher = _build_column_transformer(
        f"transform(terms, term -> CAST({slot_expr} AS STRING)) AS slots"
    )
    slots = expr(
        f"array_distinct(transform(terms, term -> CAST({slot_expr} AS INT))) AS slots"
    )
    # If inlined into ``transform``, the term expressions would be interpreted instead of compiled.
    with_terms = evaluate_once(examples, "terms", col("terms"))
    rows, metrics = materialize_and_measure(with_terms.select(slots, "target"))
    n_rows = metrics["n_rows"]
    if not n_rows:
        log.warning(
            "there are no examples to learn from; the model predicts a constant"
        )
        return PipelineModel([_build_column_transformer(f"{untrained} AS predicted")])
    slot_counts = materialize(
        rows.select(explode("slots").alias("slot")).groupBy("slot").count()
    )
    n_tasks = math.ceil(n_rows / MIN_ROWS_PER_TASK)
    training_data = Examples(rows, n_rows, n_tasks, slot_counts, slot_counts.count())
    return fit(
        _Training(
            training_data, _Features(hasher, slot_counts, fitting.n_slots), fitting
        )
    )


def _get_vocabulary_slots(vectorizer: Transformer) -> np.ndarray:
    return np.fromiter(map(int, vectorizer.vocabulary), np.intp)


def _build_spark_model(kind: type[Transformer], *model_args: object) -> Transformer:
    """Build a Spark ML model from coefficients via the JVM, as PySpark has no such constructor."""
    java_class = (
        f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
    )
    return kind(
        kind._new_java_obj(
            java_class, f"{kind.__name__}_{uuid.uuid4().hex[:12]}", *model_args
        )
    )


def _build_column_transformer(column_expr: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {column_expr} FROM __THIS__")
