"""Helpers that avoid recomputing intermediate DataFrames and expensive columns."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, explode

from newsdesk.session import ensure_shared_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass.

    The returned metrics always include ``n_rows``.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed = materialize(
        rows.observe(observation, count("*").alias("n_rows"), *metric_columns)
    )
    return checkpointed, observation.get


def evaluate_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a regular column's expression into every pushed filter. Wrapping the
    expression in a generator acts as an optimization barrier.
    """
    return rows.withColumn(name, explode(array(expression)))
