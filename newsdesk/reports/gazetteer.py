"""Gazetteer evaluation metrics and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    try_divide,
)

from newsdesk.operators.lookup import hint_shuffle_join
from newsdesk.operators.mentions import explode_mentions
from newsdesk.operators.tagging import Gazetteer
from newsdesk.operators.tokens import tokenize_to_rows
from newsdesk.schemas import ENTITY_LABELS

_SPAN_KEY = ["example_id", "start_pos", "end_pos", "label"]


def gazetteer_gaps(
    headlines: DataFrame, entries: DataFrame, min_accounts: int = 2
) -> DataFrame:
    """Return stored entities with no gazetteer entry matching their lemma and label.

    Only entities mentioned by at least ``min_accounts`` accounts are included. ``known_otherwise``
    is true if the lemma matches the surface form or lemma of any entry, regardless of label.
    """
    label_by_kind = map_from_arrays(
        lit(list(ENTITY_LABELS)), lit(list(ENTITY_LABELS.values()))
    )
    entity_counts = (
        explode_mentions(headlines, "account")
        .groupBy("kind", "lemma")
        .agg(
            count("*").alias("n_headlines"),
            count_distinct("account").alias("n_accounts"),
        )
        .filter(col("n_accounts") >= min_accounts)
    )
    surface_forms = entries.select("surface", lit(None))
    known_names = (
        entries.select("lemma", "label")
        .union(surface_forms)
        .groupBy("lemma")
        .agg(collect_set("label").alias("labels"))
    )
    is_covered = array_contains("labels", label_by_kind[col("kind")]).eqNullSafe(True)
    gaps = entity_counts.join(known_names, "lemma", "left").filter(~is_covered)
    return gaps.select(
        *entity_counts.columns, col("labels").isNotNull().alias("known_otherwise")
    )


def evaluate_gazetteer(annotated: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Evaluate dictionary-based tagging against all annotated examples."""
    examples = annotated.filter(col("spans").isNotNull())
    token_offsets = hint_shuffle_join(tokenize_to_rows(examples, ["example_id"]))
    predicted_spans = (
        gazetteer.find(examples, ["example_id"])
        .withColumnRenamed("pos", "first")
        .withColumn("pos", explode(array("first", expr("first + n_tokens - 1"))))
        .join(token_offsets, ["example_id", "pos"])
        .groupBy("example_id", "first", "label")
        .agg(F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"))
    )
    return score_spans(predicted_spans, examples)


def score_spans(predicted_spans: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each of the seven entity labels.

    A predicted span is correct if its example has a gold span with the same offsets and label.
    """
    gold_spans = (
        examples.select("example_id", inline("spans"))
        .select(*_SPAN_KEY)
        .dropna()
        .distinct()
    )
    spans = gold_spans.withColumn("marked", lit(True)).join(
        predicted_spans.select(*_SPAN_KEY, lit(True).alias("found")), _SPAN_KEY, "full"
    )
    counts = spans.groupBy("label").agg(
        count("marked").alias("n_marked"),
        count("found").alias("n_found"),
        count_if(col("marked") & col("found")).alias("n_correct"),
    )
    labels = examples.sparkSession.tvf.explode(lit(list(ENTITY_LABELS.values()))).toDF(
        "label"
    )
    scores = {
        "precision_score": try_divide("n_correct", "n_found"),
        "recall_score": try_divide("n_correct", "n_marked"),
        "f1_score": try_divide(2 * col("n_correct"), col("n_found") + col("n_marked")),
    }
    return labels.join(counts, "label", "left").fillna(0).withColumns(scores)
