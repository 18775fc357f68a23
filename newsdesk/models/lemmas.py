"""Entity lemmatization using rules learned from manual annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    max_by,
    right,
    startswith,
    substr,
    when,
)

from newsdesk.operators.lookup import Lookup
from newsdesk.operators.staging import materialize

SUFFIX_LENGTH = 4
MIN_NAMES_PER_SUFFIX = 3


def learn_lemma_rules(annotated_spans: DataFrame) -> DataFrame:
    """Learn ``scope, label, text, replacement`` rules from ``label, surface, lemma`` rows.

    A ``whole`` rule maps a known surface form to its majority lemma. An ``ending`` rule rewrites
    the suffix of an unseen form, such as a plural, if most known entities with that label and
    suffix agree on the replacement.
    """
    annotated_spans = annotated_spans.filter(col("lemma") != "")
    exact_rules = _get_majority_replacements(
        annotated_spans.select("label", "surface", "lemma"), min_votes=1
    )
    stem = left("surface", length("surface") - SUFFIX_LENGTH)
    new_suffix = when(startswith("lemma", stem), substr("lemma", length(stem) + 1))
    entities = exact_rules.toDF("label", "surface", "lemma").filter(
        length("surface") > SUFFIX_LENGTH
    )
    votes = entities.select("label", right("surface", lit(SUFFIX_LENGTH)), new_suffix)
    suffix_rules = _get_majority_replacements(votes, MIN_NAMES_PER_SUFFIX).filter(
        col("replacement") != col("text")
    )
    return exact_rules.withColumn("scope", lit("whole")).union(
        suffix_rules.withColumn("scope", lit("ending"))
    )


def add_lemmas(entities: DataFrame, rules: Lookup) -> DataFrame:
    """Add ``lemma`` to rows with ``label, surface``, using ``surface`` when no rule matches."""

    def join_rules(
        df: DataFrame, scope: str, key_col: str, replacement_col: str
    ) -> DataFrame:
        scoped_rules = rules.rows.filter(col("scope") == scope).select(
            "label", "text", "replacement"
        )
        lookup = Lookup(
            scoped_rules.toDF("label", key_col, replacement_col), rules.n_bytes
        )
        return lookup.join_to(df, ["label", key_col], "left")

    # Hot key detection rescans the entities, which are expensive to recompute.
    input_df = entities if rules.is_small else materialize(entities)
    input_df = input_df.withColumn("ending", right("surface", lit(SUFFIX_LENGTH)))
    joined = join_rules(
        join_rules(input_df, "whole", "surface", "known_lemma"),
        "ending",
        "ending",
        "new_ending",
    )
    stem = left("surface", length("surface") - SUFFIX_LENGTH)
    lemma = coalesce("known_lemma", concat(stem, "new_ending"), "surface")
    return joined.select(*entities.columns, lemma.alias("lemma"))


def _get_majority_replacements(votes: DataFrame, min_votes: int) -> DataFrame:
    """Return the strict-majority replacement per label and text, if it reaches ``min_votes``."""
    grouped = votes.toDF("label", "text", "replacement").groupBy(
        "label", "text", "replacement"
    )
    return (
        grouped.count()
        .groupBy("label", "text")
        .agg(
            max_by("replacement", "count").alias("replacement"),
            F.max("count").alias("n_for"),
            F.sum("count").alias("n_votes"),
        )
        .filter((col("n_for") >= min_votes) & (2 * col("n_for") > col("n_votes")))
        .select("label", "text", "replacement")
    )
