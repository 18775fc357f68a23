"""Queries that run the models on a dataset directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, transform

from newsdesk.models.headlines import (
    fit_country_model,
    fit_likes_model,
    predict_unlisted_countries,
    predict_country,
    predict_likes,
)
from newsdesk.models.tagger import NameTagger
from newsdesk.models.topics import TopicModel
from newsdesk.operators.enrich import with_entity_lists
from newsdesk.operators.tagging import Gazetteer
from newsdesk.reports.gazetteer import evaluate_gazetteer, score_spans
from newsdesk.schemas import (
    ANNOTATED_HEADLINES,
    ENTITY_LABELS,
    GAZETTEER,
    HEADLINES,
    OUTLETS,
)
from newsdesk.session import new_work_folder_path
from newsdesk.sources.dataset import read_table, repartition_small_input

TRAINING_END = datetime(2024, 4, 1, tzinfo=timezone.utc)


def train_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an entity tagger on the annotated training set and apply it to the held-out set."""
    annotated = read_table(spark, data_dir, ANNOTATED_HEADLINES)
    tagger = NameTagger.fit(annotated.filter(~col("held_out")))
    tagged = tagger.tag(annotated.filter("held_out"), ["example_id"])
    spans = transform("entities", lambda entity: entity.dropFields("lemma"))
    return tagged.select("example_id", spans.alias("spans"))


def compare_taggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the gazetteer and the trained tagger on the held-out set for model selection."""
    annotated = read_table(spark, data_dir, ANNOTATED_HEADLINES)
    held_out = annotated.filter(col("held_out") & col("spans").isNotNull())
    tagged = NameTagger.fit(annotated.filter(~col("held_out"))).tag(
        held_out, ["example_id"]
    )
    model_scores = score_spans(
        tagged.select("example_id", inline("entities")), held_out
    )
    gazetteer_scores = evaluate_gazetteer(
        held_out, Gazetteer.index(read_table(spark, data_dir, GAZETTEER))
    )
    return model_scores.select(lit("learned").alias("tagger"), "*").union(
        gazetteer_scores.select(lit("gazetteer"), "*")
    )


def tag_entities_with_model(
    spark: SparkSession, data_dir: str, trained: str | None = None
) -> DataFrame:
    """Extract the seven entity lists for each headline using the tagger saved at ``trained``.

    If no path is given, a tagger is first trained on the annotated examples and saved.
    """
    if trained is None:
        trained = new_work_folder_path(spark, "tagger")
        annotated = read_table(spark, data_dir, ANNOTATED_HEADLINES)
        NameTagger.fit(annotated.filter(~col("held_out"))).save(trained)
    headlines = read_table(spark, data_dir, HEADLINES).select("id", "headline")
    return with_entity_lists(headlines, NameTagger.load(spark, trained)).select(
        "id", *ENTITY_LABELS
    )


def predict_headline_likes(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on headlines before ``training_end`` and predict likes for the rest."""
    train_df, test_df = _split_headlines(spark, data_dir, training_end)
    return predict_likes(fit_likes_model(train_df), test_df)


def classify_headline_country(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on headlines before ``training_end`` and predict the outlet's country for the rest."""
    train_df, test_df = _split_headlines(spark, data_dir, training_end)
    outlets = read_table(spark, data_dir, OUTLETS)
    return predict_country(fit_country_model(train_df, outlets), test_df, outlets)


def place_unlisted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for each account missing from the outlets table, using its headlines."""
    headlines = repartition_small_input(read_table(spark, data_dir, HEADLINES))
    outlets = read_table(spark, data_dir, OUTLETS)
    return predict_unlisted_countries(
        fit_country_model(headlines, outlets), headlines, outlets
    )


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised topic model and return each account's weekly topic distribution."""
    headlines = repartition_small_input(read_table(spark, data_dir, HEADLINES))
    return TopicModel.fit(headlines).weekly_mix(headlines)


def _split_headlines(
    spark: SparkSession, data_dir: str, at: datetime
) -> tuple[DataFrame, DataFrame]:
    headlines = repartition_small_input(read_table(spark, data_dir, HEADLINES))
    return headlines.filter(col("date") < at), headlines.filter(col("date") >= at)
