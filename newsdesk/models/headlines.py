"""Models that predict a headline's likes and its outlet's country."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    get_json_object,
    log1p,
    lower,
    min_by,
    struct,
    weekday,
    when,
)

from newsdesk.functions.entities import entity_keys
from newsdesk.functions.text import words
from newsdesk.functions.times import calendar_day, hour_of_day
from newsdesk.models.linear import Fitting, feature, fit_classifier, fit_regressor
from newsdesk.models.scoring import classify
from newsdesk.operators.outlets import join_outlets

LIKES_FIT_CONFIG = Fitting(penalty=10.0)
COUNTRY_FIT_CONFIG = Fitting(penalty=3.0)


def fit_likes_model(
    headlines: DataFrame, config: Fitting = LIKES_FIT_CONFIG
) -> PipelineModel:
    """Regress ln(1 + likes) on features known at posting time: content, account, time and media."""
    examples = headlines.select(
        _post_terms().alias("terms"), _log_likes().alias("target")
    )
    return fit_regressor(examples.dropna(subset="target"), config)


def predict_likes(model: PipelineModel, headlines: DataFrame) -> DataFrame:
    """Return ``id, actual, predicted`` as ln(1 + likes); ``actual`` is null for invalid counts."""
    predictions = model.transform(headlines.withColumn("terms", _post_terms()))
    return predictions.select("id", _log_likes().alias("actual"), "predicted")


def fit_country_model(
    headlines: DataFrame, outlets: DataFrame, config: Fitting = COUNTRY_FIT_CONFIG
) -> PipelineModel:
    """Fit a classifier for the outlet's country using only a headline's words and entities."""
    with_country = join_outlets(headlines, outlets, "country")
    examples = with_country.select(
        _content_terms().alias("terms"), col("country").alias("target")
    )
    return fit_classifier(examples, config)


def predict_country(
    model: PipelineModel, headlines: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Return ``id, country, predicted_country``; ``country`` is null for unlisted accounts."""
    predictions = classify(model, headlines.withColumn("terms", _content_terms()))
    with_country = join_outlets(predictions, outlets, "country", how="left")
    return with_country.select(
        "id", "country", col("predicted").alias("predicted_country")
    )


def predict_unlisted_countries(
    model: PipelineModel, headlines: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Return the most frequently predicted ``country`` for each account missing from ``outlets``.

    ``share`` is the fraction of its ``n_headlines`` that agree; low values need manual review.
    """
    unlisted = headlines.join(outlets.select("account"), "account", "left_anti")
    predictions = classify(model, unlisted.withColumn("terms", _content_terms()))
    votes = predictions.groupBy("account", "predicted").agg(count("*").alias("n"))
    return votes.groupBy("account").agg(
        min_by("predicted", struct(-col("n"), "predicted")).alias("country"),
        F.sum("n").alias("n_headlines"),
        (F.max("n") / F.sum("n")).alias("share"),
    )


def _content_terms() -> Column:
    is_empty = feature("empty", col("headline") == "")
    return concat(words(lower("headline")), entity_keys(), array(is_empty))


def _post_terms() -> Column:
    metadata_terms = array(
        feature("account", "account"),
        feature("weekday", weekday(calendar_day("date"))),
        feature("hour", hour_of_day("date")),
        feature("media", get_json_object("media", "$[0].type")),
        feature("linked", array_size("links") > 0),
    )
    return concat(_content_terms(), metadata_terms)


def _log_likes() -> Column:
    return when(col("likes") >= 0, log1p("likes"))
