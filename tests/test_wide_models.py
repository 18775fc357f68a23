"""Tests for models with large vocabularies. All words, headlines and names are synthetic."""

import os
import pickle
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    concat,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from newsdesk.models import linear, queries
from newsdesk.models.blockwise import StoredFit
from newsdesk.models.headlines import (
    fit_country_model,
    predict_unlisted_countries,
    predict_country,
)
from newsdesk.models.linear import Fitting, fit_classifier, fit_regressor
from newsdesk.models.scoring import classify
from newsdesk.schemas import HEADLINES, OUTLETS
from tests.awkward import write_dataset
from tests.rows import (
    NAMED_ENTITIES,
    make_timestamp,
    make_df,
    headline,
    generate_annotated_examples,
    outlet,
    collect_sorted_tuples,
)


def examples(spark, target_fn):
    """Build training data with a noisy target and terms ranging from constant to unique per row."""
    terms = [concat(lit(f"{n}:"), col("id") % n) for n in (1, 2, 2, 4, 7, 31, 200, 600)]
    noisy_label = when(col("id") % 5 == 0, pmod(xxhash64("id"), 4)).otherwise(
        col("id") % 4
    )
    df = spark.range(600, numPartitions=3)
    return df.select(
        "id", array(*terms).alias("terms"), target_fn(noisy_label).alias("target")
    )


def collect_model_outputs(model, df, column):
    return np.array(
        [value for _, value in sorted(model.transform(df)["id", column].collect())]
    )


@pytest.fixture
def no_gradient_on_the_driver(monkeypatch):
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("fitted on the driver")
    )


@pytest.mark.parametrize(
    ("fit", "target", "column"),
    [
        (fit_classifier, lambda n: n.cast("string"), "rawPrediction"),
        (fit_classifier, lambda n: (n > 0).cast("string"), "rawPrediction"),
        (fit_regressor, lambda n: n * 2.5 + 10, "predicted"),
    ],
)
def test_blockwise_fit_matches_spark_ml(
    spark, monkeypatch, tmp_path, fit, target, column
):
    monkeypatch.setattr(linear, "MIN_ROWS_PER_TASK", 300)
    df = examples(spark, target)
    config = Fitting(penalty=3.0)
    fit(df, replace(config, max_driver_coefficients=0)).save(str(tmp_path / "model"))
    actual = collect_model_outputs(
        PipelineModel.load(str(tmp_path / "model")), df, column
    )
    assert actual == pytest.approx(
        collect_model_outputs(fit(df, config), df, column), abs=1e-7
    )


@pytest.fixture(scope="module")
def wordy(spark):
    """Return headlines with 120,000 distinct words, and outlets covering most of the headlines."""
    topic_by_account = {"krant": "storm dijk", "tv": "beker finale"}
    posts = [
        headline(
            2 * n + account_idx,
            account,
            text=" ".join([text, *(f"w{account_idx}x{n}x{k}" for k in word_ids)]),
        )
        for n, word_ids in enumerate([range(60)] * 1000)
        for account_idx, (account, text) in enumerate(topic_by_account.items())
    ]
    posts += [
        headline(-1, "new", text="beker finale"),
        headline(-2, "other", text="storm dijk"),
    ]
    outlets = [outlet("krant", "noord"), outlet("tv", "zuid")]
    return make_df(spark, HEADLINES, posts), make_df(spark, OUTLETS, outlets)


def test_wide_model_predicts_account_countries_without_collecting_gradients(
    wordy, no_gradient_on_the_driver
):
    model = fit_country_model(*wordy)
    predictions_df = predict_unlisted_countries(model, *wordy)
    assert collect_sorted_tuples(predictions_df) == [
        ("new", "zuid", 1, 1.0),
        ("other", "noord", 1, 1.0),
    ]


def test_wide_model_predicts_headline_countries_without_collecting_gradients(
    spark, tmp_path, no_gradient_on_the_driver
):
    accounts = [f"krant{n}" for n in range(8)]

    def make_post(n):
        text = " ".join([f"stad{n % 8}", *(f"w{n}x{k}" for k in range(50))])
        return headline(
            n, accounts[n % 8], make_timestamp(days=-20 if n >= 8 else 0), text
        )

    outlets = [outlet(account, f"land{n}") for n, account in enumerate(accounts)]
    tables = {"headlines": [*map(make_post, range(800))], "outlets": outlets}
    predictions_df = queries.classify_headline_country(
        spark, write_dataset(spark, tmp_path, tables)
    )
    assert collect_sorted_tuples(predictions_df) == [
        (n, f"land{n}", f"land{n}") for n in range(8)
    ]


@pytest.fixture
def no_coefficients_on_the_driver(monkeypatch):
    original_collect = RDD.collect
    original_read = StoredFit.read
    driver_pid = os.getpid()

    def collect_with_size_check(rdd):
        result = original_collect(rdd)
        assert len(pickle.dumps(result)) < 20_000
        return result

    def read_on_executor_only(stored_fit):
        if os.getpid() == driver_pid:
            pytest.fail("read on the driver")
        return original_read(stored_fit)

    monkeypatch.setattr(RDD, "collect", collect_with_size_check)
    monkeypatch.setattr(StoredFit, "read", read_on_executor_only)


def test_countries_are_predicted_without_collecting_coefficients(
    wordy, no_coefficients_on_the_driver
):
    predictions_df = predict_country(fit_country_model(*wordy), *wordy)
    expected_listed = [
        (n, country, country) for n, country in enumerate(["noord", "zuid"] * 1000)
    ]
    assert sorted(predictions_df.collect()) == [
        (-2, None, "noord"),
        (-1, None, "zuid"),
        *expected_listed,
    ]


def test_predictions_from_stored_coefficients_match_spark_ml_pipeline(spark):
    df = examples(spark, lambda n: n.cast("string"))
    model = fit_classifier(
        df, Fitting(penalty=3.0, max_steps=3, max_driver_coefficients=0)
    )
    edge_cases = [
        (-1, [], ""),
        (-2, ["unseen"], ""),
        (-3, ["4:1", "4:2", "4:2", "2:1"], ""),
    ]
    df = df.union(spark.createDataFrame(edge_cases, df.schema))
    actual = collect_sorted_tuples(classify(model, df), "id", "predicted")
    assert actual == collect_sorted_tuples(model.transform(df), "id", "predicted")
    assert {predicted for _, predicted in actual} == {"0", "1", "2", "3"}


@pytest.fixture(scope="module")
def wordy_marks_dir(spark, tmp_path_factory):
    """Write a dataset of annotated headlines plus entity-free texts with 9,000 distinct words."""
    texts = [" ".join(f"w{n}x{k}" for k in range(60)) for n in range(150)]
    negative_examples = [
        {"example_id": 1000 + n, "held_out": False, "headline": text, "spans": []}
        for n, text in enumerate(texts)
    ]
    tables = {
        "annotated_headlines": generate_annotated_examples(400) + negative_examples,
        "gazetteer": NAMED_ENTITIES,
    }
    return write_dataset(spark, tmp_path_factory.mktemp("marks"), tables)


@pytest.fixture
def only_small_gradients_on_the_driver(monkeypatch):
    original_fit = LogisticRegression.fit

    def fit_with_size_check(estimator, df):
        assert df.first().features.size < 10_000
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_with_size_check)


def test_tagger_trains_on_large_vocabulary_without_collecting_large_gradients(
    spark, wordy_marks_dir, only_small_gradients_on_the_driver
):
    predictions = queries.train_entity_tagger(spark, wordy_marks_dir).collect()
    assert {example_id: [*map(tuple, spans)] for example_id, spans in predictions} == {
        row["example_id"]: [
            *map(itemgetter("start_pos", "end_pos", "label"), row["spans"])
        ]
        for row in generate_annotated_examples(400)
        if row["held_out"]
    }


def test_taggers_are_compared_without_collecting_large_gradients(
    spark, wordy_marks_dir, only_small_gradients_on_the_driver
):
    scores_df = queries.compare_taggers(spark, wordy_marks_dir).where("label = 'GPE'")
    f1 = dict(collect_sorted_tuples(scores_df, "tagger", "f1_score"))
    assert 0 < f1["gazetteer"] < 0.5 and f1["learned"] > 0.95


def test_taggers_are_compared_without_collecting_large_vocabulary(
    spark, wordy_marks_dir, monkeypatch
):
    original_fit = CountVectorizer.fit

    def fit_with_size_check(vectorizer, df):
        assert df.count() < 10_000
        return original_fit(vectorizer, df)

    monkeypatch.setattr(CountVectorizer, "fit", fit_with_size_check)
    scores_df = queries.compare_taggers(spark, wordy_marks_dir)
    assert (
        scores_df.where("tagger = 'learned' AND label = 'GPE'").first().f1_score > 0.95
    )


def test_tagger_trains_and_predicts_without_collecting_coefficients(
    spark, wordy_marks_dir, no_coefficients_on_the_driver
):
    predictions_df = queries.train_entity_tagger(spark, wordy_marks_dir)
    assert sorted(
        predictions_df.select("example_id", inline("spans")).collect()
    ) == sorted(
        (row["example_id"], span["start_pos"], span["end_pos"], span["label"])
        for row in generate_annotated_examples(400)
        if row["held_out"]
        for span in row["spans"]
    )


@pytest.fixture
def only_small_tables_on_the_driver(spark, monkeypatch):
    def add_size_check(collect_method):
        def collect_with_size_check(df):
            result = collect_method(df)
            assert len(result) < 1000
            return result

        return collect_with_size_check

    dataframe_cls = type(spark.range(0))
    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls, name, add_size_check(getattr(dataframe_cls, name))
        )


def test_tagger_trains_without_collecting_active_feature_indices(
    spark,
    wordy_marks_dir,
    only_small_tables_on_the_driver,
    no_coefficients_on_the_driver,
):
    predictions_df = queries.train_entity_tagger(spark, wordy_marks_dir)
    assert sorted(
        predictions_df.select("example_id", inline("spans")).collect()
    ) == sorted(
        (row["example_id"], span["start_pos"], span["end_pos"], span["label"])
        for row in generate_annotated_examples(400)
        if row["held_out"]
        for span in row["spans"]
    )


def test_blockwise_fit_supports_more_blocks_than_features(spark, monkeypatch):
    monkeypatch.setattr(linear, "MIN_ROWS_PER_TASK", 150)
    df = examples(spark, lambda n: n.cast("string"))
    df = df.withColumn("terms", array_intersect("terms", lit(["2:0"])))
    config = Fitting(penalty=3.0, max_steps=3)
    blockwise_model = fit_classifier(df, replace(config, max_driver_coefficients=0))
    expected = collect_model_outputs(fit_classifier(df, config), df, "rawPrediction")
    assert collect_model_outputs(blockwise_model, df, "rawPrediction") == pytest.approx(
        expected, abs=1e-7
    )
