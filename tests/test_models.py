"""Evaluate the models on held-out data. Headlines and names generated here are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, translate, when

from newsdesk.models import queries
from newsdesk.models.headlines import fit_likes_model
from newsdesk.models.lemmas import add_lemmas, learn_lemma_rules
from newsdesk.models.linear import Fitting, fit_classifier
from newsdesk.models.tagger import NameTagger
from newsdesk.models.topics import NO_TOPIC, TopicModel
from newsdesk.models.viterbi import viterbi_decode
from newsdesk.operators.lookup import Lookup
from newsdesk.schemas import ANNOTATED_HEADLINES, ENTITY_LABELS, HEADLINES
from tests.awkward import write_dataset
from tests.compare import run_sql
from tests.rows import (
    NAMED_ENTITIES,
    make_timestamp,
    evaluate,
    make_df,
    headline,
    generate_annotated_examples,
    outlet,
    collect_dicts,
    table,
    collect_sorted_tuples,
)

EDGE_CASE_TEXTS = ["", " ", "😀", "!?", "woord " * 3000]
TOPIC_WORDS = {
    "noord": ["storm", "regen", "dijk", "hagel", "vorst"],
    "zuid": ["beker", "finale", "sprint", "trainer", "titel"],
}


@pytest.fixture(scope="module")
def posts():
    """Generate posts with per-country topics, where a photo multiplies the account's base likes."""
    rng = random.Random(1)

    def make_post(n):
        account, country, likes = rng.choice(
            [("krant", "noord", 10), ("tv", "zuid", 100), ("unlisted", "zuid", 30)]
        )
        media, multiplier = rng.choice([("null", 1), ('[{"type": "photo"}]', 6)])
        text = " ".join(rng.sample(TOPIC_WORDS[country], 3))
        date = make_timestamp(days=-20 if n % 4 else 0)
        likes = round(likes * multiplier * rng.uniform(0.8, 1.2))
        return headline(n, account, date, text, media=media, likes=likes)

    edge_cases = [
        headline(
            -n, "new", text=text, media="{", persons=[None], places=None, likes=likes
        )
        for n, (text, likes) in enumerate(
            zip(EDGE_CASE_TEXTS, [None, -1, 0, 2**31 - 1, 5]), start=1
        )
    ]
    return [
        *map(make_post, range(800)),
        *edge_cases,
        headline(-9, "krant", text="Brand in Zwaldam geblust"),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, posts):
    tables = {
        "headlines": posts,
        "outlets": [outlet("krant", "noord"), outlet("tv", "zuid")],
        "annotated_headlines": generate_annotated_examples(400),
        "gazetteer": NAMED_ENTITIES,
    }
    return write_dataset(spark, tmp_path_factory.mktemp("models"), tables)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def compute_held_out_f1(spark, data_dir):
    held_out = run_sql("FROM annotated_headlines WHERE held_out", data_dir).to_pylist()
    unannotated_ids = {row["example_id"] for row in held_out if row["spans"] is None}

    def extract_spans(rows):
        return {
            (row["example_id"], span["start_pos"], span["end_pos"], span["label"])
            for row in rows
            if row["example_id"] not in unannotated_ids
            for span in row["spans"]
            if span["label"] in ENTITY_LABELS.values()
        }

    predictions = collect_dicts(queries.train_entity_tagger(spark, data_dir))
    assert len(predictions) == len(held_out)
    predicted_spans = extract_spans(predictions)
    gold_spans = extract_spans(held_out)
    return (
        2 * len(predicted_spans & gold_spans) / (len(predicted_spans) + len(gold_spans))
    )


def decoded(spark, sequences, *model_args):
    return evaluate(
        spark,
        lambda emissions: viterbi_decode(emissions, *model_args),
        sequences,
        "array<array<double>>",
    )


@pytest.mark.parametrize("n_states", [2, 3])
def test_viterbi_matches_brute_force_including_ties(spark, n_states):
    rng = random.Random(n_states)
    states = range(n_states)

    def generate_scores():
        return [float(rng.randint(-3, 3)) for _ in states]

    def brute_force_decode(emissions):
        def score_path(path):
            steps = zip([1, *path], path, emissions)
            return sum(
                transitions[prev_state][state] + scores[state]
                for prev_state, state, scores in steps
            )

        return list(
            max(
                product(states, repeat=len(emissions)),
                key=lambda path: (score_path(path), path),
            )
        )

    transitions = [generate_scores() for _ in states]
    transitions[1][0] = -math.inf
    sequences = [[generate_scores() for _ in range(n % 8)] for n in range(160)]
    assert decoded(spark, sequences, transitions, 1) == [
        *map(brute_force_decode, sequences)
    ]


def test_viterbi_selects_low_scoring_begin_tag_before_confident_inside_tag(spark):
    begin, inside, outside = range(3)
    transitions = [[0.0] * 3, [0.0] * 3, [0.0, -math.inf, 0.0]]
    emissions = [[0.0, -9.0, 0.5], [-5.0, 0.0, -5.0], [-9.0, -9.0, 0.0]] * 2000
    assert decoded(spark, [emissions], transitions, outside) == [
        [begin, inside, outside] * 2000
    ]


def test_tagger_generalizes_to_unseen_entities(spark, data_dir):
    assert compute_held_out_f1(spark, data_dir) > 0.95


def test_tagger_tolerates_label_noise_in_sample_data(spark, sample_dir):
    assert compute_held_out_f1(spark, sample_dir) > 0.9


def test_trained_tagger_outperforms_incomplete_gazetteer(spark, data_dir):
    scores = collect_dicts(queries.compare_taggers(spark, data_dir))
    assert len(scores) == 14
    f1 = {row["tagger"]: row["f1_score"] for row in scores if row["label"] == "GPE"}
    assert 0 < f1["gazetteer"] < 0.5 and f1["learned"] > 0.95


def test_saved_tagger_populates_entity_columns_without_retraining(
    spark, data_dir, posts, tmp_path, monkeypatch
):
    tagger = NameTagger.fit(
        make_df(spark, ANNOTATED_HEADLINES, generate_annotated_examples(200))
    )
    tagger.save(str(tmp_path))
    assert NameTagger.load(spark, str(tmp_path)).transitions == tagger.transitions
    monkeypatch.delattr(NameTagger, "fit")
    tagged = queries.tag_entities_with_model(spark, data_dir, str(tmp_path))
    locations = dict(collect_sorted_tuples(tagged, "id", "locations"))
    assert len(locations) == len(posts)
    assert (locations[-9], locations[-1]) == (["Zwaldam"], [])


def test_default_tagger_recovers_stored_lemmas_for_all_entity_types(spark, sample_dir):
    tagged = collect_dicts(queries.tag_entities_with_model(spark, sample_dir))
    stored = run_sql("FROM headlines", sample_dir).to_pylist()
    for entity_type in ENTITY_LABELS:
        predicted = {(row["id"], lemma) for row in tagged for lemma in row[entity_type]}
        expected = {
            (row["id"], lemma)
            for row in stored
            for lemma in row[entity_type] or []
            if lemma
        }
        assert all(lemma for _, lemma in predicted)
        assert (
            2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.6
        ), entity_type


def test_tagger_with_empty_training_set_returns_no_entities(spark):
    tagger = NameTagger.fit(make_df(spark, ANNOTATED_HEADLINES, []))
    texts = table(spark, "id int, headline string", [(1, "Gent"), (2, None)])
    assert collect_sorted_tuples(tagger.tag(texts), "id", "entities") == [
        (1, []),
        (2, []),
    ]


def test_lemma_rules_use_majority_vote_and_shared_suffixes(spark):
    annotations = [
        ("NORP", f"{stem}ezen", f"{stem}ees") for stem in ("Chin", "Malt", "Sudan")
    ]
    annotations += [("GPE", "A'dam", "Amsterdam")] * 2 + [
        ("GPE", "A'dam", "Adam"),
        ("GPE", "Ee", None),
    ]
    annotations += [("GPE", "Ee", "")]
    rules = learn_lemma_rules(
        table(spark, "label string, surface string, lemma string", annotations)
    )
    expected = [
        ("GPE", "A'dam", "Amsterdam"),
        ("GPE", "Ee", "Ee"),
        ("GPE", "Nepalezen", "Nepalezen"),
        ("NORP", "Nepalezen", "Nepalees"),
    ]
    mentions = table(
        spark, "label string, surface string", [row[:2] for row in expected]
    )
    assert collect_sorted_tuples(add_lemmas(mentions, Lookup.of(rules))) == expected


def test_classifier_learns_singleton_terms_in_large_vocabulary(spark):
    examples = spark.range(30_000).select(
        array(F.hex("id")).alias("terms"),
        (col("id") % 3).cast("string").alias("target"),
    )
    predictions = fit_classifier(examples, Fitting(penalty=1)).transform(examples)
    counts_by_slot = predictions.groupBy("slots").agg(
        count("*"), count_if(expr("predicted = target"))
    )
    collision_free_results = [
        n_correct for _, n_terms, n_correct in counts_by_slot.collect() if n_terms == 1
    ]
    assert len(collision_free_results) > 29_000 and all(collision_free_results)


def test_fit_logs_non_convergence_at_max_steps(spark, posts, caplog):
    fit_likes_model(make_df(spark, HEADLINES, posts), Fitting(penalty=1, max_steps=2))
    assert "did not converge in 2 steps" in caplog.text


def test_likes_model_outperforms_account_mean_on_sample_data(spark, sample_dir):
    baseline_sql = """
        WITH earlier AS (
            SELECT account, ln(1 + likes::DOUBLE) AS target
            FROM headlines WHERE date < '2024-04-01' AND likes >= 0)
        SELECT id, coalesce((SELECT avg(target) FROM earlier WHERE account = headlines.account),
                            (SELECT avg(target) FROM earlier)) AS usual
        FROM headlines
    """
    baseline_by_id = dict(zip(*run_sql(baseline_sql, sample_dir).to_pydict().values()))
    rows = queries.predict_headline_likes(spark, sample_dir).dropna().collect()
    ids, actual, predicted = zip(*rows)
    assert math.dist(actual, predicted) < 0.9 * math.dist(
        actual, [baseline_by_id[id] for id in ids]
    )


def test_country_classifier_outperforms_majority_class_on_sample_data(
    spark, sample_dir
):
    rows = queries.classify_headline_country(spark, sample_dir).dropna().collect()
    n_correct = sum(row.country == row.predicted_country for row in rows)
    assert n_correct > max(Counter(row.country for row in rows).values()) + 0.1 * len(
        rows
    )


def test_likes_model_outperforms_account_mean_on_synthetic_data(spark, data_dir, posts):
    train_targets = defaultdict(list)
    for post in posts:
        if post["date"] < queries.TRAINING_END:
            train_targets[post["account"]].append(math.log1p(post["likes"]))
    held_out = {
        post["id"]: post for post in posts if post["date"] >= queries.TRAINING_END
    }

    predictions = {
        row["id"]: row
        for row in collect_dicts(queries.predict_headline_likes(spark, data_dir))
    }
    assert predictions.keys() == held_out.keys()
    assert all(math.isfinite(row["predicted"]) for row in predictions.values())
    assert [predictions[id]["actual"] for id in (-1, -2, -3)] == [None, None, 0]
    regular_rows = [row for id, row in predictions.items() if id >= 0]
    actual = [row["actual"] for row in regular_rows]
    baseline = [
        fmean(train_targets[held_out[row["id"]]["account"]]) for row in regular_rows
    ]
    assert (
        math.dist(actual, [row["predicted"] for row in regular_rows])
        < math.dist(actual, baseline) / 3
    )


def test_country_is_predicted_from_content_alone(spark, data_dir):
    predictions = collect_dicts(queries.classify_headline_country(spark, data_dir))
    assert {row["predicted_country"] for row in predictions} == set(TOPIC_WORDS)
    labelled_rows = [row for row in predictions if row["country"]]
    assert (
        fmean(row["country"] == row["predicted_country"] for row in labelled_rows)
        > 0.95
    )


def test_unlisted_account_country_is_inferred_from_headlines(spark, data_dir, posts):
    post_counts = Counter(post["account"] for post in posts)
    new_row, unlisted_row = collect_sorted_tuples(
        queries.place_unlisted_accounts(spark, data_dir)
    )
    assert unlisted_row == ("unlisted", "zuid", post_counts["unlisted"], 1.0)
    assert (new_row[0], new_row[2]) == ("new", post_counts["new"])


def test_topic_model_separates_topics_and_counts_every_headline(spark, posts):
    headlines = make_df(spark, HEADLINES, posts).coalesce(2)
    model = TopicModel.fit(headlines, max_topics=2, stock_word_share=1)
    assert {frozenset(words.split()) for words in model.top_words(headlines, 5)} == set(
        map(frozenset, TOPIC_WORDS.values())
    )
    topic_mix = model.weekly_mix(headlines)
    assert topic_mix.agg(F.sum("n_headlines")).first()[0] == len(posts)
    assert collect_sorted_tuples(topic_mix.filter("account = 'tv'"), "share") == [
        (1.0,),
        (1.0,),
    ]
    no_topic_row, (_, rare_word_share) = collect_sorted_tuples(
        topic_mix.filter("account = 'new'"), "topic_no", "share"
    )
    assert no_topic_row == (NO_TOPIC, 0.8) and rare_word_share == 0.2


def test_topics_are_assigned_to_rare_words_and_caseless_scripts(spark):
    word = translate((col("id") + 100).cast("string"), "0123456789", "abcdefghij")
    texts = spark.range(25_000).withColumn("headline", when(col("id") > 0, word))
    texts = texts.fillna("東京")
    model = TopicModel.fit(texts, max_topics=2)
    assert model.assign(texts).filter(col("topic_no") == NO_TOPIC).isEmpty()
