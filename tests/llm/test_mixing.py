import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from newsdesk.llm import mixing
from newsdesk.llm.domains import DomainClassifier
from tests.llm.corpus import documents, make_edge_case_rows, split_words

DOMAIN_ALPHABETS = {"north": "abcde", "south": "klmno", "east": "uvwxy"}
EXAMPLE_SCHEMA = "text string, domain string"
MEMBERSHIP_SCHEMA = "n_tokens long, posteriors array<double>"


def generate_domain_text(domain, seed, n_words=60):
    """Generate synthetic text from the domain's unique five-letter alphabet."""
    rng = random.Random(f"{domain}{seed}")
    return " ".join(
        "".join(rng.choices(DOMAIN_ALPHABETS[domain], k=4)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_domain_text(domain, -n), domain)
        for domain in DOMAIN_ALPHABETS
        for n in range(1, 40)
    ]
    rows += [(None, "north"), ("unlabelled", None), ("untargeted", "west"), rows[0]]
    return spark.createDataFrame(rows, EXAMPLE_SCHEMA)


def make_soft_memberships(spark, sharpness):
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 500, 600)
    posteriors = rng.dirichlet(np.r_[6, 2, 1] / sharpness, 600)
    rows = list(zip(tokens.tolist(), posteriors.tolist()))
    return spark.createDataFrame(rows, MEMBERSHIP_SCHEMA).coalesce(2).cache()


def test_bilingual_text_splits_posterior_between_domains(spark, examples):
    classifier = DomainClassifier.fit(
        examples, [*DOMAIN_ALPHABETS, "unseen"], max_examples=90
    )
    rows = [
        (1, generate_domain_text("east", 1)),
        (
            2,
            f"{generate_domain_text('north', 2, 200)} {generate_domain_text('south', 2, 200)}",
        ),
    ]
    posteriors = dict(
        documents(spark, rows).select("doc_id", classifier.posteriors("text")).collect()
    )
    assert classifier.domains == ("east", "north", "south")
    assert posteriors[1] == pytest.approx([1, 0, 0], abs=0.02)
    assert posteriors[2] == pytest.approx([0, 0.5, 0.5], abs=0.15)


@pytest.mark.parametrize("max_rate", [4, np.inf])
def test_rates_meet_targets_with_soft_memberships(spark, max_rate):
    memberships = make_soft_memberships(spark, sharpness=9)
    weights = {"a": 2, "b": 5, "c": 3}
    mixture = mixing.fit_mixture(
        memberships, ("a", "b", "c"), weights, 80_000, max_rate
    )
    rows = memberships.select("*", mixture.rate(col("posteriors"))).collect()
    tokens, posteriors, rates = map(np.array, zip(*rows))
    assert (rates * tokens) @ posteriors == pytest.approx(
        [16_000, 40_000, 24_000], abs=8.1
    )
    assert rates.min() == 0 and rates.max() <= max_rate
    assert len(mixture.steps) > 10


def test_rates_match_per_document_projected_gradient(spark):
    memberships = make_soft_memberships(spark, sharpness=9)
    targets = np.array([16_000, 40_000, 24_000])
    mixture = mixing.fit_mixture(
        memberships, ("a", "b", "c"), {"a": 2, "b": 5, "c": 3}, 80_000
    )
    rows = memberships.select("*", mixture.rate(col("posteriors"))).collect()
    tokens, posteriors, actual = map(np.array, zip(*rows))
    rates = np.full(len(tokens), targets.sum() / tokens.sum())
    while np.abs(errors := (rates * tokens) @ posteriors - targets).max() > 8:
        rates = np.maximum(rates - posteriors @ (errors / (tokens @ posteriors)), 0)
    assert actual == pytest.approx(rates, abs=1e-9)


def test_max_rate_reduces_total_tokens_and_preserves_weights(spark):
    rows = [(90, [1.0, 0.0]), (10, [0.0, 1.0])]
    memberships = spark.createDataFrame(rows, MEMBERSHIP_SCHEMA)
    with pytest.warns(RuntimeWarning, match="from 100 to 40 tokens"):
        mixture = mixing.fit_mixture(
            memberships, ("a", "b"), {"a": 1, "b": 1}, max_rate=2
        )
    assert mixture.expected == pytest.approx({"a": 20, "b": 20})


def test_max_rate_preserves_weights_with_soft_memberships(spark):
    memberships = make_soft_memberships(spark, sharpness=90)
    weights = {"a": 2, "b": 5, "c": 3}
    with pytest.warns(RuntimeWarning, match="lowers the mix"):
        mixture = mixing.fit_mixture(memberships, ("a", "b", "c"), weights, max_rate=2)
    rows = memberships.select("*", mixture.rate(col("posteriors"))).collect()
    tokens, posteriors, rates = map(np.array, zip(*rows))
    totals = (rates * tokens) @ posteriors
    assert totals / totals.sum() == pytest.approx([0.2, 0.5, 0.3], abs=3e-4)
    assert 2 - 1e-9 < rates.max() <= 2


def test_warns_on_infeasible_weights(spark):
    memberships = spark.createDataFrame([(100, [0.8, 0.2])], MEMBERSHIP_SCHEMA)
    with pytest.warns(RuntimeWarning, match="30 tokens off"):
        mixing.fit_mixture(memberships, ("a", "b"), {"a": 1, "b": 1})


def test_upsamples_rare_domain_to_target_share(spark):
    domains = ["north"] * 35 + ["south"] * 14 + ["east"]
    rows = [
        (n, generate_domain_text(domains[n % 50], n), domains[n % 50])
        for n in range(3000)
    ]
    docs = spark.createDataFrame(rows, f"doc_id long, {EXAMPLE_SCHEMA}")
    weights = {"north": 0.4, "south": 0.4, "east": 0.2}
    domain_counts = Counter(
        row.domain for row in mixing.mix_documents(docs, docs, weights).collect()
    )
    assert {name: n / len(rows) for name, n in domain_counts.items()} == pytest.approx(
        weights, abs=0.02
    )


def test_sampled_mix_matches_target_shares_and_preserves_columns(spark, examples):
    domains = ["north"] * 7 + ["south"] * 2 + ["east"]
    rows = [
        (n, generate_domain_text(domains[n % 10], n, 30 + n % 7)) for n in range(3000)
    ]
    docs = documents(spark, rows + [(None, None), (1, ""), rows[9]])
    mixed = mixing.mix_documents(
        docs, examples, {"north": 0.3, "south": 0.4, "east": 0.3}
    )
    assert mixed.columns == docs.columns
    initials = Counter(
        word[0] for row in mixed.collect() for word in split_words(row.text)
    )
    shares = [
        sum(map(initials.get, letters)) / initials.total()
        for letters in DOMAIN_ALPHABETS.values()
    ]
    assert shares == pytest.approx([0.3, 0.4, 0.3], abs=0.02)


def test_rows_are_unchanged_without_training_examples(spark):
    no_examples = spark.createDataFrame([], EXAMPLE_SCHEMA)
    mixed = mixing.mix_documents(
        documents(spark, make_edge_case_rows()), no_examples, {"north": 1}
    )
    assert Counter(mixed.select("doc_id", "text").collect()) == Counter(
        make_edge_case_rows()
    )


def test_classifier_learns_domain_from_identical_examples(spark):
    rows = [(generate_domain_text("north", 0), "north")] * 500 + [
        (generate_domain_text("east", n), "east") for n in range(500)
    ]
    classifier = DomainClassifier.fit(
        spark.createDataFrame(rows, EXAMPLE_SCHEMA), DOMAIN_ALPHABETS, 20
    )
    docs = documents(spark, [(1, generate_domain_text("north", 1))])
    assert docs.select(classifier.posteriors("text")).first()[0][1] > 0.8


def test_empty_input_returns_no_rows(spark, examples):
    assert not mixing.mix_documents(
        documents(spark, []), examples, {"north": 1}
    ).count()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mixing.fit_mixture(spark.range(0), ("a", "b"), {"a": 2, "b": -1})
