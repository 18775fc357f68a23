"""Test that every operator fully processes a synthetic document larger than a shard."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max

from newsdesk.llm import queries
from newsdesk.llm.shards import SHARD_BYTES
from newsdesk.llm.tables import DOCUMENTS
from newsdesk.llm.winnowing import fingerprint_documents
from newsdesk.sources.dataset import read_table
from tests.llm.corpus import generate_text
from tests.llm.test_queries import write_dataset

N_WORDS = 90_000
ENDING = f"{generate_text('ending', 19)} jo@example.org"
LONG_TEXT = " ".join([*(f"{n:047x}" for n in range(N_WORDS - 20)), ENDING])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    assert len(LONG_TEXT) > SHARD_BYTES
    rows = [(1, ENDING), (2, LONG_TEXT), (32, "more " * 200)]
    return write_dataset(spark, tmp_path_factory.mktemp("long"), rows)


@pytest.mark.parametrize(
    ("name", "expression", "expected"),
    [
        ("language_mixing_rates", "n_tokens", N_WORDS),
        (
            "personal_data_spans",
            f"endswith(spans, 'email:{len(LONG_TEXT) - 14}:{len(LONG_TEXT)}')",
            True,
        ),
        ("token_file_round_trip", f"n_tokens > 3 * {N_WORDS}", True),
        ("line_rule_verdicts", "n_words", N_WORDS),
        (
            "warc_round_trip",
            "payload_digest",
            hashlib.sha256(LONG_TEXT.encode()).hexdigest(),
        ),
        ("quality_scores", "score BETWEEN 0 AND 1", True),
        ("repeated_phrase_removal", "n_words - n_removed", N_WORDS - 20),
        ("packed_pieces", "sum(length) = max(doc_tokens) AND count(*) > 60", True),
        ("jaccard_components", "n_shingles", N_WORDS - 4),
    ],
)
def test_query_processes_entire_document(spark, data_dir, name, expression, expected):
    result = getattr(queries, name)(spark, data_dir)
    assert result.filter(result[0] == 2).selectExpr(expression).collect() == [
        (expected,)
    ]


def test_fingerprint_includes_hash_from_last_window(spark, data_dir):
    fingerprints = fingerprint_documents(read_table(spark, data_dir, DOCUMENTS))
    assert (
        fingerprints.agg(F.max(array_max("fingerprint.position"))).first()[0]
        >= N_WORDS - 8
    )
