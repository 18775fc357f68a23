"""End-to-end tests for the queries and the corpus pipeline."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from newsdesk.llm import pii, queries
from newsdesk.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from newsdesk.sources.dataset import read_table
from newsdesk.sql_definitions import load_definition
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)

QUERIES_WITH_SQL = [
    "warc_round_trip",
    "repeated_phrase_removal",
    "jaccard_components",
    "benchmark_matches",
]
QUERIES_WITHOUT_SQL = [
    "language_mixing_rates",
    "personal_data_spans",
    "token_file_round_trip",
    "line_rule_verdicts",
    "quality_scores",
]


def write_dataset(spark, output_dir, rows):
    tables = [
        (
            DOCUMENTS,
            [(*row, ["en", None][n % 2], None, None) for n, row in enumerate(rows)],
        ),
        (
            LABELS,
            [(doc_id, int(doc_id not in (32, 911, 912)), None) for doc_id, _ in rows],
        ),
        (PAGES, [(doc_id, None, text) for doc_id, text in rows]),
        (BENCHMARK, rows[25:]),
    ]
    for spec, table_rows in tables:
        df = add_conflicting_columns(spark.createDataFrame(table_rows, spec.ddl))
        df.coalesce(2).write.parquet(f"{output_dir}/{spec.name}.parquet")
    return str(output_dir)


def extract_chunks(sequences):
    """Count the chunks in packed sequences, keyed by ``(doc_id, start, length, ids_crc32)``."""
    chunk_counts = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, f"<u{row.id_bytes}")[: row.n_tokens].astype("<u4")
        for doc_id, start, chunk in zip(
            row.doc_ids, row.starts, np.split(ids, row.offsets[1:])
        ):
            chunk_counts[doc_id, start, len(chunk), zlib.crc32(chunk)] += 1
    return chunk_counts


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rows = (
        [(n, generate_text(n % 20, 60)) for n in range(30)]
        + [(32, "more " * 200)]
        + make_edge_case_rows()
    )
    return write_dataset(spark, tmp_path_factory.mktemp("odd"), rows)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_dataset(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), load_definition(name), data_dir
    )


@pytest.mark.parametrize("dataset", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_one_row_per_document_with_non_null_outputs(
    spark, request, name, dataset
):
    data_dir = request.getfixturevalue(dataset)
    output_rows = getattr(queries, name)(spark, data_dir).collect()
    input_rows = read_table(spark, data_dir, DOCUMENTS).select("doc_id").collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(
        row.doc_id for row in input_rows
    )
    assert all(None not in row[1:] for row in output_rows)


def test_quality_is_predicted_for_held_out_documents(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir)
    labeled_rows = scores.join(
        read_table(spark, sample_dir, LABELS), "doc_id"
    ).collect()
    for row in labeled_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    is_correct = [row.predicted == row.quality for row in labeled_rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_line_rules_agree_with_labels(spark, sample_dir):
    verdicts = queries.line_rule_verdicts(spark, sample_dir).filter("NOT base_failed")
    labeled_rows = verdicts.join(
        read_table(spark, sample_dir, LABELS), "doc_id"
    ).collect()
    assert sum(row.kept == row.quality for row in labeled_rows) >= 0.99 * len(
        labeled_rows
    )


def test_expected_token_shares_match_language_weights(spark, sample_dir):
    totals = Counter()
    for row in queries.language_mixing_rates(spark, sample_dir).collect():
        totals.update(
            {name: row.rate * row.n_tokens * p for name, p in row.posteriors.items()}
        )
    shares = {name: total / totals.total() for name, total in totals.items()}
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=2e-4)


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir, tmp_path):
    docs = add_conflicting_columns(read_table(spark, sample_dir, DOCUMENTS))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs.collect()
        assert name == "packing" or docs.dtypes == list(DOCUMENTS.columns.items())

    labels = read_table(spark, sample_dir, LABELS).collect()
    passed_ids = {row.doc_id for row in outputs["quality"]}
    assert sum(
        (row.doc_id in passed_ids) == row.quality for row in labels
    ) >= 0.99 * len(labels)
    n_texts = len({row.text for row in outputs["quality"]})
    assert len({row.text for row in outputs["near_duplicates"]}) == len(
        outputs["near_duplicates"]
    )
    assert (
        0.85 * n_texts
        < len(outputs["near_duplicates"])
        == len(outputs["personal_data"])
        < n_texts
    )
    assert any(pii.find_spans(row.text) for row in outputs["near_duplicates"])
    for row in outputs["personal_data"]:
        assert row.n_chars == len(row.text) and not pii.find_spans(row.text)
    word_counts = Counter(
        row.lang for row in outputs["mixing"] for _ in split_words(row.text)
    )
    shares = {
        name: n_words / word_counts.total() for name, n_words in word_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.05)
    spark.read.parquet(f"{tmp_path}/mixing").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    layout = queries.packed_pieces(spark, str(tmp_path))
    assert extract_chunks(outputs["packing"]) == collect_row_counts(
        layout, "doc_id", "start", "length", "ids_crc32"
    )


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, odd_dir, empty_dir):
    packed_doc_ids = {
        chunk[0]
        for chunk in extract_chunks(corpus_pipeline.run(spark, odd_dir).collect())
    }
    assert packed_doc_ids & set(range(30)) == set(range(20)) and not packed_doc_ids & {
        909,
        911,
    }
    assert not corpus_pipeline.run(spark, empty_dir).count()
