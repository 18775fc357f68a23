"""Tests for batch inference with trained models. All headlines and names are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrays_zip, inline, transform, xxhash64

from newsdesk.models.linear import Fitting, fit_classifier
from newsdesk.models.scoring import Scorer
from newsdesk.models.tagger import NameTagger
from newsdesk.operators.tokens import tokenize_to_arrays, tokenize_to_rows
from newsdesk.schemas import ANNOTATED_HEADLINES
from tests.rows import (
    make_df,
    generate_annotated_examples,
    table,
    collect_sorted_tuples,
)


def test_tagging_avoids_window_sort_and_handles_texts_spanning_batches(
    spark, configure, capsys
):
    tagger = NameTagger.fit(
        make_df(spark, ANNOTATED_HEADLINES, generate_annotated_examples(200))
    )
    cases = [
        ("Brand in Zwaldam geblust", [(9, 16, "GPE", "Zwaldam")]),
        (
            "Volgens Balo de Stumans: geen nieuws",
            [(8, 23, "PERSON", "Balo de Stumans")],
        ),
        ("😀 Gent viert feest", [(2, 6, "GPE", "Gent")]),
        (" ", []),
        (None, []),
    ] * 12
    texts = table(
        spark, "id int, headline string", [(n, case[0]) for n, case in enumerate(cases)]
    )
    for batch_size in (1, 5, 10_000):
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)})
        actual = [
            [*map(tuple, row.entities)]
            for row in tagger.tag(texts).orderBy("id").collect()
        ]
        assert actual == [entities for _, entities in cases]
    tagger.tag(texts).explain()
    assert "Window" not in capsys.readouterr().out


def test_batch_scores_match_model_including_repeated_and_unknown_terms(spark):
    training_rows = [(["a", "b"], "x"), (["b", "c", "c"], "y"), (["d"], "z"), ([], "x")]
    examples = table(spark, "terms array<string>, target string", training_rows)
    model = fit_classifier(examples, Fitting(penalty=1, n_slots=7))
    input_df = examples.union(
        table(spark, "terms array<string>, target string", [([*"aefghij"], "")])
    )
    hashes = transform("terms", lambda term: xxhash64(term))
    scorer = Scorer.of(spark, model)
    scored = model.transform(input_df).select(
        hashes, "rawPrediction", "predicted", scorer.best_target(hashes)
    )
    hash_lists, expected_scores, expected_targets, actual_targets = zip(
        *scored.collect()
    )
    assert scorer.scores(pa.array(hash_lists)) == pytest.approx(
        np.array(expected_scores)
    )
    assert actual_targets == expected_targets


def test_array_and_row_tokenizers_return_same_tokens_and_offsets(spark):
    lines = ["  😀 Sint-Jan: é1 ", "", None, "a\t\tb", "woord " * 300]
    texts = table(spark, "id int, headline string", [*enumerate(lines)])
    exploded = tokenize_to_arrays(texts, ["id"]).select(
        "id", inline(arrays_zip("ends", "tokens"))
    )
    assert collect_sorted_tuples(exploded) == collect_sorted_tuples(
        tokenize_to_rows(texts, ["id"]), "id", "end_pos", "token"
    )
