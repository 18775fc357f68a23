"""A named entity tagger trained on annotated headlines, not limited to gazetteer entries.

Tagging has three steps. One classifier scores each token's BIO tags (begin, inside, outside).
Viterbi decoding then finds the best tag sequence for the whole text, and a second classifier
labels each resulting span. Both classifiers use the words, suffixes and word shapes (such as
``Xx`` for a capitalised word) of the tokens and their neighbours.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    inline,
    lag,
    lit,
    lower,
    ltrim,
    posexplode,
    right,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from newsdesk.models.lemmas import add_lemmas, learn_lemma_rules
from newsdesk.models.linear import Fitting, feature, fit_classifier
from newsdesk.models.scoring import Scorer
from newsdesk.models.viterbi import decode
from newsdesk.operators.lookup import Lookup, hint_shuffle_join
from newsdesk.operators.staging import materialize
from newsdesk.operators.tokens import tokenize_to_arrays
from newsdesk.schemas import ENTITY_LABELS
from newsdesk.sources.files import FileSystem

BOUNDARY_FIT_CONFIG = Fitting(penalty=3.0)
LABEL_FIT_CONFIG = Fitting(penalty=1.0)
# Token scores already reflect neighbouring tokens, so transition scores are down-weighted.
TRANSITION_WEIGHT = 0.5

BIO_TAGS = _BEGIN, _INSIDE, _OUTSIDE = ["begin", "inside", "outside"]
_SPAN_CONTEXT = ("word", "shape", "word_before_1", "word_before_2", "word_after_1")


@dataclass(frozen=True)
class NameTagger:
    boundaries: PipelineModel
    transitions: list[list[float]]
    labels: PipelineModel
    lemma_rules: Lookup

    @classmethod
    def fit(cls, annotated: DataFrame) -> NameTagger:
        """Train on all annotated examples, skipping spans with unknown labels or bad offsets."""
        key_cols = ["example_id"]
        examples = annotated.filter(col("spans").isNotNull())
        annotated_spans = _get_valid_annotations(examples)
        tokens = materialize(
            _label_tokens(_build_token_features(examples, key_cols), annotated_spans)
        )
        boundary_model = fit_classifier(
            tokens.withColumns({"terms": _token_terms(), "target": col("role")}),
            BOUNDARY_FIT_CONFIG,
        )
        spans = _group_tokens_into_spans(
            tokens, key_cols, F.min("label").alias("target")
        )
        label_model = fit_classifier(
            spans.withColumn("terms", _span_terms()), LABEL_FIT_CONFIG
        )
        prev_tag = lag("role", 1, _OUTSIDE).over(
            Window.partitionBy(*key_cols).orderBy("pos")
        )
        transition_counts = (
            tokens.select(prev_tag.alias("before"), "role")
            .groupBy("before", "role")
            .count()
        )
        lemma_rules = Lookup.of(learn_lemma_rules(annotated_spans))
        return cls(
            boundary_model,
            _compute_transition_scores(transition_counts.collect()),
            label_model,
            lemma_rules,
        )

    def tag(self, df: DataFrame, key_cols: Sequence[str] = ("id",)) -> DataFrame:
        """Add the ``entities`` found in ``headline``. ``key_cols`` must uniquely identify a row.

        Entities are non-overlapping ``start_pos, end_pos, label, lemma`` structs in text order.
        """
        label_scorer = Scorer.of(df.sparkSession, self.labels)
        labelled_spans = self._find_spans(df, key_cols).select(
            *key_cols,
            element_at("members", 1)["start_pos"].alias("start_pos"),
            element_at("members", -1)["end_pos"].alias("end_pos"),
            label_scorer.best_target(_span_terms(xxhash64)).alias("label"),
            ltrim(array_join("members.text", "")).alias("surface"),
        )
        entities = add_lemmas(labelled_spans, self.lemma_rules)
        entity = struct("start_pos", "end_pos", "label", "lemma")
        entities_by_key = entities.groupBy(*key_cols).agg(
            sort_array(collect_list(entity)).alias("entities")
        )
        joined = df.join(hint_shuffle_join(entities_by_key), list(key_cols), "left")
        return joined.withColumn("entities", coalesce("entities", array()))

    def save(self, model_dir: str) -> None:
        """Save the tagger to a new directory."""
        self.boundaries.save(f"{model_dir}/boundaries")
        self.labels.save(f"{model_dir}/labels")
        self.lemma_rules.rows.write.parquet(f"{model_dir}/lemma_rules")
        fs = FileSystem(self.lemma_rules.rows.sparkSession, model_dir)
        fs.write_lines(f"{model_dir}/transitions", map(json.dumps, self.transitions))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NameTagger:
        """Load a tagger. If no transitions were saved, the defaults only forbid outside-to-inside."""
        fs = FileSystem(spark, model_dir)
        path = f"{model_dir}/transitions"
        return cls(
            PipelineModel.load(f"{model_dir}/boundaries"),
            (
                [*map(json.loads, fs.lines(path))]
                if fs.exists(path)
                else _compute_transition_scores([])
            ),
            PipelineModel.load(f"{model_dir}/labels"),
            Lookup.of(spark.read.parquet(f"{model_dir}/lemma_rules")),
        )

    def _find_spans(self, texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return each entity's key and ``members``. Explodes, scores and decodes in one pass."""
        boundary_scorer = Scorer.of(texts.sparkSession, self.boundaries, BIO_TAGS)
        tokens = _build_token_features(texts, key_cols).select(
            *key_cols,
            "pos",
            _span_member_struct().alias("member"),
            _token_terms(xxhash64).alias("hashes"),
        )
        schema = tokens.select(*key_cols, array("member").alias("members")).schema
        return tokens.mapInArrow(
            partial(_decode_spans, boundary_scorer, self.transitions), schema
        )


def _decode_spans(
    scorer: Scorer, transitions: list[list[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each text's BIO tag sequence and group its tokens into entity spans."""
    inside = BIO_TAGS.index(_INSIDE)
    outside = BIO_TAGS.index(_OUTSIDE)
    for tokens in _align_batches_to_texts(batches):
        *key_arrays, pos, member, hashes = tokens.columns
        is_first = pos.to_numpy() == 0
        lengths = np.diff(np.flatnonzero(is_first), append=len(tokens))
        tags = decode(scorer.scores(hashes), lengths, transitions, outside)
        is_continuation = (tags == inside) & (np.roll(tags, 1) != outside) & ~is_first
        entity_indices = np.flatnonzero(tags != outside)
        span_starts = np.flatnonzero(~is_continuation[entity_indices])
        offsets = pa.array(np.append(span_starts, len(entity_indices)), pa.int32())
        members = pa.ListArray.from_arrays(offsets, member.take(entity_indices))
        yield pa.record_batch(
            [
                *(column.take(entity_indices[span_starts]) for column in key_arrays),
                members,
            ],
            [*tokens.schema.names[: len(key_arrays)], "members"],
        )


def _align_batches_to_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch tokens so that no text is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        if len(text_starts := np.flatnonzero(batch["pos"].to_numpy() == 0)):
            if len(
                complete_batch := pa.concat_batches(
                    [*buffer, batch.slice(0, text_starts[-1])]
                )
            ):
                yield complete_batch
            buffer, batch = [], batch.slice(text_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_transition_scores(
    transition_counts: Sequence[tuple[str, str, int]],
) -> list[list[float]]:
    """Compute the weighted pointwise mutual information of each pair of consecutive BIO tags."""
    counts = np.ones((len(BIO_TAGS), len(BIO_TAGS)))
    for prev_tag, tag, count in transition_counts:
        counts[BIO_TAGS.index(prev_tag), BIO_TAGS.index(tag)] += count
    expected_counts = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    scores = TRANSITION_WEIGHT * np.log(counts / expected_counts)
    scores[BIO_TAGS.index(_OUTSIDE), BIO_TAGS.index(_INSIDE)] = -np.inf
    return scores.tolist()


def _get_valid_annotations(examples: DataFrame) -> DataFrame:
    """Return ``example_id, start_pos, end_pos, label, lemma, surface`` for valid annotations."""
    start, end = col("start_pos"), col("end_pos")
    return (
        examples.select("example_id", "headline", inline("spans"))
        .filter(col("label").isin(*ENTITY_LABELS.values()))
        .filter((start >= 0) & (start < end) & (end <= F.length("headline")))
        .withColumn("surface", col("headline").substr(start + 1, end - start))
        .drop("headline")
    )


def _label_tokens(tokens: DataFrame, annotated_spans: DataFrame) -> DataFrame:
    """Add each token's BIO tag (``role``) and ``label``. If spans overlap, use the earliest."""
    spans_by_offset = (
        annotated_spans.select(
            "example_id",
            struct(col("start_pos").alias("start"), "label").alias("mark"),
            explode(sequence("start_pos", col("end_pos") - 1)).alias("start_pos"),
        )
        .groupBy("example_id", "start_pos")
        .agg(F.min("mark").alias("mark"))
    )
    is_continuation = col("mark") == lag("mark").over(
        Window.partitionBy("example_id").orderBy("pos")
    )
    tag = (
        when(col("mark").isNull(), _OUTSIDE)
        .when(is_continuation, _INSIDE)
        .otherwise(_BEGIN)
    )
    joined = tokens.join(
        hint_shuffle_join(spans_by_offset), ["example_id", "start_pos"], "left"
    )
    return joined.select(*tokens.columns, tag.alias("role"), "mark.label")


def _build_token_features(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per token, with ``word`` and ``shape`` for it and two tokens on each side."""

    def get_leading_space(token: Column, pos: Column) -> Column:
        return when((pos > 0) & (token == col("pieces")[pos]), "").otherwise(" ")

    def pad(values: Column) -> Column:
        return concat(lit(["", ""]), values, lit(["", ""]))

    shapes = zip_with(
        "spaces", "tokens", lambda space, token: concat(space, _token_shape(token))
    )
    tokenized = (
        tokenize_to_arrays(texts, key_cols)
        .withColumn("spaces", transform("tokens", get_leading_space))
        .withColumn("words", pad(transform("tokens", lambda token: lower(token))))
        .withColumn("shapes", pad(shapes))
    )
    context_cols = [
        F.slice(f"{column}s", start, size("tokens")).alias(f"{column}{suffix}")
        for column in ("word", "shape")
        for start, suffix in enumerate(
            ["_before_2", "_before_1", "", "_after_1", "_after_2"], 1
        )
    ]
    aliases = {"tokens": "token", "spaces": "space", "ends": "end_pos"}
    token_structs = arrays_zip(
        *[col(name).alias(alias) for name, alias in aliases.items()], *context_cols
    )
    return (
        tokenized.select(*key_cols, posexplode(token_structs).alias("pos", "described"))
        .select(*key_cols, "pos", "described.*")
        .withColumn("start_pos", col("end_pos") - F.length("token"))
    )


def _token_shape(token: Column) -> Column:
    return (
        when(token.rlike(r"\A\p{Ll}"), "x")
        .when(token.rlike(r"\A\p{Lu}\z"), "X")
        .when(token.rlike(r"\A\p{Lu}\P{Ll}+\z"), "XX")
        .when(token.rlike(r"\A\p{Lu}"), "Xx")
        .when(token.rlike(r"\A\p{N}"), "9")
        .otherwise(token)
    )


def _token_terms(encode: Callable[[Column], Column] = lambda term: term) -> Column:
    feature_templates = [
        ["word"],
        ["word_before_1"],
        ["word_before_2"],
        ["word_after_1"],
        ["word_after_2"],
        ["word_before_1", "word"],
        ["word", "word_after_1"],
        ["word_before_2", "word_before_1", "shape"],
        ["word_before_1", "shape"],
        ["shape", "word_after_1"],
        ["shape"],
        ["shape_before_1", "shape"],
        ["shape", "shape_after_1"],
        ["shape_before_2", "word_before_1", "shape"],
        ["shape_before_1", "word", "shape_after_1"],
    ]
    terms = [
        *[feature("+".join(columns), *columns) for columns in feature_templates],
        *[feature("ending", _suffix("word", length)) for length in (2, 3, 4)],
        feature("ending_before", _suffix("word_before_1")),
        feature("ending_after", _suffix("word_after_1")),
        feature("ending_before+word", _suffix("word_before_1"), "word"),
        feature("word+ending_after", "word", _suffix("word_after_1")),
        feature("word_before+ending", "word_before_1", _suffix("word")),
        feature("two_before", _suffix("word_before_2"), "word_before_1"),
    ]
    return array(*map(encode, terms))


def _span_member_struct() -> Column:
    """Build the struct stored for each token of a span. These structs sort in text order."""
    text = concat("space", "token").alias("text")
    return struct("start_pos", "end_pos", text, *_SPAN_CONTEXT)


def _group_tokens_into_spans(
    tokens: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group tokens into spans using their BIO tags (``role``), collecting them as ``members``."""
    window = Window.partitionBy(*key_cols).orderBy("pos")
    span_no = count_if(col("role") != _INSIDE).over(window)
    return (
        tokens.withColumn("span_no", span_no)
        .filter(col("role") != _OUTSIDE)
        .groupBy(*key_cols, "span_no")
        .agg(
            sort_array(collect_list(_span_member_struct())).alias("members"),
            *extra_aggs,
        )
    )


def _span_terms(encode: Callable[[Column], Column] = lambda term: term) -> Column:
    """Build the feature terms used to predict a span's label."""
    first = element_at("members", 1)
    last = element_at("members", -1)
    terms = [
        feature("words", "members.word"),
        feature("shapes", "members.shape"),
        feature("first", first["word"]),
        feature("before", first["word_before_1"]),
        feature("two_before", first["word_before_2"], first["word_before_1"]),
        feature("after", last["word_after_1"]),
        *[
            feature("first_ending", _suffix(first["word"], length))
            for length in (2, 3, 4)
        ],
        *[
            feature("last_ending", _suffix(last["word"], length))
            for length in (1, 2, 3, 4, 5)
        ],
    ]
    word_terms = transform("members.word", lambda word: encode(feature("word", word)))
    return concat(array(*map(encode, terms)), word_terms)


def _suffix(word: Column | str, length: int = 3) -> Column:
    return right(word, lit(length))
