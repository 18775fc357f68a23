"""Queries that run each operator over a full dataset table, replacing large outputs with hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    map_from_arrays,
    sha2,
    size,
    transform,
)

from newsdesk.llm import mixing, packing, pii, quality, token_files, warc
from newsdesk.llm.domains import DomainClassifier
from newsdesk.llm.embedding_dedup import find_near_duplicate_vectors
from newsdesk.llm.jaccard_join import near_duplicate_components
from newsdesk.llm.lexical_search import StratifiedIndex, write_index
from newsdesk.llm.line_rules import LineRules
from newsdesk.llm.neighbours import with_next_document
from newsdesk.llm.periodic_runs import collapse_runs, most_repeated_run
from newsdesk.llm.repeated_phrases import remove_repeated_phrases
from newsdesk.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from newsdesk.llm.tokenizing import tokenizer_file
from newsdesk.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from newsdesk.operators.staging import materialize
from newsdesk.session import new_work_folder_path
from newsdesk.sources.dataset import read_table, repartition_small_input

# Target fraction of tokens for each language in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def language_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target token share."""
    docs = _read_documents(spark, data_dir)
    classifier = DomainClassifier.fit(language_examples(docs), list(LANGUAGE_WEIGHTS))
    memberships = mixing.compute_domain_memberships(docs, classifier)
    mixture = mixing.fit_mixture(memberships, classifier.domains, LANGUAGE_WEIGHTS)
    languages = lit(list(classifier.domains)).cast("array<string>")
    return memberships.withColumn("rate", mixture.rate(col("posteriors"))).select(
        "doc_id",
        "n_tokens",
        map_from_arrays(languages, "posteriors").alias("posteriors"),
        "rate",
        mixing.n_copies(col("rate"), col("draw")).alias("n_copies"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document. Per-kind counts and the hash exclude obfuscated spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    all_spans = col("found")
    plain_spans = F.filter(all_spans, lambda span: ~span["disguised"])
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", pii.detect_pii_spans("text").alias("found"))
        .select(
            "doc_id",
            *[count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS],
            sha2(format_spans(plain_spans), 256).alias("base_sha256"),
            format_spans(all_spans).alias("spans"),
            (size(all_spans) - size(plain_spans)).cast("long").alias("n_disguised"),
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back and summarize each document."""
    folder = new_work_folder_path(spark, "tokens")
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(
        read_table(spark, data_dir, DOCUMENTS), folder, tokenizer, 0
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level cleaning statistics and whether it passes the filter."""
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", LineRules().verdict("text").alias("verdict"))
        .select("doc_id", "verdict.*")
        .select(
            *[
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ],
            *["base_failed", "kept", "lost_share"],
            *["n_punctuation_lines", "n_navigation_lines", "n_boilerplate_lines"],
            sha2("text", 256).alias("cleaned_sha256"),
        )
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC (duplicate payloads as revisits) and summarize each record read back."""
    folder = new_work_folder_path(spark, "archives")
    warc.write_archives(
        repartition_small_input(read_table(spark, data_dir, PAGES)), folder
    )
    return (
        warc.read_archives(warc.list_committed_archives(spark, folder))
        .filter(col("record_type") != "warcinfo")
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def compare_fingerprints(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare each document's fingerprint with those of the next document and an edited copy.

    ``edit_fn`` builds the copy from the current and next texts. Null text is treated as empty.
    """
    fingerprint = col("fingerprint")
    edited_fingerprint = col("edited_marks")
    pairs = with_next_document(docs.fillna({"text": ""}), fingerprint_documents)
    edited = pairs.withColumn("edited", edit_fn(col("text"), col("next.text")))
    return fingerprint_documents(edited, "edited", "edited_marks").select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        format_fingerprint(fingerprint).alias("fingerprint"),
        format_fingerprint(edited_fingerprint).alias("edited_fingerprint"),
        fingerprint_similarity(fingerprint, edited_fingerprint).alias("near_edited"),
        fingerprint_similarity(fingerprint, col("next.fingerprint")).alias("near_next"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the 20% holdout labels."""
    docs = _read_documents(spark, data_dir)
    labels = training_labels(spark, data_dir)
    ranker = quality.fit_ranker(docs, quality.build_preference_pairs(labels))
    scored = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength"))
    )
    threshold = quality.compute_quantile_threshold(scored, labels)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        threshold.score(col("strength")).alias("score"),
        threshold.accepts(col("strength")).cast("int").alias("predicted"),
        "strength",
    )


def repeated_phrase_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document and summarize what remains."""
    return remove_repeated_phrases(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 4096-token training sequences."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    chunks = packing.tokenize_into_chunks(
        _read_documents(spark, data_dir), tokenizer, PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_components(read_table(spark, data_dir, DOCUMENTS))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus and return the 20 highest-scoring documents for each benchmark item."""
    folder = new_work_folder_path(spark, "index")
    write_index(_read_documents(spark, data_dir), folder)
    return StratifiedIndex.open(spark, folder).search(
        read_table(spark, data_dir, BENCHMARK)
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors at a cosine threshold of 0.9 and flag the ones to keep."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, EMBEDDINGS))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with hashes of all its runs and collapsed text."""
    runs, top_run = col("runs"), col("best")
    lines = transform(
        runs, lambda r: format_string("%s,%s,%s\n", r.start, r.length, r.period)
    )
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("best", most_repeated_run(runs))
        .select(
            "doc_id",
            size(runs).cast("long").alias("n_runs"),
            *[top_run[name].alias(name) for name in ("start", "length", "period")],
            expr("1000 * best.length DIV best.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Build the training sequences laid out by :func:`packed_pieces`, including token ids."""
    return packing.pack_documents(
        repartition_small_input(docs), tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )


def language_examples(docs: DataFrame) -> DataFrame:
    """Return labelled examples for mixing. Each text has one language label, even if mixed."""
    return docs.select("text", col("lang").alias("domain"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELS).filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, DOCUMENTS))
