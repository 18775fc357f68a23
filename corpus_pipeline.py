"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the ``documents`` columns. Null ids, null or empty text and duplicate rows
are handled as documented by each stage's operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from newsdesk.llm import queries
from newsdesk.llm.jaccard_join import drop_near_duplicates
from newsdesk.llm.mixing import mix_documents
from newsdesk.llm.pii import redact_documents
from newsdesk.llm.quality import filter_quality_documents
from newsdesk.llm.tables import DOCUMENTS
from newsdesk.session import new_work_folder_path
from newsdesk.sources.dataset import read_table, repartition_small_input


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality ranker on the dataset's labels and drop documents below its threshold."""
    return filter_quality_documents(
        repartition_small_input(_select_document_columns(docs)),
        queries.training_labels(spark, sf_dir),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(_select_document_columns(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII, including obfuscated forms, and recompute ``n_chars``."""
    return redact_documents(
        repartition_small_input(_select_document_columns(docs))
    ).withColumn("n_chars", length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to each language's target token share, keeping the same token budget."""
    docs = repartition_small_input(_select_document_columns(docs))
    return mix_documents(
        docs, queries.language_examples(docs), queries.LANGUAGE_WEIGHTS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences, including each copy created by mixing."""
    return queries.packed_sequences(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, writing each output to the shared work directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    work_dir = new_work_folder_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENTS.columns)
