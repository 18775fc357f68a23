"""Exact BM25 search with integer scores, over an index stratified by document length.

For a document with n terms, in a corpus of N non-empty documents and L total terms, the default
settings give:

    normaliser m = 75 + (25 n N) div L
    weight     w = floor(1000 ln((2 N + 2) / (2 df + 1)))   where df is the document frequency
    impact       = (10^9 tf) div (1000 tf + 12 m)           where tf is the term frequency

A document's score is the sum of weight times impact over the query terms, including repeats.
Documents with the same normaliser form a *stratum*, which is stored in size-bounded blocks. A very
common term or length is therefore spread over many blocks instead of skewing a single task. See
:mod:`newsdesk.llm.strata` for the block implementation.

Each block provides an upper bound on its documents' scores. A query first searches the blocks with
the highest bounds across the index to get a score threshold, and all blocks with a bound below it
are pruned. Each task searches the remaining blocks in descending order of bound, raising the
threshold as it goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from newsdesk.functions.numbers import isin_numbers
from newsdesk.llm import strata
from newsdesk.llm.arrays import releasing_memory
from newsdesk.llm.per_text import apply_text_udf
from newsdesk.llm.strata import (
    Block,
    TermDictionary,
    TopKCollector,
    Queries,
    count_terms,
)
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.ranking import top_per_group
from newsdesk.operators.staging import materialize, materialize_and_measure
from newsdesk.session import task_count

BLOCK_BYTES = 4 * 1024 * 1024
QUERY_BATCH_BYTES = 1024 * 1024

# Per-row overhead added to the text size, which also caps the row count of a block or batch.
_ROW_BYTES = 256
_BLOCKS_PER_TASK = 32
# Minimum block size. Blocks shrink for a small corpus so that every task still gets a few.
_LEAST_BLOCK_BYTES = 64 * 1024
_FEWEST_BLOCKS_PER_TASK = 2
# Multi-megabyte rows need small row groups and a size check after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.bloom.filter.enabled#block_id": True,
    "parquet.bloom.filter.expected.ndv#block_id": 1000,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_index(
    docs: DataFrame,
    folder: str,
    length_percent: int = 25,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Write an inverted index of all terms in ``doc_id, text`` rows, shuffling the texts once.

    ``length_percent`` is BM25's b, as a percentage. Rows without terms, including null texts, are
    excluded from corpus statistics and search results. Each row is a separate document, even if its
    id is null or duplicated. A text larger than a block is not split and needs about 30 times its
    size in task memory. Other columns are ignored, and empty input gives an empty index.
    """
    docs_with_length = docs.filter(col("text").rlike(strata.TERM_PATTERN)).select(
        col("doc_id").cast("long"),
        "text",
        apply_text_udf(count_terms, "long", "text").alias("n_terms"),
    )
    length_histogram, corpus_stats = materialize_and_measure(
        docs_with_length.groupBy("n_terms").agg(
            count("*").alias("n_docs"),
            F.sum(octet_length("text") + _ROW_BYTES).alias("size"),
        ),
        n_docs=zeroifnull(F.sum("n_docs")),
        n_terms=zeroifnull(F.sum(col("n_docs") * col("n_terms"))),
        size=zeroifnull(F.sum("size")),
    )
    scaled_length_sql = (
        f"CAST(n_terms AS DECIMAL(18)) * {length_percent * corpus_stats['n_docs']}"
    )
    normaliser = expr(
        f"{100 - length_percent} + {scaled_length_sql} DIV {max(corpus_stats['n_terms'], 1)}"
    )
    min_tasks = math.ceil(corpus_stats["size"] / BLOCK_BYTES / _BLOCKS_PER_TASK)
    n_tasks = max(min_tasks, task_count(docs.sparkSession))
    balanced_block_bytes = corpus_stats["size"] // (n_tasks * _FEWEST_BLOCKS_PER_TASK)
    block_bytes = min(block_bytes, max(balanced_block_bytes, _LEAST_BLOCK_BYTES))
    oversized_strata = Lookup.of(
        length_histogram.groupBy(normaliser.alias("normaliser"))
        .agg(ceil(F.sum("size") / block_bytes).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    salt = pmod(xxhash64("doc_id", spark_partition_id()), "n_blocks")
    (
        oversized_strata.join_to(
            docs_with_length.withColumn("normaliser", normaliser),
            ["normaliser"],
            "left",
        )
        .select(
            xxhash64("normaliser", salt).alias("block_id"),
            "normaliser",
            "doc_id",
            "text",
        )
        .repartition(n_tasks, "block_id")
        .groupBy("block_id", "normaliser")
        .applyInArrow(releasing_memory(strata.build_block), strata.BLOCK_SCHEMA)
        .write.options(**_WRITE_OPTIONS)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StratifiedIndex:
    """A BM25 index written by :func:`write_index`, reusable across searches."""

    blocks: DataFrame
    n_blocks: int
    n_docs: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> StratifiedIndex:
        blocks = spark.read.schema(strata.BLOCK_SCHEMA).parquet(folder)
        n_docs = zeroifnull(F.sum(size("doc_ids")))
        return cls(blocks, *blocks.agg(count("*"), n_docs).first())

    def search(
        self,
        items: DataFrame,
        k: int = 20,
        saturation_tenths: int = 12,
        batch_bytes: int = QUERY_BATCH_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` hits per ``item_id, text`` row as ``item_id, rank, doc_id, score``.

        ``saturation_tenths`` is ten times BM25's k1. Only positive scores are returned, so an item
        with a null text or only unknown terms produces no rows. Ties are broken by ascending
        ``doc_id``, nulls last. Each row is ranked separately, even if its id is null or duplicated.

        Items are sent to the executors in batches of about ``batch_bytes``, and each batch rescans
        the index. Only each task's top ``k`` hits per item are shuffled.
        """
        if k < 1:
            raise ValueError("a search must ask for at least one document")
        batch_hash = xxhash64(monotonically_increasing_id()).alias("draw")
        items, metrics = materialize_and_measure(
            items.select(col("item_id").cast("long"), "text", batch_hash),
            size=F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES),
        )
        n_batches = math.ceil((metrics["size"] or 1) / batch_bytes)
        batches = (
            items.filter(pmod("draw", lit(n_batches)) == n) for n in range(n_batches)
        )
        ranked = (
            self._rank(batch.toArrow(), k, saturation_tenths) for batch in batches
        )
        return reduce(DataFrame.union, map(materialize, ranked))

    def _rank(self, items: pa.Table, k: int, saturation_tenths: int) -> DataFrame:
        queries = Queries.parse(items["text"], saturation_tenths)
        queries = queries.weighted(self._weights(queries.vocabulary))
        item_ids = items["item_id"]
        min_scores = np.ones(len(queries), np.int64)
        initial_hits = self._visit(
            queries, item_ids, k, min_scores, self._most_promising(queries, k)
        )
        kth_hits = initial_hits.filter(col("rank_no") == k).toArrow()
        min_scores[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
        hits = self._visit(queries, item_ids, k, min_scores)
        return hits.select("item_id", col("rank_no").alias("rank"), "doc_id", "score")

    def _most_promising(self, queries: Queries, k: int) -> dict[int, list[int]]:
        """Map each block id to the queries for which its score upper bound is in the top ``k``."""

        def compute_block_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (Block(row, queries) for row in _rows(batches)):
                query_indices = np.flatnonzero(block.bounds)
                columns = [
                    query_indices,
                    np.full(len(query_indices), block.block_id),
                    block.bounds[query_indices],
                ]
                yield pa.record_batch(columns, ["query", "block_id", "score"])

        block_metadata = self.blocks.drop("doc_ids", "postings")
        bounds = block_metadata.mapInArrow(
            compute_block_bounds, "query long, block_id long, score long"
        )
        top_blocks = self._best(bounds, k, "block_id")
        return dict(top_blocks.groupBy("block_id").agg(collect_list("query")).collect())

    def _visit(
        self,
        queries: Queries,
        item_ids: pa.ChunkedArray,
        k: int,
        min_scores: np.ndarray,
        queries_by_block: Mapping[int, list[int]] | None = None,
    ) -> DataFrame:
        """Return the top ``k`` hits per query.

        If ``queries_by_block`` is given, each query only searches the blocks that list it.
        """

        def load_block(row: pa.StructScalar) -> Block:
            block = Block(row, queries)
            if queries_by_block is not None:
                block.bounds *= np.isin(
                    np.arange(len(queries)), queries_by_block[block.block_id]
                )
            return block

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            collector = TopKCollector(min_scores, k)
            blocks = map(load_block, _rows(batches))
            while buffered_blocks := list(islice(blocks, _BLOCKS_PER_TASK)):
                collector.visit(buffered_blocks)
                buffered_blocks.clear()
            hits = collector.hits
            yield from hits.append_column(
                "item_id", item_ids.take(hits["query"])
            ).to_batches()

        rows = self.blocks
        if queries_by_block is not None:
            rows = rows.filter(isin_numbers("block_id", queries_by_block))
        schema = "query long, doc_id long, score long, item_id long"
        return self._best(rows.mapInArrow(search_partition, schema), k, "doc_id")

    def _best(self, rows: DataFrame, k: int, tiebreak_col: str) -> DataFrame:
        """Return the top ``k`` rows per query.

        Merging in two stages keeps a single task from receiving a query's rows from every upstream
        task, of which there may be millions.
        """
        n_buckets = math.isqrt(self.n_blocks // _BLOCKS_PER_TASK) + 1
        rows = rows.withColumn("heat", spark_partition_id() % n_buckets)
        for group_key in (["query", "heat"], ["query"]):
            rows = top_per_group(
                rows, group_key, [desc("score"), asc_nulls_last(tiebreak_col)], k
            )
        return rows

    def _weights(self, vocabulary: pa.Array) -> np.ndarray:
        """Compute each term's IDF weight across all blocks, without reading any postings."""

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(len(vocabulary), np.int64)
            for row in _rows(batches):
                doc_freqs += TermDictionary(row, vocabulary).n_holders
            term_indices = np.flatnonzero(doc_freqs)
            yield pa.record_batch(
                {"term": term_indices, "n_holders": doc_freqs[term_indices]}
            )

        idf_ratio = lit(2.0 * self.n_docs + 2) / (2 * F.sum("n_holders") + 1)
        matched_terms = (
            self.blocks.select("terms", "n_groups", "group_sizes")
            .mapInArrow(count_doc_freqs, "term long, n_holders long")
            .groupBy("term")
            .agg(floor(1000 * ln(idf_ratio)).alias("weight"))
            .toArrow()
        )
        weights = np.zeros(len(vocabulary), np.int64)
        weights[matched_terms["term"].to_numpy()] = matched_terms["weight"].to_numpy()
        return weights


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return chain.from_iterable(batch.to_struct_array() for batch in batches)
