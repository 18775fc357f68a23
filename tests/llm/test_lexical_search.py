"""Test the stratified index against brute-force BM25 scoring of every document for every query."""

import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from newsdesk.llm import lexical_search
from newsdesk.llm.lexical_search import StratifiedIndex, write_index
from newsdesk.llm.strata import (
    Block,
    TopKCollector,
    Queries,
    Terms,
    build_block,
    count_terms,
)
from newsdesk.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = [
    *[(n, generate_text(n, 5 + n % 90, vocabulary=300)) for n in range(200)],
    *[(n, generate_text("copied", 40, vocabulary=300)) for n in range(400, 300, -1)],
    (500, "Élan élan ÉLAN x_y 3.14 a\x7fb"),
    (501, "?!"),
    *make_edge_case_rows(),
]
QUERY_ITEMS = [
    *[(n, generate_text(-n, n, vocabulary=300)) for n in range(1, 12)],
    *[
        (20, None),
        (21, ""),
        (22, "unheard"),
        (23, "élan Élan Y 14 B"),
        (24, "again AGAIN one"),
    ],
    *[(25, generate_text("copied", 40, vocabulary=300))] * 2,
    (None, generate_text("plain", 80)),
    (26, generate_text("long", 30_000)),
]


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def brute_force_bm25(docs, query_items, k=20, b=25, k1=12):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    ranked_hits = Counter()
    idf = {
        t: int(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }
    for item_id, text in query_items:
        query_tf, hits = Counter(extract_terms(text)), []
        for doc_id, counts in doc_term_counts:
            length_norm = 100 - b + b * counts.total() * n_docs // n_terms
            impacts = {
                term: 10**9 * tf // (1000 * tf + k1 * length_norm)
                for term, tf in counts.items()
            }
            if score := sum(
                query_tf[term] * idf[term] * impacts[term] for term in counts
            ):
                hits.append((doc_id, score))
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranked_hits.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)
        )
    return ranked_hits


def build_index(spark, output_dir, docs, **settings):
    write_index(documents(spark, docs), f"{output_dir}/index", **settings)
    return StratifiedIndex.open(spark, f"{output_dir}/index")


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_ranks_and_scores_match_brute_force(spark, tmp_path):
    index = build_index(spark, tmp_path, DOCS)
    assert collect_row_counts(
        index.search(items(spark, QUERY_ITEMS))
    ) == brute_force_bm25(DOCS, QUERY_ITEMS)
    assert collect_row_counts(
        index.search(items(spark, QUERY_ITEMS), k=1)
    ) == brute_force_bm25(DOCS, QUERY_ITEMS, k=1)
    assert not index.search(items(spark, [])).count()


def test_small_blocks_and_batches_split_large_stratum(spark, tmp_path, configure):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    index = build_index(spark, tmp_path, DOCS, length_percent=75, block_bytes=5000)
    result = index.search(
        items(spark, QUERY_ITEMS[:-1]), 7, saturation_tenths=9, batch_bytes=3000
    )
    assert collect_row_counts(result) == brute_force_bm25(
        DOCS, QUERY_ITEMS[:-1], 7, b=75, k1=9
    )
    assert index.blocks.agg(F.max(size("doc_ids"))).first()[0] < 25


def test_document_larger_than_block_is_fully_indexed(spark, tmp_path):
    docs = [(1, generate_text(1, 1000) * 500 + " needle"), (2, "needle"), (3, "hay")]
    result = build_index(spark, tmp_path, docs).search(items(spark, [(1, "needle")]))
    assert (
        collect_row_counts(result) == brute_force_bm25(docs, [(1, "needle")])
        and result.count() == 2
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "...")]])
def test_index_without_terms_returns_no_hits(spark, tmp_path, docs):
    assert (
        not build_index(spark, tmp_path, docs)
        .search(items(spark, QUERY_ITEMS[:3]))
        .count()
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, ""],
        [
            "ends in a term",
            "starts with one",
            None,
            "",
            "x",
            "x",
            " ",
            "?",
            "é",
            "last",
            None,
        ],
        [f"a{chr(code)}b {chr(code)}" for code in range(300)],
        [text for _, text in DOCS],
    ],
)
def test_term_counts_match_index_tokenization(texts):
    column = pa.array(["before", *texts])[1:]
    expected = [len(extract_terms(text)) for text in texts]
    assert count_terms(column).to_pylist() == Terms(column).counts.tolist() == expected


def test_strata_are_visited_by_descending_upper_bound_and_pruned_below_top_k():
    queries = Queries.parse(pa.chunked_array([["rare", "common"]]), 12).weighted(
        np.array([900, 5])
    )

    def make_block(normaliser, doc_id, text):
        doc = {
            "block_id": doc_id,
            "normaliser": normaliser,
            "doc_id": doc_id,
            "text": text,
        }
        return Block(
            build_block(pa.Table.from_pylist([doc])).to_struct_array()[0], queries
        )

    collector = TopKCollector(np.ones(len(queries), int), k=1)
    blocks = [make_block(100 + n, n, "rare common") for n in range(8, 0, -1)] + [
        make_block(80, 9, "common")
    ]
    assert collector.visit(blocks) == 2
    assert collector.hits["doc_id"].to_pylist() == [1, 9]
    assert collector.visit([make_block(101, 0, "rare")]) == 1
    assert collector.hits["doc_id"].to_pylist() == [0, 9]


def test_blocks_with_upper_bound_below_global_top_k_are_not_scored(
    spark, tmp_path, monkeypatch
):
    class AssertingBlock(Block):
        def _scores(self, active_queries):
            assert b"needle" in self._row["terms"].as_py()
            return super()._scores(active_queries)

    docs = [
        (n, "hay " * n + "needle" * (n % 20 == 0) + " straw" * (n % 2))
        for n in range(1, 61)
    ]
    monkeypatch.setattr(lexical_search, "Block", AssertingBlock)
    query_items = [(1, "needle straw")]
    result = build_index(spark, tmp_path, docs).search(items(spark, query_items), k=3)
    assert collect_row_counts(result) == brute_force_bm25(docs, query_items, k=3)
