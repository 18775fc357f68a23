"""Blocks of a length-stratified inverted index, and top-k search over the blocks of a task.

All documents in a block share a length normaliser, so a term's score contribution depends only on
its term frequency. Postings are therefore grouped by frequency, and the division is done once per
frequency. A term's maximum frequency bounds its contribution to any document in the block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsdesk.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    chunk_by_size,
    run_start_mask,
)
from newsdesk.llm.words import TokenizedTexts

# ``terms`` is space-separated; the other binary columns hold packed 32-bit integers. Each term has
# ``n_groups`` posting groups, ordered by descending term frequency. Each group has an index into
# ``counts`` and a size, and each posting is an index into ``doc_ids``.
BLOCK_SCHEMA = """
    block_id bigint, normaliser bigint, doc_ids array<bigint>, counts array<bigint>, terms binary,
    n_groups binary, group_counts binary, group_sizes binary, postings binary
"""
HIT_SCHEMA = pa.schema({"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

_NUMBER = np.dtype("<u4")
_POSTINGS_PER_BATCH = 1 << 19
_HIT_SORT_KEYS = [
    ("query", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


class Terms(TokenizedTexts):
    """Texts tokenized into terms, with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        super().__init__(texts, lower_ascii=True)

    def tally(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the vocabulary and arrays of text index, term id and frequency, in text order."""
        encoded = pc.dictionary_encode(self.strings())
        n_terms = max(len(encoded.dictionary), 1)
        text_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        pairs, counts = np.unique(
            text_ids * n_terms + encoded.indices.to_numpy(), return_counts=True
        )
        return encoded.dictionary, *np.divmod(pairs, n_terms), counts

    @staticmethod
    def _is_in_word(data: np.ndarray) -> np.ndarray:
        return _is_term_byte(data)


def count_terms(texts: pa.Array) -> pa.Array:
    """Count the terms in each text, without lowercasing or locating them as :class:`Terms` does."""
    data, offsets = flatten_bytes(texts)
    in_term = _is_term_byte(data)
    is_nonempty = np.diff(offsets) > 0
    text_starts = offsets[:-1][is_nonempty]
    is_term_start = in_term & run_start_mask(in_term)
    is_term_start[text_starts] = in_term[text_starts]
    counts = np.zeros(len(texts), np.int64)
    counts[is_nonempty] = np.add.reduceat(is_term_start, text_starts, dtype=np.int32)
    return pa.array(counts)


def build_block(docs: pa.Table) -> pa.Table:
    """Build a ``BLOCK_SCHEMA`` row from ``doc_id, text`` rows sharing ``block_id, normaliser``."""
    vocabulary, doc_indices, term_ids, term_freqs = Terms(docs["text"]).tally()
    distinct_freqs = np.flatnonzero(np.bincount(term_freqs))[::-1]
    keys = term_ids * len(distinct_freqs) + np.searchsorted(
        -distinct_freqs, -term_freqs
    )
    keys, postings = np.divmod(
        np.sort(keys * docs.num_rows + doc_indices), docs.num_rows
    )
    group_starts = np.flatnonzero(run_start_mask(keys))
    group_terms, group_counts = np.divmod(keys[group_starts], len(distinct_freqs))
    int_columns = {
        "n_groups": np.bincount(group_terms),
        "group_counts": group_counts,
        "group_sizes": np.diff(group_starts, append=len(keys)),
        "postings": postings,
    }
    return pa.table(
        {
            "block_id": docs["block_id"][:1],
            "normaliser": docs["normaliser"][:1],
            "doc_ids": _to_singleton_list(docs["doc_id"].combine_chunks()),
            "counts": _to_singleton_list(pa.array(distinct_freqs)),
            "terms": pc.binary_join(_to_singleton_list(vocabulary), b" "),
            **{
                name: [values.astype(_NUMBER).tobytes()]
                for name, values in int_columns.items()
            },
        }
    )


@dataclass(frozen=True)
class Queries:
    """A query batch; query ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``terms`` and ``weights``."""

    vocabulary: pa.Array
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    saturation_tenths: int

    @classmethod
    def parse(cls, texts: pa.ChunkedArray, saturation_tenths: int) -> Queries:
        """Tokenize query texts, weighting each term by its frequency in the query."""
        vocabulary, query_ids, term_ids, term_freqs = Terms(texts).tally()
        offsets = np.searchsorted(query_ids, np.arange(len(texts) + 1))
        return cls(vocabulary, offsets, term_ids, term_freqs, saturation_tenths)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def weighted(self, term_weights: np.ndarray) -> Queries:
        return replace(self, weights=self.weights * term_weights[self.terms])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per query term, by query."""
        return np.diff(counts_to_offsets(values)[self.bounds])


class TermDictionary:
    """The posting offsets and document frequency of each ``vocabulary`` term within a block."""

    def __init__(self, row: pa.StructScalar, vocabulary: pa.Array) -> None:
        matches = pc.index_in(pc.split_pattern(row["terms"], b" ").values, vocabulary)
        local_ids = np.flatnonzero(matches.is_valid())
        vocab_ids = matches.drop_null().to_numpy()
        n_groups = _numbers(row["n_groups"])
        self.first_group, self.n_groups = np.zeros((2, len(vocabulary)), np.int64)
        self.first_group[vocab_ids], self.n_groups[vocab_ids] = (
            counts_to_offsets(n_groups)[local_ids],
            n_groups[local_ids],
        )
        self.group_sizes = _numbers(row["group_sizes"])
        offsets = counts_to_offsets(self.group_sizes)
        self.first_posting = offsets[self.first_group]
        self.n_holders = offsets[self.first_group + self.n_groups] - self.first_posting


class Block:
    """An index block prepared for a query batch. ``bounds`` holds per-query score upper bounds."""

    def __init__(self, row: pa.StructScalar, queries: Queries) -> None:
        self.block_id = row["block_id"].as_py()
        self._row = row
        self._queries = queries
        self._found = TermDictionary(row, queries.vocabulary)
        self._group_counts = _numbers(row["group_counts"])
        freqs = row["counts"].values.to_numpy()
        damping = queries.saturation_tenths * row["normaliser"].as_py()
        self._impacts = 10**9 * freqs // (1000 * freqs + damping)
        max_impacts = self._impacts[self._group_counts[self._found.first_group]]
        max_impacts[self._found.n_groups == 0] = 0
        self.bounds = queries.totals(queries.weights * max_impacts[queries.terms])

    def hits(
        self, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Iterator[pa.Table]:
        """Yield each given query's top ``k`` hits, including ties, that reach its minimum score."""
        doc_ids = self._row["doc_ids"].values
        n_docs = len(self._row["doc_ids"])
        costs = (
            self._queries.totals(self._found.n_holders[self._queries.terms])[query_ids]
            + n_docs
        )
        for low, high in chunk_by_size(costs, _POSTINGS_PER_BATCH):
            batch_ids = query_ids[low:high]
            scores = self._scores(batch_ids)
            kth = max(n_docs - k, 0)
            thresholds = np.maximum(
                min_scores[batch_ids], np.partition(scores, kth)[:, kth]
            )
            rows, cols = np.nonzero(scores >= thresholds[:, None])
            yield pa.table(
                [batch_ids[rows], doc_ids.take(cols), scores[rows, cols]], HIT_SCHEMA
            )

    def _scores(self, query_ids: np.ndarray) -> np.ndarray:
        queries = self._queries
        term_dict = self._found
        n_docs = len(self._row["doc_ids"])
        n_terms = np.diff(queries.bounds)[query_ids]
        entries = concat_ranges(queries.bounds[query_ids], n_terms)
        terms = queries.terms[entries]
        groups = concat_ranges(term_dict.first_group[terms], term_dict.n_groups[terms])
        weights = np.repeat(queries.weights[entries], term_dict.n_groups[terms])
        contributions = weights * self._impacts[self._group_counts[groups]]
        row_offsets = np.repeat(np.arange(len(query_ids)) * n_docs, n_terms)
        postings = concat_ranges(
            term_dict.first_posting[terms], term_dict.n_holders[terms]
        )
        cells = (
            np.repeat(row_offsets, term_dict.n_holders[terms])
            + _numbers(self._row["postings"])[postings]
        )
        scores = np.zeros(len(query_ids) * n_docs, np.int64)
        np.add.at(
            scores, cells, np.repeat(contributions, term_dict.group_sizes[groups])
        )
        return scores.reshape(-1, n_docs)


class TopKCollector:
    """Collects each query's top ``k`` documents across blocks, subject to its minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.hits = HIT_SCHEMA.empty_table()
        self._k, self._least = k, min_scores.copy()

    def visit(self, blocks: Sequence[Block]) -> int:
        """Search blocks by descending upper bound, pruning any that cannot change a query's top k.

        Queries are processed together, in rounds that double in size. Returns the number of
        (query, block) pairs scored.
        """
        upper_bounds = np.array([block.bounds for block in blocks])
        block_ranks = np.argsort(np.argsort(-upper_bounds, axis=0), axis=0) + 1
        n_visits = 0
        for step in range(len(blocks).bit_length()):
            for block, ranks in zip(blocks, block_ranks):
                query_ids = np.flatnonzero(
                    (ranks >> step == 1) & (block.bounds >= self._least)
                )
                for hits in block.hits(query_ids, self._least, self._k):
                    self._admit(hits)
                n_visits += len(query_ids)
        return n_visits

    def _admit(self, hits: pa.Table) -> None:
        if hits.num_rows:
            sorted_hits = (
                pa.concat_tables([self.hits, hits])
                .combine_chunks()
                .sort_by(_HIT_SORT_KEYS)
            )
            query_ids = sorted_hits["query"].to_numpy()
            scores = sorted_hits["score"].to_numpy()
            ranks = (
                np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) + 1
            )
            self._least[query_ids[ranks == self._k]] = scores[ranks == self._k]
            self.hits = sorted_hits.filter(ranks <= self._k)


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of term bytes. Range checks are several times faster than a lookup table."""
    in_term = data > 0x7F
    for low, high in (b"09", b"AZ", b"az"):
        in_term |= (data >= low) & (data <= high)
    return in_term


def _numbers(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), _NUMBER)


def _to_singleton_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
