"""Build and compare rows of a token-group matrix.

The matrix follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (VLDB
2021). A query's overlap with a group's token union is an upper bound on its overlap with any member.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from newsdesk.llm.arrays import (
    flatten_values,
    list_sizes,
    counts_to_offsets,
    concat_ranges,
)

GROUP_SCHEMA = """
    group_id bigint, smallest bigint, largest bigint, prefixes array<bigint>, tokens array<bigint>,
    nodes array<bigint>, sizes array<bigint>, copies array<bigint>, bits binary,
    anchor bigint, family bigint, part bigint
"""
GROUP_KEY = ("anchor", "family", "part")
GROUP_CONTENT = ("tokens", "nodes", "sizes", "copies", "bits")
LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"

# Chunk size that keeps a float32 matrix product exact and its operands small.
_TOKENS_PER_PRODUCT = 1 << 14


def build_group(members: pa.Table) -> pa.Table:
    """Encode sets as the union of their ``tokens`` and a token-by-member bitmap."""
    tokens = flatten_values(members["tokens"])
    n_tokens = list_sizes(members["tokens"])
    union, token_idx = np.unique(tokens, return_inverse=True)
    member_idx = np.repeat(np.arange(members.num_rows), n_tokens)
    bits = np.zeros((len(union), -(-members.num_rows // 8)), np.uint8)
    np.bitwise_or.at(
        bits, (token_idx, member_idx // 8), (0x80 >> member_idx % 8).astype(np.uint8)
    )
    prefix_idx = concat_ranges(
        counts_to_offsets(n_tokens)[:-1], members["n_prefix"].to_numpy()
    )
    nodes = members["node"].to_numpy()
    sizes = members["n_shingles"].to_numpy()
    row = {
        "group_id": nodes.min(),
        "smallest": sizes.min(),
        "largest": sizes.max(),
        "prefixes": np.unique(tokens[prefix_idx]),
        "tokens": union,
        "nodes": nodes,
        "sizes": sizes,
        "copies": members["n_copies"].to_numpy(),
        "bits": bits.tobytes(),
        **{name: members[name][0].as_py() for name in GROUP_KEY},
    }
    return pa.table({name: [value] for name, value in row.items()})


@dataclass(frozen=True)
class Group:
    """A group of sets. ``sizes`` includes tokens unique to one text, which ``tokens`` omits."""

    tokens: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    bits: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar) -> Group:
        tokens, nodes, sizes, copies = (
            row[name].values.to_numpy() for name in GROUP_CONTENT[:-1]
        )
        bits = np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(len(tokens), -1)
        return cls(tokens, nodes, sizes, copies, bits)

    def holds(self, places: np.ndarray) -> np.ndarray:
        """Return the 0/1 token-by-member matrix for the token indices in ``places``."""
        return np.unpackbits(self.bits[places], axis=1, count=len(self.nodes))


def find_links(queries: Group, group: Group, threshold: Fraction) -> np.ndarray:
    """Return a mask of (query, member) pairs whose Jaccard similarity is at least ``threshold``.

    Queries with too little overlap with the group's token union are pruned before comparing members.
    """
    _, query_idx, group_idx = np.intersect1d(
        queries.tokens, group.tokens, True, return_indices=True
    )
    chunks = [
        slice(i, i + _TOKENS_PER_PRODUCT)
        for i in range(0, len(query_idx), _TOKENS_PER_PRODUCT)
    ]
    max_overlap = sum(
        queries.holds(query_idx[chunk]).sum(axis=0, dtype=np.int64) for chunk in chunks
    )
    is_candidate = (
        max_overlap * threshold.denominator >= queries.sizes * threshold.numerator
    )
    adjacency = np.zeros((len(queries.nodes), len(group.nodes)), bool)
    if is_candidate.any():
        overlap = np.zeros((is_candidate.sum(), len(group.nodes)), np.int64)
        for chunk in chunks:
            query_bits = queries.holds(query_idx[chunk])[:, is_candidate].astype(
                np.float32
            )
            overlap += (
                query_bits.T @ group.holds(group_idx[chunk]).astype(np.float32)
            ).astype(np.int64)
        union_sizes = queries.sizes[is_candidate, None] + group.sizes - overlap
        adjacency[is_candidate] = (
            overlap * threshold.denominator >= union_sizes * threshold.numerator
        )
    return adjacency


def summarize_links(queries: Group, group: Group, adjacency: np.ndarray) -> np.ndarray:
    """Reduce an adjacency matrix to one ``LINKS_SCHEMA`` row per set with at least one link.

    ``root`` is the smallest node in the set's connected component within this matrix, and
    ``n_links`` counts linked documents.
    """
    if group is queries:
        adjacency = adjacency & ~np.eye(len(adjacency), dtype=bool)
    sentinel = np.iinfo(np.int64).max
    query_roots = queries.nodes
    group_roots = group.nodes
    while True:
        group_roots = np.minimum(
            group_roots, np.where(adjacency, query_roots[:, None], sentinel).min(axis=0)
        )
        new_roots = (
            group_roots
            if group is queries
            else np.where(adjacency, group_roots, sentinel).min(axis=1)
        )
        if (new_roots >= query_roots).all():
            break
        query_roots = np.minimum(query_roots, new_roots)
    rows = np.column_stack([queries.nodes, query_roots, adjacency @ group.copies])
    if group is not queries:
        rows = np.vstack(
            [
                rows,
                np.column_stack([group.nodes, group_roots, queries.copies @ adjacency]),
            ]
        )
    return rows[rows[:, 2] > 0]
