"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

1. Deduplicate identical texts, then count shingle frequencies to find the shingles unique to one
   text. These only contribute to set size, so a text with too many of them cannot match. Linked
   texts that differ only in unique shingles share a ``twin_id`` and collapse into one node.
2. Partition the remaining texts into size-bounded groups of similar texts. Each group is stored as
   the union of its members' tokens and forms one row of the matrix.
3. Apply prefix filtering: two sets can only link if their *prefixes* (rarest tokens) overlap. This
   gives the candidate groups for each group, no matter how many documents share a common phrase.
4. Use a query's overlap with a group's token union as an upper bound on its overlap with each
   member. Exact intersections are only computed where that bound meets the threshold.

Each task emits its links as a spanning forest with counts, never as pairs. A token is the 64-bit
hash of a shingle, so an intersection is only inexact if two shingles of the same two texts collide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from newsdesk.graph.components import connected_components
from newsdesk.llm import token_groups
from newsdesk.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    chunk_by_text_bytes,
)
from newsdesk.llm.shards import CENSUS, SHARD_BYTES, Sharding, cogroup_by_shard
from newsdesk.llm.token_groups import Group, find_links, summarize_links
from newsdesk.llm.words import TokenizedTexts, flag_distinct_and_repeated
from newsdesk.operators.lookup import BYTES_PER_FIELD, Lookup, hint_shuffle_join
from newsdesk.operators.staging import materialize, materialize_and_measure

_SETS_SCHEMA = """
    text_id binary, twin_id binary, n_shingles long, anchor long, n_prefix long, tokens array<long>
"""

# Safe as a sentinel: family ids are node ids, which are never negative.
_NO_FAMILY = -1
# Hashing needs far more memory than its output, so each shard is hashed in slices.
_SLICE_BYTES = 512 * 1024


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity join settings. Group and shard sizes affect performance, but not results."""

    shingle_words: int = 5
    threshold: float = 0.8
    group_members: int = 256
    group_tokens: int = 1 << 18
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_components(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, has_link`` for each ``doc_id, text`` row.

    Each document is represented by its set of distinct shingles, with ASCII letters lowercased. A
    text shorter than the shingle size forms a single shingle. ``component_id`` is the smallest id
    in the document's connected component. Cost is linear in the size of a near-duplicate cluster.
    With ``count_links``, the last column is ``n_links``, the number of directly linked rows, and
    cost is quadratic in the cluster size.

    A text that is null or has no words has an empty set and no links. Repeated rows are treated as
    exact duplicates. Rows with a null id link normally but never supply the ``component_id``, which
    is null if all ids in the component are null. Other columns are ignored, and empty input gives
    empty output. A text larger than a shard is not split and needs about 40 times its size in task
    memory.
    """
    link_col = col("n_links") if count_links else (col("n_links") > 0).alias("has_link")
    return _cluster_documents(
        docs, settings, _count_all_links if count_links else _find_spanning_links
    ).select(
        "doc_id", "n_shingles", col("keeper.doc_id").alias("component_id"), link_col
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Ties between rows with the same id and text are broken by comparing columns in order. All rows
    without words are kept. See :func:`near_duplicate_components` for how components are defined.
    """
    row_key = _row_key("doc_id", "text_id")
    canonical_key = _row_key("keeper.doc_id", "keeper.text_id")
    duplicate_keys = materialize(
        _cluster_documents(docs, settings, _find_spanning_links)
        .filter("n_links > 0")
        .groupBy(
            row_key.alias("row_key"), (row_key == canonical_key).alias("is_keeper")
        )
        .count()
        .filter(~col("is_keeper") | (col("count") > 1))
    )
    keyed_docs = docs.select(
        _row_key("doc_id", _text_id()).alias("row_key"), struct("*").alias("row")
    )
    deduplicated = Lookup.of(duplicate_keys.select("row_key")).join_to(
        keyed_docs, ["row_key"], "left_anti"
    )
    tied_keys = Lookup.of(duplicate_keys.filter("is_keeper").select("row_key"))
    if tied_keys.n_bytes:
        tied_rows = tied_keys.join_to(keyed_docs, ["row_key"], "left_semi")
        first_row = min_by("row", col("row").cast("string")).alias("row")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("row_key").agg(first_row)
        )
    return deduplicated.select("row.*")


def _cluster_documents(
    docs: DataFrame,
    settings: JaccardSettings,
    link_fn: Callable[[DataFrame, DataFrame, JaccardSettings], DataFrame],
) -> DataFrame:
    """Return ``doc_id, text_id, n_shingles, n_links, keeper`` for each row.

    ``keeper`` identifies the canonical document of the row's component.
    """
    docs = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    rows, metrics = materialize_and_measure(
        docs.select("doc_id", _text_id(), octet_length("text").alias("n_bytes")),
        n_bytes=zeroifnull(F.sum("n_bytes")),
    )
    sharding = Sharding.plan(docs, metrics["n_bytes"], settings.shard_bytes)
    sets = materialize(_build_shingle_sets(docs, sharding, settings))
    text_metadata = sets.drop("tokens", "n_prefix")
    max_lookup_bytes = (
        metrics["n_rows"] * len(text_metadata.columns) * 2 * BYTES_PER_FIELD
    )
    rows = materialize(
        Lookup(text_metadata, max_lookup_bytes).join_to(
            rows.drop("n_bytes"), ["text_id"]
        )
    )

    doc_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_id")
    nodes = materialize(
        rows.filter("n_shingles > 0")
        .groupBy("twin_id", "n_shingles", "anchor")
        .agg(
            F.min("node").alias("node"),
            F.min(doc_key).alias("first"),
            count("*").alias("n_copies"),
        )
        .filter("anchor IS NOT NULL OR n_copies > 1")
    )
    members = nodes.dropna(subset="anchor").withColumn(
        "family", lit(_NO_FAMILY).cast("long")
    )
    links = link_fn(sets, members, settings)
    return (
        Lookup.of(_assign_components(nodes, links))
        .join_to(rows, ["twin_id"], "left")
        .withColumns(
            {"n_links": zeroifnull("n_links"), "keeper": coalesce("keeper", doc_key)}
        )
    )


def _build_shingle_sets(
    docs: DataFrame, sharding: Sharding, settings: JaccardSettings
) -> DataFrame:
    """Return one row per distinct text, with its shared shingles in ``tokens`` if it can match.

    Tokens are sorted by ascending document frequency, and the first ``n_prefix`` form the prefix.
    ``anchor`` is the minimum hash among the text's most frequent tokens, so similar texts usually
    have the same anchor.
    """
    shingle_size = settings.shingle_words
    ratio = settings.ratio

    def hash_slice(
        texts: pa.ChunkedArray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts[start:end], lower_ascii=True)
        n_shingles = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        text_indices = np.repeat(np.arange(start, end, dtype=np.int32), n_shingles)
        hashes = words.ngram_hashes(shingle_size)[
            concat_ranges(words.bounds[:-1], n_shingles)
        ]
        distinct, _ = flag_distinct_and_repeated(text_indices, hashes)
        return text_indices[distinct], hashes[distinct]

    def hash_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        spans = list(chunk_by_text_bytes(shard["text"], _SLICE_BYTES)) or [(0, 0)]
        text_indices, hashes = zip(
            *(hash_slice(shard["text"], *span) for span in spans)
        )
        return np.concatenate(text_indices), np.concatenate(hashes)

    def build_shard_sets(shard: pa.Table, responses: pa.Table) -> pa.Table:
        text_indices, hashes = hash_shard(shard)
        doc_freqs = sharding.outcome(CENSUS, sharding.tally(hashes), responses)[
            "counts"
        ]
        set_sizes = np.bincount(text_indices, minlength=shard.num_rows)
        min_overlap = -(-set_sizes * ratio.numerator // ratio.denominator)
        n_shared = np.bincount(text_indices[doc_freqs > 1], minlength=shard.num_rows)
        n_shared[n_shared < min_overlap] = 0
        shared_indices = np.flatnonzero((doc_freqs > 1) & (n_shared > 0)[text_indices])
        shared_indices = shared_indices[
            np.lexsort(
                [
                    ~hashes[shared_indices],
                    doc_freqs[shared_indices],
                    text_indices[shared_indices],
                ]
            )
        ]
        offsets = counts_to_offsets(n_shared)
        frequent_indices = shared_indices[
            concat_ranges(offsets[1:] - min_overlap, np.minimum(min_overlap, n_shared))
        ]
        anchors = np.full(shard.num_rows, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(anchors, text_indices[frequent_indices], hashes[frequent_indices])
        tokens = hashes[shared_indices].view(np.int64)
        twin_ids = shard["text_id"].to_pylist()
        is_collapsible = (
            n_shared * ratio.denominator >= (2 * set_sizes - n_shared) * ratio.numerator
        )
        for text_index in np.flatnonzero(is_collapsible):
            text_tokens = tokens[offsets[text_index] : offsets[text_index + 1]]
            twin_ids[text_index] = xxhash.xxh3_128_digest(
                np.append(text_tokens, set_sizes[text_index])
            )
        return pa.table(
            {
                "text_id": shard["text_id"],
                "twin_id": pa.array(twin_ids, pa.binary()),
                "n_shingles": set_sizes,
                "anchor": pa.array(anchors.view(np.int64), mask=n_shared == 0),
                "n_prefix": n_shared - min_overlap + 1,
                "tokens": to_list_array(tokens, offsets),
            }
        )

    # Unlike distinct(), collect_set deduplicates map-side without a second shuffle by shard.
    shards = (
        docs.groupBy(sharding.shard_of("text"))
        .agg(collect_set("text").alias("texts"))
        .select("shard", explode_outer("texts").alias("text"))
    )
    responses = sharding.ask(
        CENSUS, shards, lambda shard: sharding.tally(hash_shard(shard)[1])
    )
    sets = cogroup_by_shard(
        shards.select("*", _text_id()), responses, build_shard_sets, _SETS_SCHEMA
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _count_all_links(
    sets: DataFrame, members: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Count all links between ``members``, except within a known component (``family``)."""
    groups = _build_groups(sets, Lookup.of(_places(members, settings)))
    self_join_groups = groups.filter(col("family") == _NO_FAMILY)
    return _links(
        groups,
        self_join_groups,
        _find_candidate_pairs(groups, settings),
        settings.ratio,
    )


def _find_spanning_links(
    sets: DataFrame, members: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Find enough links to recover all components. Counts only indicate whether a link exists.

    When a skewed anchor spans several groups, each group is first compared only with its parent in
    a binary tree. Each large component found this way becomes a ``family`` and needs no further
    internal comparisons, so cost is linear in the size of a near-duplicate cluster. All other
    candidates are still compared.
    """
    skewed_assignments = Lookup.of(_places(members, settings).filter("is_crowded"))
    if not skewed_assignments.n_bytes:
        return _count_all_links(sets, members, settings)
    groups = _build_groups(sets, skewed_assignments)
    children = groups.filter("part > 0").selectExpr(
        "group_id AS queries_id", "anchor", "(part - 1) DIV 2 AS part"
    )
    tree_pairs = children.join(hint_shuffle_join(groups), ["anchor", "part"])
    root_pairs = _find_candidate_pairs(groups.filter("part = 0"), settings)
    initial_links = _links(
        groups,
        groups,
        root_pairs.union(tree_pairs.select(root_pairs.columns)),
        settings.ratio,
    )

    components = materialize(_connect(initial_links)).toDF("node", "family")
    large_components = (
        components.groupBy("family")
        .count()
        .filter(col("count") > settings.group_members)
    )
    families = Lookup.of(large_components).join_to(components, ["family"], "left_semi")
    members = members.drop("family").join(hint_shuffle_join(families), "node", "left")
    return initial_links.union(
        _count_all_links(sets, members.fillna({"family": _NO_FAMILY}), settings)
    )


def _places(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign texts to groups by anchor and family, salting keys with too many texts or tokens."""
    group_key = ["anchor", "family"]
    load_factor = greatest(
        count("*") / settings.group_members, F.sum("n_shingles") / settings.group_tokens
    )
    skewed_keys = (
        members.groupBy(group_key)
        .agg(ceil(load_factor).alias("n_parts"))
        .filter("n_parts > 1")
    )
    salt = zeroifnull(pmod(xxhash64("twin_id"), "n_parts")).alias("part")
    return (
        Lookup.of(skewed_keys)
        .join_to(members, group_key, "left")
        .select(
            "node", "n_copies", "family", salt, isnotnull("n_parts").alias("is_crowded")
        )
    )


def _build_groups(sets: DataFrame, places: Lookup) -> DataFrame:
    """Build and materialize the token-group matrix, with one row per group."""
    return materialize(
        places.join_to(
            sets.dropna(subset="anchor").drop("text_id", "twin_id"), ["node"]
        )
        .groupBy(*token_groups.GROUP_KEY)
        .applyInArrow(token_groups.build_group, token_groups.GROUP_SCHEMA)
    )


def _find_candidate_pairs(groups: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return distinct ``queries_id, group_id`` pairs that pass the prefix and size filters.

    Groups are counted per token and family, hashed into blocks, and joined block by block. This
    keeps all groups of a frequent token from landing in one task, and avoids generating pairs
    within a family.
    """
    token = explode("prefixes").alias("token")
    postings = groups.select("group_id", "family", "smallest", "largest", token)
    shared_tokens = Lookup.of(
        postings.groupBy("token").count().filter("count > 1").select("token")
    )
    postings = materialize(shared_tokens.join_to(postings, ["token"], "left_semi"))
    n_blocks = ceil(count("*") / settings.group_members).alias("n_blocks")
    block_counts = Lookup.of(postings.groupBy("token", "family").agg(n_blocks))
    salt = pmod(xxhash64("group_id"), "n_blocks")
    salted_postings = block_counts.join_to(postings, ["token", "family"]).withColumn(
        "block", salt
    )
    num = settings.ratio.numerator
    den = settings.ratio.denominator
    return (
        block_counts.join_to(
            postings.select("token", struct("*").alias("q")), ["token"]
        )
        .filter((col("q.family") != col("family")) | (col("family") == _NO_FAMILY))
        .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .join(hint_shuffle_join(salted_postings), ["token", "family", "block"])
        .filter("q.group_id < group_id")
        .filter(col("q.largest") * den >= col("smallest") * num)
        .filter(col("largest") * den >= col("q.smallest") * num)
        .select(col("q.group_id").alias("queries_id"), "group_id")
        .distinct()
    )


def _links(
    groups: DataFrame, within: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find links inside each group in ``within`` and between each pair of groups in ``pairs``."""

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_summaries = [np.zeros((0, 3), np.int64)]
            for query_row, candidate_row in zip(batch["queries"], batch["group"]):
                queries = Group.read(query_row)
                group = Group.read(candidate_row) if candidate_row.is_valid else queries
                link_summaries.append(
                    summarize_links(
                        queries, group, find_links(queries, group, threshold)
                    )
                )
            yield pa.record_batch(
                list(np.vstack(link_summaries).T), ["node", "root", "n_links"]
            )

    content_col = struct(*token_groups.GROUP_CONTENT)
    candidate_groups = groups.select("group_id", content_col.alias("group"))
    query_groups = candidate_groups.toDF("queries_id", "queries")
    cross_pairs = pairs.join(hint_shuffle_join(query_groups), "queries_id").join(
        hint_shuffle_join(candidate_groups), "group_id"
    )
    self_pairs = within.filter(size("nodes") > 1).select(content_col.alias("queries"))
    return materialize(
        cross_pairs.unionByName(self_pairs, allowMissingColumns=True)
        .select("queries", "group")
        .mapInArrow(compare_groups, token_groups.LINKS_SCHEMA)
    )


def _connect(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node with at least one link."""
    edges = links.filter("node != root").select(
        col("node").alias("a"), col("root").alias("b")
    )
    return connected_components(edges.distinct())


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``twin_id, n_links, keeper`` for each node."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = materialize(
        _connect(links)
        .join(hint_shuffle_join(degrees), "node")
        .join(hint_shuffle_join(nodes.select("node", "first")), "node")
    )
    canonical_docs = Lookup.of(
        linked_nodes.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    linked_nodes = canonical_docs.join_to(linked_nodes.drop("first"), ["component"])
    return nodes.join(hint_shuffle_join(linked_nodes), "node", "left").select(
        "twin_id",
        (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
        coalesce("keeper", "first").alias("keeper"),
    )


def _text_id() -> Column:
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    return substring(digest, 1, 16).alias("text_id")


def _row_key(doc_id: str, text_id: Column | str) -> Column:
    return concat_ws(":", F.hex(text_id), col(doc_id).cast("string"))
