"""Remove passages that occur in an earlier document, using sharded Aho-Corasick automata.

1. Compute each window's *minimizer*, the minimum hash of its shorter n-grams. Identical windows
   share a minimizer, so counting minimizers yields candidate *segments* with no false negatives.
2. Resolve each window in those segments to its first occurrence in the corpus. Duplicate windows
   that always occur together are merged into phrases, which are read from that occurrence.
3. Compile each shard's relevant phrases into automata and scan all of the shard's documents.
   Only exact, byte-for-byte matches are removed.

Each shard receives only the phrases it needs, so the work scales linearly with the corpus. Even a
passage that appears in a third of all documents is just one phrase per shard.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    octet_length,
    struct,
    zeroifnull,
)

from newsdesk.llm.arrays import (
    interval_mask,
    counts_to_offsets,
    chunk_by_size,
    run_start_mask,
)
from newsdesk.llm.shards import (
    CENSUS,
    SHARD_BYTES,
    Entries,
    AggregationSpec,
    Sharding,
    cogroup_by_shard,
)
from newsdesk.llm.words import TokenizedTexts, flag_distinct_and_repeated, mix_hash64
from newsdesk.operators.lookup import hint_shuffle_join
from newsdesk.session import task_count

# An automaton uses about 80 bytes of memory per byte of phrase text.
AUTOMATON_BYTES = 1024 * 1024

# A position packs a segment's index in its shard with a byte offset in this many low bits.
_POSITION_BITS = 32
_SHARDS_PER_SALT = 256


def remove_repeated_phrases(
    docs: DataFrame,
    window_size: int = 13,
    shard_bytes: int = SHARD_BYTES,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Deduplicate passages, returning ``doc_id, text, n_words, n_removed`` for each input row.

    A word is removed if it is part of ``window_size`` consecutive words that also occur in a
    document with a smaller id. Matching uses the original texts. Remaining words are space-joined.

    Null text is treated as empty. Repeats within a document or between rows with the same id are
    kept. Rows with a null id neither lose words nor cause removals elsewhere. Only ``doc_id`` and
    ``text`` are read, and empty input returns no rows. A text larger than a shard is not split and
    needs about 40 times its size in task memory. Neither byte limit affects the result.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select(col("doc_id").cast("long"), "text")
    n_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    sharding = Sharding.plan(docs, n_bytes, shard_bytes)
    n_tasks = task_count(docs.sparkSession)
    shards = docs.select(sharding.shard_of("doc_id", "text"), "*").repartition(
        n_tasks, "shard"
    )
    segments = _find_candidate_segments(shards, sharding, window_size).repartition(
        n_tasks, "shard"
    )

    def deduplicate_shard(shard: pa.Table, phrases: pa.Table) -> pa.Table:
        return _remove_matches(shard, phrases, automaton_bytes)

    phrases = _find_repeated_phrases(segments, sharding, window_size)
    schema = "doc_id long, text string, n_words long, n_removed long"
    return cogroup_by_shard(shards, phrases, deduplicate_shard, schema)


def _find_candidate_segments(
    shards: DataFrame, sharding: Sharding, window_size: int
) -> DataFrame:
    """Find window runs sharing minimizers with other rows, as ``shard, stretch, doc_id, text``."""
    ngram_size = (window_size + 1) // 2

    def drop_null_ids(shard: pa.Table) -> pa.Table:
        return shard.filter(shard["doc_id"].is_valid())

    def compute_minimizers(words: TokenizedTexts) -> tuple[Entries, np.ndarray]:
        """Return one entry per run of equal minimizers, and each window's entry index."""
        text_idx, starts = words.windows(window_size)
        min_hashes = words.ngram_hashes(ngram_size)
        for _ in range(window_size - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        is_start = run_start_mask(min_hashes[starts]) | run_start_mask(text_idx)
        minimizers = min_hashes[starts[is_start]]
        is_distinct, _ = flag_distinct_and_repeated(text_idx[is_start], minimizers)
        return (
            sharding.tally(mix_hash64(minimizers), is_distinct),
            np.cumsum(is_start) - 1,
        )

    def extract_segments(shard: pa.Table, responses: pa.Table) -> pa.Table:
        # Sort so that segment ids are deterministic across task retries.
        shard = drop_null_ids(shard).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        words = TokenizedTexts(shard["text"])
        (text_idx, starts), (entries, entry_idx) = words.windows(
            window_size
        ), compute_minimizers(words)
        is_candidate = (
            sharding.outcome(CENSUS, entries, responses)["counts"][entry_idx] > 1
        )
        text_idx = text_idx[is_candidate]
        starts = starts[is_candidate]
        is_start = run_start_mask(starts - np.arange(len(starts))) | run_start_mask(
            text_idx
        )
        buffer, offsets = words.spaced()
        spans = zip(
            offsets[starts[is_start]],
            offsets[starts[np.roll(is_start, -1)] + window_size] + 1,
        )
        doc_keys = shard.select(["shard", "doc_id"]).take(text_idx[is_start])
        segments = pa.array(
            [buffer[start:end].tobytes() for start, end in spans], pa.binary()
        )
        segment_ids = pa.array(np.arange(len(segments)))
        return doc_keys.append_column("stretch", segment_ids).append_column(
            "text", segments
        )

    responses = sharding.ask(
        CENSUS,
        shards,
        lambda shard: compute_minimizers(TokenizedTexts(drop_null_ids(shard)["text"]))[
            0
        ],
    )
    # Non-null keys stop the join from adding a null filter, which would prevent stage reuse.
    schema = "shard int not null, doc_id long, stretch long not null, text binary"
    return cogroup_by_shard(shards, responses, extract_segments, schema)


class _Windows:
    """Sliding windows over one shard's segments, ordered by document id."""

    def __init__(self, segments: pa.Table, size: int) -> None:
        segments = segments.sort_by("stretch")
        self.words = TokenizedTexts(segments["text"])
        text_idx, self.firsts = self.words.windows(size)
        offsets = counts_to_offsets(self.words.n_bytes + 1)
        self.keys = self.words.ngram_hashes(size)[self.firsts].view(np.int64)
        self.doc_ids = segments["doc_id"].to_numpy()[text_idx]
        local_offsets = offsets[self.firsts] - offsets[self.words.bounds[text_idx]]
        self.places = text_idx << _POSITION_BITS | local_offsets
        self.n_bytes = offsets[self.firsts + size] + 1 - offsets[self.firsts]
        _, first_idx, inverse = np.unique(
            self.keys, return_index=True, return_inverse=True
        )
        self.earliest = first_idx[inverse]
        self.distinct = np.sort(first_idx)


def _find_repeated_phrases(
    segments: DataFrame, sharding: Sharding, window_size: int
) -> DataFrame:
    """Return ``shard, first_id, phrase`` for each candidate phrase, read from its first document.

    Windows are identified by their bucket and an independent 64-bit hash, so the probability of
    resolving one to the wrong source is about 1 in 10^13, regardless of corpus size.
    """
    source_fields = ("sources", "places")
    spec = AggregationSpec(
        ("doc_ids", *source_fields), source_fields, _first_occurrences, sort_by="places"
    )

    def build_window_entries(shard: pa.Table) -> tuple[_Windows, Entries]:
        windows = _Windows(shard, window_size)
        unique_idx = windows.distinct
        bucket_hashes = windows.words.ngram_hashes(window_size, seed=1)[
            windows.firsts[unique_idx]
        ]
        return windows, {
            "keys": windows.keys[unique_idx],
            "buckets": sharding.bucket_of(bucket_hashes),
            "doc_ids": windows.doc_ids[unique_idx],
            "sources": np.full(len(unique_idx), shard["shard"][0].as_py()),
            "places": windows.places[unique_idx],
        }

    def request_phrases(shard: pa.Table, responses: pa.Table) -> pa.Table:
        windows, entries = build_window_entries(shard)
        origins = sharding.outcome(spec, entries, responses)
        return _build_phrase_requests(windows, shard["shard"][0].as_py(), origins)

    responses = sharding.ask(
        spec, segments, lambda shard: build_window_entries(shard)[1]
    )
    schema = "shard int, source int, stretch long, start long, n_bytes long"
    return _read_phrases(
        cogroup_by_shard(segments, responses, request_phrases, schema), segments
    )


def _read_phrases(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract the requested phrases from their source segments.

    Requests are salted by requesting shard to avoid skew when every shard needs the same passage.
    """
    join_keys = ["source", "stretch"]
    request = struct("shard", "start", "n_bytes")
    sources = segments.withColumnsRenamed({"shard": "source", "doc_id": "first_id"})
    phrase = col("text").substr(
        (col("start") + 1).cast("int"), col("n_bytes").cast("int")
    )
    return (
        requests.groupBy(
            *join_keys, floor(col("shard") / _SHARDS_PER_SALT).alias("salt")
        )
        .agg(collect_list(request).alias("requests"))
        .join(hint_shuffle_join(sources), join_keys)
        .repartition(task_count(requests.sparkSession), *join_keys, "salt")
        .select("*", inline("requests"))
        .select("shard", "first_id", phrase.alias("phrase"))
    )


def _first_occurrences(values: Entries, firsts: np.ndarray) -> Entries:
    """Select one entry with the smallest ``doc_id`` for each window."""
    doc_ids = values["doc_ids"]
    min_ids = np.repeat(
        np.minimum.reduceat(doc_ids, firsts), np.diff(firsts, append=len(doc_ids))
    )
    min_idx = np.flatnonzero(doc_ids == min_ids)
    selected_idx = min_idx[np.searchsorted(min_idx, firsts)]
    return {name: column[selected_idx] for name, column in values.items()}


def _build_phrase_requests(
    windows: _Windows, shard_id: int, origins: Entries
) -> pa.Table:
    """Merge a shard's duplicate windows into phrases, each identified by its first occurrence.

    A phrase ends wherever any of its occurrences in the shard diverges from the source, so every
    occurrence of a window falls within a complete occurrence of exactly one phrase.
    """
    sources = np.full(len(windows.keys), shard_id, np.int32)
    positions = windows.places.copy()
    is_duplicate = np.zeros(len(windows.keys), bool)
    is_duplicate[
        windows.earliest[windows.doc_ids > windows.doc_ids[windows.earliest]]
    ] = True
    sources[windows.distinct], positions[windows.distinct] = (
        origins["sources"],
        origins["places"],
    )
    is_duplicate[sources != shard_id] = True

    canonical_idx = windows.earliest
    is_boundary = run_start_mask(windows.places >> _POSITION_BITS) | run_start_mask(
        is_duplicate[canonical_idx]
    )
    is_boundary |= run_start_mask(sources[canonical_idx]) | run_start_mask(
        positions[canonical_idx] - windows.places
    )
    can_start, can_end = np.zeros((2, len(canonical_idx)), bool)
    can_start[canonical_idx[is_boundary]] = can_end[
        canonical_idx[np.roll(is_boundary, -1)]
    ] = True

    duplicate_idx = np.flatnonzero(is_duplicate)
    duplicate_idx = duplicate_idx[
        np.lexsort([positions[duplicate_idx], sources[duplicate_idx]])
    ]
    is_start = can_start[duplicate_idx] | np.roll(can_end[duplicate_idx], 1)
    first = duplicate_idx[is_start]
    last = duplicate_idx[np.roll(is_start, -1)]
    return pa.table(
        {
            "shard": np.full(len(first), shard_id, np.int32),
            "source": sources[first],
            "stretch": positions[first] >> _POSITION_BITS,
            "start": positions[first] % (1 << _POSITION_BITS),
            "n_bytes": positions[last] + windows.n_bytes[last] - positions[first],
        }
    )


def _remove_matches(
    shard: pa.Table, phrases: pa.Table, automaton_bytes: int
) -> pa.Table:
    """Scan a shard's documents for its phrases with Aho-Corasick automata and remove the matches.

    Latin-1 maps each byte to one character, which lets the automata match raw UTF-8 bytes.
    """
    words = TokenizedTexts(shard["text"])
    buffer, offsets = words.spaced()
    shard_text = buffer.tobytes().decode("latin-1")
    text_starts = offsets[words.bounds].tolist()
    patterns = [phrase.decode("latin-1") for phrase in phrases["phrase"].to_pylist()]
    first_ids = phrases["first_id"].to_pylist()
    starts, ends = [], []
    for low, high in chunk_by_size(
        np.array([*map(len, patterns)], np.int64), automaton_bytes
    ):
        automaton = ahocorasick.Automaton()
        for pattern, first_id in zip(patterns[low:high], first_ids[low:high]):
            automaton.add_word(pattern, (first_id, len(pattern) - 1))
        automaton.make_automaton()
        for doc_id, start, end in zip(
            shard["doc_id"].to_pylist(), text_starts, text_starts[1:]
        ):
            for match_end, (first_id, span_length) in automaton.iter(
                shard_text[start : end + 1]
            ):
                if doc_id is not None and first_id < doc_id:
                    starts.append(start + match_end - span_length)
                    ends.append(start + match_end)

    is_removed = interval_mask(
        np.searchsorted(offsets, starts), np.searchsorted(offsets, ends), len(words)
    )
    cleaned = buffer[:-1][np.repeat(~is_removed, words.n_bytes + 1)].tobytes()
    bounds = counts_to_offsets(np.where(is_removed, 0, words.n_bytes + 1))[
        words.bounds
    ].tolist()
    texts = pa.array(
        [cleaned[start + 1 : end] for start, end in zip(bounds, bounds[1:])],
        pa.binary(),
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "text": texts.view(pa.string()),
            "n_words": words.counts,
            "n_removed": words.total_per_text(is_removed),
        }
    )
