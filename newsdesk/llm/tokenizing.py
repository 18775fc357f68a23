"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from newsdesk.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    releasing_memory,
)
from newsdesk.llm.words import hash_spans

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are passed between pipeline steps as binary values packed with this dtype.
ID_TYPE = np.dtype("<u4")

# Larger slices contain more repeated words, so they need fewer lookups.
SLICE_BYTES = 4 * 1024 * 1024

_CACHE_BYTES = 32 * 1024 * 1024
_CACHE_SLOTS = 1 << 22
_CACHE_SCHEMA = pa.schema(
    {"slot": pa.int32(), "piece": pa.binary(), "ids": pa.binary()}
)
_PIECES_PER_CALL = 128

# Bytes that are or can begin a whitespace character in UTF-8.
_MAYBE_WHITESPACE_MASK = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PROBE_TEXT = "It's  a small test, isn't it?\nYes... 12,5 km.\n\n\tÉté ΟΔΟΣ. e\u0301 'll  日本語。 x "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class TextEncoder:
    """Encodes full texts in Spark tasks, appending ``eos_id`` to each as the only special token.

    Most tokenizers pre-tokenize at word boundaries, so a text can be encoded piece by piece. Pieces
    repeat often, so each worker keeps a bounded cache of their token ids. If splitting changes how
    the tokenizer encodes a probe text, texts are encoded without splitting instead.

    The tokenizer file is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str, eos_id: int) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        piece_encoder = _PieceEncoder.of(tokenizer)
        probe_ids, _ = piece_encoder.encode(pa.array([_PROBE_TEXT]))
        self._may_cut = (
            probe_ids.tolist()
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        self._end_id = eos_id
        # Workers reuse broadcast values across tasks, so the piece cache persists too.
        self._parts = spark.sparkContext.broadcast(vars(piece_encoder))

    @releasing_memory
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts are treated as empty."""
        encoder = _PieceEncoder(**self._parts.value)
        if self._may_cut:
            ids, offsets = encoder.encode(texts)
        else:
            ids, offsets = _encode_full_texts(
                encoder.tokenizer, to_binary_array(*flatten_bytes(texts))
            )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


@dataclass(frozen=True)
class _PieceEncoder:
    tokenizer: Tokenizer
    begins_word: np.ndarray
    ends_word: np.ndarray
    memo: list[pa.RecordBatch]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> _PieceEncoder:
        """Build an encoder, finding word boundaries by end-of-word suffix or byte-level space."""
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        begins, ends = np.zeros((2, max(vocabulary.values()) + 1), bool)
        if suffix:
            ends[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        else:
            begins[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.startswith("Ġ")
                ]
            ] = True
        return cls(tokenizer, begins, ends, [])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        splits = _piece_offsets(data, offsets)
        pieces = to_binary_array(data, splits).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(splits, offsets)] // ID_TYPE.itemsize,
        )

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding and caching any cache misses.

        Hash slots cheaply prefilter the cache; only the remaining entries are compared bytewise.
        """
        while sum(batch.nbytes for batch in self.memo) > _CACHE_BYTES:
            # Evict the newest batch, since the oldest ones hold the most frequent pieces.
            self.memo.pop()
        data, offsets = flatten_bytes(distinct_pieces)
        slots = (
            hash_spans(data, offsets[:-1], np.diff(offsets)) % _CACHE_SLOTS
        ).astype(np.int32)
        slot_mask = np.zeros(_CACHE_SLOTS, bool)
        slot_mask[slots] = True
        cached = pa.Table.from_batches(self.memo, _CACHE_SCHEMA)
        cached = cached.filter(slot_mask[cached["slot"].to_numpy()])

        id_chunks = cached["ids"].chunks
        positions = np.array(
            pc.index_in(distinct_pieces, cached["piece"]).fill_null(-1)
        )
        misses = np.flatnonzero(positions < 0)
        uncached_texts = distinct_pieces.take(misses).view(pa.string())
        is_word = np.array(pc.match_substring_regex(uncached_texts, r"^ \pL+$"), bool)
        for indices, encode in (misses[is_word], self._encode_words), (
            misses[~is_word],
            self._encode_apart,
        ):
            positions[indices] = sum(map(len, id_chunks)) + np.arange(len(indices))
            pieces = distinct_pieces.take(indices)
            id_chunks.append(to_binary_array(*encode(pieces)))
            if len(indices):
                self.memo.append(
                    pa.record_batch(
                        [slots[indices], pieces, id_chunks[-1]], _CACHE_SCHEMA
                    )
                )
        return pa.concat_arrays(id_chunks).cast(pa.large_binary()).take(positions)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as concatenated text, which is twice as fast, then split by word."""
        data, offsets = flatten_bytes(words)
        lines = to_binary_array(
            data, np.append(offsets[:-1:_PIECES_PER_CALL], offsets[-1])
        )
        ids, _ = _encode_full_texts(self.tokenizer, lines)
        word_starts = np.flatnonzero(
            self.begins_word[ids] | np.roll(self.ends_word[ids], 1)
        )
        if len(word_starts) != len(words):
            return self._encode_apart(words)
        return ids, np.append(word_starts, len(ids))

    def _encode_apart(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], [np.zeros(0, np.int64)]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = _decode_strings(pieces[start : start + _PIECES_PER_CALL])
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.array(ids, ID_TYPE), counts_to_offsets(np.concatenate(counts))


def _piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits fall before a word's leading space, between a letter and a following period or comma,
    and around an isolated newline.
    """
    is_nonspace = ~_MAYBE_WHITESPACE_MASK[data]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (data[:-1] == ord(" ")) & is_nonspace[1:]
    split_mask[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    newlines = newlines[
        is_nonspace[newlines - 1]
        & (data[newlines - 1] < 0x80)
        & is_nonspace[newlines + 1]
    ]
    split_mask[newlines] = split_mask[newlines + 1] = split_mask[offsets] = True
    return np.flatnonzero(split_mask)


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one text per call; larger batches would spawn threads that compete with Spark tasks."""
    ids, offsets = [], [0]
    for text in _decode_strings(texts):
        ids += tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        offsets.append(len(ids))
    return np.array(ids, ID_TYPE), np.array(offsets)


def _decode_strings(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]
