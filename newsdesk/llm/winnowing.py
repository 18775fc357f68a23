"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Uses only built-in column expressions. Text is tokenized into lowercase words, each ``k``-gram gets
a rolling hash, and the minimum of every ``window`` consecutive hashes is selected, taking the
rightmost on a tie. Two texts that share ``k + window - 1`` consecutive words are therefore
guaranteed to share a fingerprint hash, and that entry's position locates the match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from newsdesk.llm.expressions import indices, let

# Thai, kana and ideographs are written without spaces, so each character is treated as a word.
_UNSPACED = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF"
WORD = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED}]]++|[{_UNSPACED}]"

# array_append copies the array, so restart the rolling hash after this many values.
_ROLL_LENGTH = 16


@dataclass(frozen=True)
class Winnowing:
    k: int = 5
    window: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.k < 64 or self.window < 1:
            raise ValueError("k must be from 1 to 63, and the window at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint as ``array<struct<position, hash>>``, with 0-based word positions.

        A text with fewer than ``k`` words is hashed as a single n-gram, and one with fewer than
        ``window`` hashes keeps the minimum. If a text has no words, its non-whitespace characters
        are treated as one word. Only null or blank text has an empty fingerprint.
        """
        lowered = lower(coalesce(text, lit("")))
        symbols = array_remove(array(regexp_replace(lowered, r"\s+", "")), "")
        words = let(
            regexp_extract_all(lowered, lit(WORD), 0),
            lambda matches: when(F.size(matches) > 0, matches).otherwise(symbols),
        )
        word_hashes = transform(words, lambda word: xxhash64(word))
        return let(let(word_hashes, self._rolling_hashes), self._marks)

    def _rolling_hashes(self, word_hashes: Column) -> Column:
        """Compute a cyclic polynomial rolling hash (Buzhash) for each k-gram.

        Each step rotates the previous hash, removes the outgoing word and adds the incoming one.
        """
        n_grams = _n_windows(word_hashes, self.k)

        def compute_initial_hash(start: Column) -> Column:
            terms = (
                _rotate_left(
                    coalesce(get(word_hashes, start + offset), lit(0)),
                    self.k - 1 - offset,
                )
                for offset in range(self.k)
            )
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        def append_next_hash(hashes: Column, start: Column) -> Column:
            rotated = _rotate_left(element_at(hashes, -1), 1)
            without_first = rotated.bitwiseXOR(
                _rotate_left(word_hashes[start - 1], self.k)
            )
            return array_append(
                hashes, without_first.bitwiseXOR(word_hashes[start + (self.k - 1)])
            )

        def hash_chunk(start: Column) -> Column:
            starts = sequence(start, least(start + _ROLL_LENGTH, n_grams) - 1)
            return aggregate(
                F.slice(starts, 2, _ROLL_LENGTH),
                array(compute_initial_hash(start)),
                append_next_hash,
            )

        return flatten(transform(indices(n_grams, _ROLL_LENGTH), hash_chunk))

    def _marks(self, hashes: Column) -> Column:
        def rightmost_argmin(start: Column) -> Column:
            window_hashes = [
                get(hashes, start + offset) for offset in range(self.window)
            ]
            min_position = start
            for offset in range(1, self.window):
                is_min = window_hashes[offset] == least(*window_hashes[: offset + 1])
                min_position = when(is_min, start + offset).otherwise(min_position)
            return min_position

        def build_entry(position: Column) -> Column:
            return struct(position.alias("position"), hashes[position].alias("hash"))

        starts = indices(_n_windows(hashes, self.window))
        return transform(
            array_distinct(transform(starts, rightmost_argmin)), build_entry
        )


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    into: str = "fingerprint",
    winnowing: Winnowing = Winnowing(),
) -> DataFrame:
    """Add or replace a column with the fingerprint of each document's full text, without a shuffle.

    Identical texts have identical fingerprints, and null text has an empty one. All rows and other
    columns are preserved, so empty input gives empty output. Each text and its words must fit in
    task memory.
    """
    return docs.withColumn(into, winnowing.fingerprint(col(text)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""

    def jaccard(left_hashes: Column, right_hashes: Column) -> Column:
        total = F.size(left_hashes) + F.size(right_hashes)
        return let(
            F.size(array_intersect(left_hashes, right_hashes)),
            lambda n_shared: coalesce(try_divide(n_shared, total - n_shared), lit(1.0)),
        )

    return let(
        array_distinct(left["hash"]),
        lambda left_hashes: let(
            array_distinct(right["hash"]),
            lambda right_hashes: jaccard(left_hashes, right_hashes),
        ),
    )


def matching_fingerprint_entries(left: Column, right: Column) -> Column:
    """Return the entries of ``left`` whose hash is also in ``right``, locating the shared text."""
    return let(
        array_intersect(left["hash"], right["hash"]),
        lambda shared_hashes: F.filter(
            left, lambda entry: array_contains(shared_hashes, entry["hash"])
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with hexadecimal hashes."""
    entries = transform(
        fingerprint,
        lambda entry: concat(
            entry["position"].cast("string"), lit(":"), F.hex(entry["hash"])
        ),
    )
    return array_join(entries, ",")


def _n_windows(values: Column, size: int) -> Column:
    """Count the sliding windows of length ``size``. A shorter, non-empty array counts as one."""
    return greatest(F.size(values) - size + 1, least(F.size(values), lit(1)))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
