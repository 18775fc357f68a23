"""Named entity tagging by joining text tokens to a gazetteer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from newsdesk.functions.text import tokens
from newsdesk.operators.lookup import Lookup, estimate_total_bytes
from newsdesk.operators.staging import materialize_and_measure


class Tagger(Protocol):
    """Interface for the entity tagger used by a load: a gazetteer, trained model or custom tagger."""

    def tag(self, df: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
        """Add ``entities``: structs with the ``label`` and ``lemma`` of each entity in ``headline``.

        The array is ordered by position, and is empty if the text is null or has no entities.
        ``key`` must uniquely identify a row.
        """


@dataclass(frozen=True)
class Gazetteer:
    """A dictionary of entity names, tokenized once and reusable across batches.

    Matching is case-sensitive and ignores whitespace. A match is dropped if it overlaps a longer
    match, or an earlier match of the same length.
    """

    phrases: DataFrame
    """``phrase, n_tokens, label, lemma``, where a phrase is a name's tokens joined by spaces."""
    openers: DataFrame
    """``token_hash, n_tokens``: the distinct pairs of first-token hash and phrase length.

    A numeric join key uses less memory than a string. Hash collisions only produce extra
    candidates, which the join to ``phrases`` filters out.
    """
    longest: int
    is_broadcast: bool
    """If true, input that is already partitioned by its key is tagged without a shuffle."""

    @classmethod
    def index(cls, entries: DataFrame) -> Gazetteer:
        """Index ``surface, label, lemma`` rows, keeping the smallest surface per token sequence."""
        phrase = array_join("tokens", " ")
        n_tokens = size("tokens")
        deduplicated = (
            entries.withColumn("tokens", tokens(col("surface")))
            .groupBy(phrase.alias("phrase"), n_tokens.alias("n_tokens"))
            .agg(min_by(struct("label", "lemma"), "surface").alias("entry"))
            .filter(col("n_tokens") > 0)
            .select("phrase", "n_tokens", "entry.*")
        )
        phrases, metrics = materialize_and_measure(
            deduplicated,
            n_bytes=estimate_total_bytes(deduplicated),
            longest=F.max("n_tokens"),
        )
        first_token = substring_index("phrase", " ", 1)
        first_token_index = phrases.select(
            xxhash64(first_token).alias("token_hash"), "n_tokens"
        )
        phrase_lookup = Lookup(phrases, metrics["n_bytes"])
        return cls(
            phrases=phrase_lookup.hinted(),
            openers=Lookup(first_token_index.distinct(), metrics["n_bytes"]).hinted(),
            longest=metrics["longest"] or 1,
            is_broadcast=phrase_lookup.is_small,
        )

    def tag(self, df: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
        """Add ``entities`` as described in :class:`Tagger`, plus ``pos`` and ``n_tokens`` fields.

        The input is scanned once. Non-key columns are attached to each row's first token during
        the lookup, so only input rows and matches reach the single shuffle on the unique key.
        """
        payload = struct(*[column for column in df.columns if column not in key])
        return self._match(df, key, payload).select(*key, "rider.*", "entities")

    def find(self, df: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
        """Return one row per matched entity: ``key, pos, n_tokens, label, lemma``."""
        matches = self._match(df, key, lit(None)).select(*key, inline_outer("entities"))
        return matches.filter(col("pos").isNotNull())

    def _match(self, df: DataFrame, key: Sequence[str], payload: Column) -> DataFrame:
        """Return ``key, rider, entities`` for each row with a match or a non-null payload.

        ``payload`` is passed through as the ``rider`` column.
        """
        candidates = (
            df.select(
                *key, payload.alias("rider"), tokens(col("headline")).alias("tokens")
            )
            .select("*", posexplode_outer("tokens").alias("pos", "token"))
            .select(
                *key,
                when(zeroifnull("pos") == 0, col("rider")).alias("rider"),
                "pos",
                xxhash64("token").alias("token_hash"),
                F.slice("tokens", col("pos") + 1, self.longest).alias("ahead"),
            )
        )
        has_payload = col("rider").isNotNull()
        is_match = col("label").isNotNull()
        matched = (
            candidates.join(self.openers, "token_hash", "left")
            .filter(col("n_tokens").isNotNull() | has_payload)
            .withColumn("phrase", array_join(F.slice("ahead", 1, col("n_tokens")), " "))
            .join(self.phrases, ["phrase", "n_tokens"], "left")
            .filter(is_match | has_payload)
        )
        # A window sorts once, whereas a list aggregation sorts both before and after its shuffle.
        position_window = Window.partitionBy(*key).orderBy("pos", "n_tokens")
        full_window = position_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        match = when(is_match, struct("pos", "n_tokens", "label", "lemma"))
        with_matches = matched.select(
            *key,
            "rider",
            row_number().over(position_window).alias("place"),
            collect_list(match).over(full_window).alias("matches"),
        )
        entities = _resolve_overlaps("matches", self.longest).alias("entities")
        return with_matches.filter(col("place") == 1).select(*key, "rider", entities)


def _resolve_overlaps(matches_col: str, max_tokens: int) -> Column:
    """Resolve overlaps in a position-sorted match array, preferring longer, then earlier matches.

    At most ``max_tokens`` matches start at any token, and overlapping matches start fewer than
    ``max_tokens`` tokens apart, so each match scans a bounded slice regardless of text length.
    """
    search_radius = max_tokens * max_tokens
    return expr(f"""
        filter({matches_col}, (own, i) -> NOT exists(
            slice({matches_col}, greatest(i + 1 - {search_radius}, 1), {2 * search_radius + 1}),
            rival -> rival.pos < own.pos + own.n_tokens
                AND own.pos < rival.pos + rival.n_tokens
                AND (rival.n_tokens > own.n_tokens
                    OR rival.n_tokens = own.n_tokens AND rival.pos < own.pos)))
        """)
