"""Unsupervised topic modelling of headlines, and each outlet's topic distribution.

A headline is too short to mix topics as LDA assumes, so each is assigned one. The model is a
mixture of unigrams (Nigam et al., 2000), fitted by expectation-maximisation (EM). In each
iteration, tasks compute expected word counts per partition and Spark sums them, so only the model
moves between driver and executors. Feature hashing maps words to a fixed number of slots, which
bounds the model size without dropping any word.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    mode,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from newsdesk.functions.times import week_start
from newsdesk.operators.staging import materialize

log = logging.getLogger(__name__)

# Words whose document frequency is significantly above this share are treated as stop words.
STOP_WORD_SHARE = 0.02
# Cap on the total weight of a text's words, so that long texts do not dominate.
MAX_TEXT_WEIGHT = 3.0
# Topics below this fraction of the mean topic size are pruned and their texts reassigned.
MIN_TOPIC_SIZE = 0.3
SMOOTHING = 0.1
NO_TOPIC = 0


@dataclass(frozen=True)
class TopicModel:
    n_slots: int
    slots: pa.Array
    """The vocabulary: the hash slots in use, excluding stop words."""
    counts: np.ndarray
    """The expected count of each vocabulary slot (row) in each topic (column)."""

    @classmethod
    def fit(
        cls,
        headlines: DataFrame,
        max_topics: int = 16,
        stock_word_share: float = STOP_WORD_SHARE,
        n_slots: int = 1 << 18,
        tolerance: float = 0.01,
        max_iterations: int = 200,
        seed: int = 1,
    ) -> TopicModel:
        """Fit on deduplicated texts, so that widely copied news does not form its own topic.

        The fit converges when an iteration reassigns at most ``tolerance`` of the counts, and at
        most half of the largest change so far. The second condition prevents stopping in the first
        iterations, when changes are small but still growing.
        """
        texts = materialize(headlines.select("headline").distinct())
        slot_counts = _count_non_stop_word_slots(texts, n_slots, stock_word_share)
        # Initialise topics almost identically, so they diverge along the data's main differences.
        jitter = np.random.default_rng(seed).uniform(
            0.8, 1.2, (len(slot_counts), max_topics)
        )
        counts = slot_counts["count"].to_numpy()[:, None] * jitter
        model = cls(n_slots, slot_counts["slot"].combine_chunks(), counts)
        if not len(slot_counts):
            return model
        encoded = materialize(texts.select(model._word_numbers().alias("numbers")))
        model, deltas = model._refit(encoded), [0.0]
        for _ in range(max_iterations):
            model, prev_counts = model._refit(encoded), model.counts
            deltas.append(
                np.abs(model.counts - prev_counts).sum() / 2 / prev_counts.sum()
            )
            if deltas[-1] <= min(tolerance, max(deltas) / 2):
                break
        else:
            log.warning("the topics did not settle in %d passes", max_iterations)
        return model._without_leftovers()._refit(encoded)

    def top_words(self, headlines: DataFrame, n_words: int = 8) -> list[str]:
        """Return the most frequent word in each of a topic's top slots, in topic order."""
        ranked = np.argsort(-self.counts, axis=0, kind="stable")[:n_words].T
        top_slots = self.slots.to_numpy()[ranked]
        labels = dict(
            _explode_words(headlines, self.n_slots)
            .filter(col("slot").isin(np.unique(top_slots).tolist()))
            .groupBy("slot")
            .agg(mode("word", deterministic=True))
            .collect()
        )
        return [
            " ".join(labels[slot] for slot in topic if slot in labels)
            for topic in top_slots
        ]

    def assign(self, headlines: DataFrame) -> DataFrame:
        """Add each headline's 1-based ``topic_no``, or ``NO_TOPIC`` if it has no known word."""

        @arrow_udf("int")
        def predict_topic(word_ids: pa.Array) -> pa.Array:
            text_idx, _, probs = self._chances(word_ids)
            has_words = np.bincount(text_idx, minlength=len(word_ids)) > 0
            return pa.array(
                np.where(has_words, probs.argmax(axis=1) + 1, NO_TOPIC), pa.int32()
            )

        return headlines.withColumn("topic_no", predict_topic(self._word_numbers()))

    def weekly_mix(self, headlines: DataFrame) -> DataFrame:
        """Count headlines per account, UTC week and topic, with each topic's share of the week."""
        counts = (
            self.assign(headlines)
            .groupBy("account", week_start("date").alias("week"), "topic_no")
            .agg(count("*").alias("n_headlines"))
        )
        total = F.sum("n_headlines").over(Window.partitionBy("account", "week"))
        top_words = get(lit(["", *self.top_words(headlines)]), "topic_no")
        return counts.withColumns(
            {"share": col("n_headlines") / total, "top_words": top_words}
        )

    def _word_numbers(self) -> Column:
        """Encode a headline's in-vocabulary words as row indices into ``counts``."""
        vocabulary = self.slots

        @arrow_udf("array<int>")
        def encode_slots(slots: pa.Array) -> pa.Array:
            word_ids = pc.index_in(pc.list_flatten(slots), value_set=vocabulary)
            text_idx = _get_parent_indices(slots)[np.asarray(word_ids.is_valid())]
            offsets = np.searchsorted(text_idx, np.arange(len(slots) + 1))
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), word_ids.drop_null()
            )

        words = _uncapitalised_words(lower("headline"))
        return encode_slots(
            transform(words, lambda word: _hash_to_slot(word, self.n_slots))
        )

    def _without_leftovers(self) -> TopicModel:
        """Prune undersized topics and sort the rest by descending size."""
        sizes = self.counts.sum(axis=0)
        retained = np.argsort(-sizes)[
            : np.count_nonzero(sizes >= MIN_TOPIC_SIZE * sizes.mean())
        ]
        return replace(self, counts=self.counts[:, retained])

    def _refit(self, encoded: DataFrame) -> TopicModel:
        totals = (
            encoded.mapInArrow(self._expected_counts, "cell bigint, count double")
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(self.counts.shape)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        return replace(self, counts=counts)

    def _expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.counts.shape)
        for batch in batches:
            text_idx, word_idx, probs = self._chances(batch["numbers"])
            np.add.at(counts, word_idx, probs[text_idx] * _word_weights(text_idx))
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    def _chances(
        self, word_ids: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's text and vocabulary indices, and each text's topic probabilities."""
        text_idx = _get_parent_indices(word_ids)
        word_idx = pc.list_flatten(word_ids).to_numpy()
        smoothed = self.counts + SMOOTHING
        topic_sizes = smoothed.sum(axis=0) + SMOOTHING
        scores = np.tile(np.log(topic_sizes), (len(word_ids), 1))
        np.add.at(
            scores,
            text_idx,
            np.log(smoothed / topic_sizes)[word_idx] * _word_weights(text_idx),
        )
        probs = np.exp(scores - scores.max(axis=1, keepdims=True))
        return text_idx, word_idx, probs / probs.sum(axis=1, keepdims=True)


def _get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _word_weights(text_idx: np.ndarray) -> np.ndarray:
    return np.minimum(1, MAX_TEXT_WEIGHT / np.bincount(text_idx)[text_idx])[:, None]


def _count_non_stop_word_slots(
    texts: DataFrame, n_slots: int, stock_word_share: float
) -> pa.Table:
    """Return ``slot, count`` for all words except stop words.

    A stop word exceeds ``stock_word_share`` by more than three standard errors. Capitalised words
    are also excluded, because names would produce topics about individual people and places.
    """
    threshold = stock_word_share * texts.count()
    slot_counts = _explode_words(texts, n_slots).groupBy("slot").count()
    vocabulary = slot_counts.filter(
        col("count") <= threshold + 3 * math.sqrt(threshold)
    )
    return vocabulary.toArrow().sort_by("slot")


def _explode_words(texts: DataFrame, n_slots: int) -> DataFrame:
    words = texts.select(explode(_uncapitalised_words(col("headline"))).alias("word"))
    return words.withColumn("slot", _hash_to_slot(col("word"), n_slots))


def _hash_to_slot(word: Column, n_slots: int) -> Column:
    return pmod(xxhash64(word), lit(n_slots))


def _uncapitalised_words(text: Column) -> Column:
    """Extract distinct lowercase words of three or more letters, and words in caseless scripts."""
    pattern = r"(?<!\p{L})(?:\p{Ll}{3,}+|\p{Lo}[\p{Lo}\p{Lm}\p{M}]*+)(?!\p{L})"
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))
