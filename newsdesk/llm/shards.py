"""Corpus-wide n-gram aggregation without shuffling one row per n-gram.

Texts are partitioned into *shards* of a few megabytes and n-gram hashes into *buckets*. Both counts
scale with the corpus, so each fits in a task. A shard pre-aggregates its entries by key and sends
them as *messages*, which are rows of packed arrays. Buckets aggregate these and send responses.

Each task sends at most ``MAX_FAN_OUT`` messages, which avoids tiny messages at any scale. With more
buckets than that, intermediate *relays* each aggregate a group of shards for a range of buckets, as
in a tree aggregation. This bounds the entries a task receives per n-gram, even for hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from newsdesk.llm.arrays import counts_to_offsets, releasing_memory, run_start_mask
from newsdesk.session import task_count

SHARD_BYTES = 4 * 1024 * 1024
MAX_FAN_OUT = 4096

_SHARDS_PER_BUCKET = 3
_TAG_BITS = 32
_NUMBER = np.dtype("<i8")

Entries = dict[str, np.ndarray]
"""Parallel arrays of 64-bit integers: ``keys``, ``buckets`` and one array per value field."""


@dataclass(frozen=True)
class AggregationSpec:
    """Defines which fields are ``sent`` with each key and which of those are ``returned``.

    ``merge`` takes values sorted by key and each key's start offset, and returns one set of values
    per key. Merging partial results must equal merging everything at once. Entries are shuffled in
    key order, or ordered by the ``sort_by`` field, which can be set to improve compression.
    """

    sent: tuple[str, ...]
    returned: tuple[str, ...]
    merge: Callable[[Entries, np.ndarray], Entries]
    sort_by: str | None = None

    def merged(self, entries: Entries) -> tuple[Entries, np.ndarray]:
        """Aggregate by key and bucket, returning the result and each input entry's index in it.

        Responses reference entries by index, so the order must be deterministic across machines.
        """
        order = np.argsort(entries["keys"], stable=bool(self.sort_by))
        is_start = run_start_mask(entries["keys"][order]) | run_start_mask(
            entries["buckets"][order]
        )
        inverse = np.empty(len(order), np.int32)
        inverse[order] = np.cumsum(is_start, dtype=np.int32) - 1
        merged = self.merge(
            {name: entries[name][order] for name in self.sent}, is_start.nonzero()[0]
        )
        order = order[is_start]
        merged |= {name: entries[name][order] for name in ("keys", "buckets")}
        if not self.sort_by:
            return merged, inverse
        order = np.argsort(merged[self.sort_by], stable=True)
        return {name: column[order] for name, column in merged.items()}, np.argsort(
            order
        )[inverse]


def _sum_counts(values: Entries, firsts: np.ndarray) -> Entries:
    return {"counts": np.add.reduceat(values["counts"], firsts)}


CENSUS = AggregationSpec(("counts",), ("counts",), _sum_counts)


@dataclass(frozen=True)
class Sharding:
    """A routing plan. Bucket ids have ``n_hops`` base-``fan_out`` digits, one resolved per hop."""

    n_buckets: int
    n_hops: int
    fan_out: int

    @classmethod
    def plan(cls, docs: DataFrame, n_bytes: int, shard_bytes: int) -> Sharding:
        """Plan enough shards to hold ``n_bytes`` of text and give every task some work."""
        min_buckets = math.ceil(n_bytes / shard_bytes / _SHARDS_PER_BUCKET)
        n_buckets = max(min_buckets, task_count(docs.sparkSession))
        n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_buckets)
        return cls(
            n_buckets, n_hops, next(n for n in count(1) if n**n_hops >= n_buckets)
        )

    def shard_of(self, *columns: str) -> Column:
        n_shards = lit(self.n_buckets * _SHARDS_PER_BUCKET)
        return pmod(xxhash64(*columns), n_shards).cast("int").alias("shard")

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> _TAG_BITS) * np.uint64(self.n_buckets) >> _TAG_BITS).view(
            np.int64
        )

    def tally(self, hashes: np.ndarray, counts: np.ndarray | int = 1) -> Entries:
        """Build entries for the ``CENSUS`` aggregation, which counts each hash across the corpus.

        Only the bucket and low 32 bits of each hash are shuffled. Hashes that collide on both are
        counted together, so counts may be overestimated but never underestimated.
        """
        buckets = self.bucket_of(hashes)
        keys = buckets << _TAG_BITS | hashes.astype(np.uint32)
        return {
            "keys": keys,
            "buckets": buckets,
            "counts": np.full(len(keys), counts, np.int64),
        }

    def ask(
        self,
        spec: AggregationSpec,
        rows: DataFrame,
        build_entries: Callable[[pa.Table], Entries],
    ) -> DataFrame:
        """Aggregate entries across all shards and return updates for those whose values changed.

        ``rows`` must have a ``shard`` column. Apply a shard's responses with :meth:`outcome`.
        """

        @releasing_memory
        def send_entries(shard: pa.Table) -> pa.Table:
            return self._forward(
                spec, build_entries(shard), shard["shard"][0].as_py(), hop=1
            )

        messages = rows.groupBy("shard").applyInArrow(
            send_entries, _schema(self._carried(spec, hop=1))
        )
        return self._answers(spec, messages, hop=1).withColumnRenamed(
            "receiver", "shard"
        )

    def outcome(
        self, spec: AggregationSpec, entries: Entries, responses: pa.Table, hop: int = 1
    ) -> Entries:
        """Return the corpus-wide aggregate for each of the ``entries`` sent by a shard or relay."""
        merged, inverse = spec.merged(entries)
        if responses.num_rows:
            digits = self._digits(merged["buckets"], hop)
            starts = counts_to_offsets(np.bincount(digits))[
                responses["sender"].to_numpy() % self.fan_out
            ]
            sent_idx = np.repeat(
                starts, _message_lengths(responses)
            ) + _unpack_messages(responses, "entry_numbers")
            changed_idx = np.argsort(digits, kind="stable")[sent_idx]
            for name in spec.returned:
                merged[name][changed_idx] = _unpack_messages(responses, name)
        return {name: merged[name][inverse] for name in spec.returned}

    def _answers(
        self, spec: AggregationSpec, messages: DataFrame, hop: int
    ) -> DataFrame:
        """Build the responses from this hop's receivers, recursively resolving later hops first."""

        def unpack_entries(received: pa.Table) -> Entries:
            entries = {
                name: _unpack_messages(received, name)
                for name in self._carried(spec, hop)
            }
            return {"buckets": np.zeros(len(entries["keys"]), np.int8), **entries}

        @releasing_memory
        def relay_entries(received: pa.Table) -> pa.Table:
            entries = unpack_entries(received.sort_by("sender"))
            return self._forward(
                spec, entries, received["receiver"][0].as_py(), hop + 1
            )

        @releasing_memory
        def build_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            if hop < self.n_hops:
                received = received.sort_by("sender")
            entries = unpack_entries(received)
            starts = counts_to_offsets(_message_lengths(received))
            aggregated = self.outcome(spec, entries, responses, hop + 1)
            changed_idx = np.flatnonzero(
                np.any(
                    [aggregated[name] != entries[name] for name in aggregated], axis=0
                )
            )
            message_idx = np.searchsorted(starts, changed_idx, "right") - 1
            payload = {"entry_numbers": changed_idx - starts[message_idx]}
            payload |= {
                name: values[changed_idx] for name, values in aggregated.items()
            }
            requesters = received["sender"].to_numpy()[message_idx]
            return _pack_messages(received["receiver"][0].as_py(), requesters, payload)

        received = messages.groupBy("receiver")
        schema = _schema(("entry_numbers", *spec.returned))
        if hop == self.n_hops:
            return received.applyInArrow(
                lambda table: build_responses(table, table[:0]), schema
            )
        relayed = received.applyInArrow(
            relay_entries, _schema(self._carried(spec, hop + 1))
        )
        downstream_responses = self._answers(spec, relayed, hop + 1).groupBy("receiver")
        return received.cogroup(downstream_responses).applyInArrow(
            build_responses, schema
        )

    def _forward(
        self, spec: AggregationSpec, entries: Entries, sender: int, hop: int
    ) -> pa.Table:
        """Pre-aggregate and route entries. Receiver ids encode sender group, then bucket prefix."""
        merged, _ = spec.merged(entries)
        digits = self._digits(merged["buckets"], hop)
        n_ranges = self.fan_out ** (hop - 1)
        order = np.argsort(digits, kind="stable")
        group, prefix = divmod(
            sender // _SHARDS_PER_BUCKET if hop == 1 else sender, n_ranges
        )
        base_receiver = (group // self.fan_out * n_ranges + prefix) * self.fan_out
        payload = {name: merged[name][order] for name in self._carried(spec, hop)}
        return _pack_messages(
            sender, base_receiver + digits[order].astype(np.int32), payload
        )

    def _digits(self, buckets: np.ndarray, hop: int) -> np.ndarray:
        return (buckets // self.fan_out ** (self.n_hops - hop) % self.fan_out).astype(
            np.uint16
        )

    def _carried(self, spec: AggregationSpec, hop: int) -> tuple[str, ...]:
        return (
            ("keys", *spec.sent)
            if hop == self.n_hops
            else ("keys", "buckets", *spec.sent)
        )


def cogroup_by_shard(
    rows: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``rows`` and ``messages`` by shard and apply ``func`` to each group."""
    cogrouped = rows.groupBy("shard").cogroup(messages.groupBy("shard"))
    return cogrouped.applyInArrow(releasing_memory(func), schema)


def _pack_messages(sender: int, receivers: np.ndarray, payload: Entries) -> pa.Table:
    """Build one message per run of equal ``receivers``, containing its slice of each array.

    Slices use byte stream split encoding: all first bytes, then all second bytes, and so on. This
    groups the mostly identical high bytes so that they compress well in the shuffle.
    """
    run_starts = np.flatnonzero(run_start_mask(receivers))
    spans = list(pairwise([*run_starts.tolist(), len(receivers)]))

    def encode_slices(values: np.ndarray) -> pa.Array:
        planes = (
            values.astype(_NUMBER, copy=False)
            .view(np.uint8)
            .reshape(-1, _NUMBER.itemsize)
            .T
        )
        return pa.array(
            [planes[:, low:high].tobytes() for low, high in spans], pa.binary()
        )

    return pa.table(
        {
            "sender": np.full(len(run_starts), sender, np.int32),
            "receiver": receivers[run_starts],
            **{name: encode_slices(values) for name, values in payload.items()},
        }
    )


def _unpack_messages(messages: pa.Table, name: str) -> np.ndarray:
    """Decode the field ``name`` from all messages into a single array."""
    buffers = (
        np.frombuffer(blob, np.uint8) for blob in [b"", *messages[name].to_pylist()]
    )
    planes = np.hstack([buffer.reshape(_NUMBER.itemsize, -1) for buffer in buffers])
    return planes.T.ravel().view(_NUMBER)


def _message_lengths(messages: pa.Table) -> np.ndarray:
    return pc.binary_length(messages.columns[-1]).to_numpy() // _NUMBER.itemsize


def _schema(fields: tuple[str, ...]) -> str:
    return ", ".join(
        ["sender int", "receiver int", *(f"{name} binary" for name in fields)]
    )
