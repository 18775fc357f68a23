"""Pack documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. Chunk lengths are bucketed into size classes, a
linear program over that histogram produces a bin-packing plan, and each chunk is assigned to a
sequence by its rank within its class. Only the histogram is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from newsdesk.llm.arrays import to_binary_array, concat_ranges, chunk_by_text_bytes
from newsdesk.llm.cutting_stock import Plan, plan_bins
from newsdesk.llm.expressions import array_literal
from newsdesk.llm.tokenizing import ID_TYPE, SLICE_BYTES, TextEncoder
from newsdesk.operators.lookup import hint_shuffle_join
from newsdesk.operators.staging import materialize

SEQUENCE_TOKENS = 4096
LENGTH_CLASSES = 512


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    pad_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows and pack them into training sequences.

    ``id_bytes`` is the width of a token id, using the narrowest supported type that fits the
    vocabulary. 16-bit ids take about as much space as the text, and are materialized once and
    shuffled twice.
    """
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab()
    id_type = (
        np.dtype("<u2")
        if max(*vocabulary.values(), eos_id, pad_id) < 2**16
        else ID_TYPE
    )
    assigned_chunks = assign_chunks_to_sequences(
        tokenize_into_chunks(docs, tokenizer_path, eos_id, capacity, id_type), capacity
    )
    sequences = assemble_sequences(assigned_chunks, pad_id, capacity, id_type)
    return sequences.withColumn("id_bytes", lit(id_type.itemsize))


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize ``doc_id, text`` into ``doc_id, start, length, doc_tokens, ids``.

    Each document's token ids are terminated with ``eos_id`` and split every ``capacity`` tokens.
    ``ids`` holds them as packed ``id_type`` values. Null or empty text produces only ``eos_id``, and
    a long text is tokenized in full within one task. Each row is treated as a separate document,
    even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, eos_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in chunk_by_text_bytes(batch["text"], SLICE_BYTES):
                ids, doc_offsets = encoder.encode(batch["text"][low:high])
                n_chunks = -(-np.diff(doc_offsets) // capacity)
                doc_indices = np.repeat(np.arange(high - low), n_chunks)
                starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
                chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(low + doc_indices),
                        "start": starts,
                        "length": np.diff(chunk_offsets),
                        "doc_tokens": np.diff(doc_offsets)[doc_indices],
                        "ids": to_binary_array(
                            ids.astype(id_type, copy=False), chunk_offsets
                        ),
                    }
                )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, schema
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, n_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id, start, length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. For planning, lengths are
    rounded up to one of ``n_classes`` size classes, which wastes half a class width per chunk on
    average. Empty input produces no sequences. Raises ``ValueError`` if a length is not between 1
    and ``capacity``.
    """
    class_width = next(
        n for n in range(-(-capacity // n_classes), capacity + 1) if capacity % n == 0
    )
    indexed_chunks = materialize(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("piece_no"),
            ceil(col("length") / class_width).alias("size"),
            struct("*").alias("piece"),
        )
    )
    class_counts = np.zeros(capacity // class_width, np.int64)
    for size, count in indexed_chunks.groupBy("size").count().collect():
        if size not in range(1, len(class_counts) + 1):
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        class_counts[size - 1] = count

    chunk_metadata = indexed_chunks.select(
        "piece_no", "size", "piece.doc_id", "piece.start", "piece.length"
    )
    # Safe to broadcast: the plan has at most a few patterns per class, regardless of chunk count.
    slots = broadcast(_build_slot_ranges(chunks.sparkSession, plan_bins(class_counts)))
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    assignments = (
        _rank_within_class(chunk_metadata, class_counts)
        .join(slots, "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("piece_no", "sequence_id", "offset")
    )
    return indexed_chunks.join(hint_shuffle_join(assignments), "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_chunks: DataFrame,
    pad_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Concatenate assigned chunks into ``sequence_id, n_tokens, offsets, doc_ids, starts, ids``.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two. ``offsets`` holds each
    chunk's position in the sequence, for building attention masks, and ``starts`` holds its position
    in the source document.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "start", "ids")))
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, id_type).tobytes())
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.start").alias("starts"),
            rpad(
                concatenated_ids,
                (padded_length * id_type.itemsize).cast("int"),
                padding,
            ).alias("ids"),
        )
    )


def _rank_within_class(chunks: DataFrame, class_counts: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` to the chunks within each size class.

    To avoid skew, a class of n chunks is salted into sqrt(n) groups, so each window partition holds
    at most about sqrt(n) rows.
    """
    n_salts = array_literal(
        np.ceil(np.sqrt(class_counts)).astype(int).tolist(), "bigint"
    )
    chunk_hash = xxhash64(coalesce("doc_id", "piece_no"), "start")
    salted = chunks.withColumn(
        "salt", pmod(chunk_hash, n_salts[(col("size") - 1).cast("int")])
    )
    n_preceding = F.sum("count").over(Window.partitionBy("size").orderBy("salt")) - col(
        "count"
    )
    rank_offsets = (
        salted.groupBy("size", "salt")
        .count()
        .select("size", "salt", n_preceding.alias("base"))
    )
    salt_window = Window.partitionBy("size", "salt").orderBy(
        "doc_id", "start", "length", "piece_no"
    )
    return salted.join(hint_shuffle_join(rank_offsets), ["size", "salt"]).withColumn(
        "rank", col("base") + row_number().over(salt_window) - 1
    )


def _build_slot_ranges(spark: SparkSession, plan: Plan) -> DataFrame:
    """Build a lookup table of the chunk rank range assigned to each pattern and size class."""
    rows, next_rank, first_sequence = [], {}, 0
    for pattern, n_sequences in plan:
        for size in (np.flatnonzero(pattern) + 1).tolist():
            first_rank = next_rank.get(size, 0)
            per_sequence = int(pattern[size - 1])
            next_rank[size] = first_rank + per_sequence * n_sequences
            rows.append(
                (size, first_rank, next_rank[size], first_sequence, per_sequence)
            )
        first_sequence += n_sequences
    column_names = ["size", "first_rank", "end_rank", "first_sequence", "per_sequence"]
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
