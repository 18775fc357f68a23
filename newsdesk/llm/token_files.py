"""Store a corpus as a single stream of token ids, in Simple-8b files that support random access.

Each file is a sequence of little-endian 64-bit integers::

    words        the encoded token ids
    block_words  the word offset of each block, then the total word count
    block_ids    the token offset of each block, then the total token count
    doc_starts   the token offset of each document, then the total token count
    doc_ids      the non-null document ids; documents with a null id come last
    footer       the lengths of the five sections above, then MAGIC
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from newsdesk.llm import simple8b
from newsdesk.llm.arrays import to_binary_array, chunk_by_size, chunk_by_text_bytes
from newsdesk.llm.task_files import (
    Batches,
    create_unique_file,
    open_file,
    read_manifest,
    write_files,
)
from newsdesk.llm.tokenizing import ID_TYPE, SLICE_BYTES, TextEncoder
from newsdesk.session import task_count

MAGIC = b"S8BIDS01"
IDS_PER_FILE = 1 << 26

_MANIFEST_SCHEMA = "name string, part long, start_in_part long, n_tokens long"
_NUMBER = np.dtype("<i8")
_FOOTER_BYTES = 5 * _NUMBER.itemsize + len(MAGIC)
_IDS_PER_BATCH = 1 << 20

# A chunk of tokenized documents: (doc_id column, flattened token ids, per-document offsets).
_Encoded = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    eos_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Write the token ids of each ``text``, followed by ``eos_id``, in ascending ``doc_id`` order.

    A null or empty text produces only ``eos_id``. Rows are not deduplicated. Ties on ``doc_id`` are
    broken by a hash of the text, and null ids sort last. Other columns are ignored, and empty input
    produces an empty manifest.

    The shuffle happens before tokenization because the texts are smaller than their token ids.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, eos_id)

    def write_partition(batches: Batches, output_dir: str) -> Batches:
        chunks = (
            (batch["doc_id"][low:high], *encoder.encode(batch["text"][low:high]))
            for batch in batches
            for low, high in chunk_by_text_bytes(
                batch["text"], min(SLICE_BYTES, ids_per_file)
            )
        )
        partition_id = TaskContext.get().partitionId()
        start = 0
        for first_chunk in chunks:
            name, stream = create_unique_file(output_dir, ".s8b")
            with stream:
                n_tokens = _write_file(
                    stream, chain([first_chunk], chunks), ids_per_file
                )
            entry = {
                "name": name,
                "part": partition_id,
                "start_in_part": start,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += n_tokens

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(task_count(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_files(sorted_df, directory, write_partition, _MANIFEST_SCHEMA)


def list_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``path, start, n_tokens`` for each file; ``start`` is its global token offset."""
    manifest_df = read_manifest(spark, directory, _MANIFEST_SCHEMA)
    # This collects only one row per writer task.
    totals = dict(sorted(manifest_df.groupBy("part").agg(F.sum("n_tokens")).collect()))
    starts = [*accumulate(totals.values(), initial=0)][:-1]
    offsets = pa.table(
        [pa.array(totals, pa.int64()), pa.array(starts, pa.int64())], ["part", "base"]
    )
    return manifest_df.join(broadcast(spark.createDataFrame(offsets)), "part").select(
        "path", (col("base") + col("start_in_part")).alias("start"), "n_tokens"
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each document, with little-endian 32-bit ids."""

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["path"]) as source:
                yield from TokenFile(source).documents(entry["start"])

    files_df = list_token_files(spark, directory).repartitionByRange(
        task_count(spark), "start"
    )
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """A random-access token file reader that decodes only the blocks covering a requested range."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer = source.read_at(_FOOTER_BYTES, max(source.size() - _FOOTER_BYTES, 0))
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_words, *lengths = np.frombuffer(footer[: -len(MAGIC)], _NUMBER).tolist()
        self._source = source
        sections = np.split(
            self._numbers(n_words, n_words + sum(lengths)), np.cumsum(lengths[:-1])
        )
        self._block_words, self._block_ids, self.doc_starts, self.doc_ids = sections

    def read(self, start: int, stop: int) -> np.ndarray:
        start_block = np.searchsorted(self._block_ids, start, "right") - 1
        stop_block = np.searchsorted(self._block_ids, stop)
        words = self._numbers(
            self._block_words[start_block], self._block_words[stop_block]
        ).view("<u8")
        return simple8b.decode(words, ID_TYPE)[start - self._block_ids[start_block] :][
            : stop - start
        ]

    def documents(self, file_start: int) -> Batches:
        null_ids = pa.nulls(len(self.doc_starts) - 1 - len(self.doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(self.doc_ids), null_ids])
        for low, high in chunk_by_size(np.diff(self.doc_starts), _IDS_PER_BATCH):
            offsets = self.doc_starts[low : high + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[low:high],
                    "start": offsets[:-1] + file_start,
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        self.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )

    def _numbers(self, start: int, stop: int) -> np.ndarray:
        size = _NUMBER.itemsize
        return np.frombuffer(
            self._source.read_at((stop - start) * size, start * size), _NUMBER
        )


def _write_file(
    stream: pa.NativeFile, chunks: Iterator[_Encoded], ids_per_file: int
) -> int:
    """Write chunks until the input is exhausted or the file is full, and return the token count."""
    block_words = []
    block_ids = []
    doc_starts = []
    doc_ids = []
    n_words = n_ids = 0
    for chunk_doc_ids, token_ids, offsets in chunks:
        words, block_starts = simple8b.encode(token_ids)
        stream.write(words.astype("<u8", copy=False))
        block_words.append(block_starts + n_words)
        block_ids.append(np.arange(len(block_starts)) * simple8b.BLOCK_VALUES + n_ids)
        doc_starts.append(offsets[:-1] + n_ids)
        doc_ids.append(np.array(chunk_doc_ids.drop_null()))
        n_words = n_words + len(words)
        n_ids = n_ids + len(token_ids)
        if n_ids >= ids_per_file:
            break
    parts = (
        [*block_words, [n_words]],
        [*block_ids, [n_ids]],
        [*doc_starts, [n_ids]],
        doc_ids,
    )
    sections = [np.concatenate(part) for part in parts]
    stream.write(
        np.concatenate([*sections, [n_words, *map(len, sections)]]).astype(_NUMBER)
    )
    stream.write(MAGIC)
    return n_ids
