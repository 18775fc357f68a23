from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from newsdesk.llm import simple8b
from newsdesk.llm.task_files import open_file
from newsdesk.llm.token_files import (
    TokenFile,
    list_token_files,
    read_token_files,
    write_token_files,
)
from newsdesk.llm.tokenizing import tokenizer_file
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

UINT_LISTS = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=150)
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return tokenizer_file("byte_bpe_50k.json")


@settings(max_examples=200)
@given(st.lists(UINT_LISTS, max_size=5), st.sampled_from([1, 7, 130, 1024]))
def test_decoding_can_start_at_every_block(value_lists, block_size):
    values = np.array(sum(value_lists, []), np.uint64)
    words, block_offsets = simple8b.encode(values, block_size)
    assert len(block_offsets) == -(-len(values) // block_size)
    for block_index, offset in enumerate(block_offsets):
        assert (
            simple8b.decode(words[offset:]).tolist()
            == values[block_index * block_size :].tolist()
        )


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_packs_max_values_into_one_word(selector):
    count = int(simple8b.COUNTS[selector])
    width = int(simple8b.WIDTHS[selector])
    words, _ = simple8b.encode(np.full(count, 2**width - 1, np.uint64))
    assert words.tolist() == [selector << 60 | 2 ** (count * width) - 1]


def test_value_over_sixty_bits_is_escaped():
    words, _ = simple8b.encode(np.array([0xA << 60 | 5], np.uint64))
    assert words.tolist() == [0xA, 15 << 60 | 5]


def test_round_trip_returns_all_documents_in_order(spark, tmp_path, tokenizer_path):
    rows = [
        (n * 7 % 61, generate_text(n, 9 * n)) for n in range(61)
    ] + make_edge_case_rows()
    output_dir = f"{tmp_path}/a b"
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_path, 0, ids_per_file=3000
    )
    result = read_token_files(spark, output_dir).orderBy("start").collect()

    encode = Tokenizer.from_file(tokenizer_path).encode
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in result
    ) == Counter(
        (doc_id, *encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in result]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in result] == [
        0,
        *accumulate(row.n_tokens for row in result[:-1]),
    ]

    token_stream = np.frombuffer(b"".join(row.ids for row in result), "<u4")
    files = list_token_files(spark, output_dir).collect()
    assert len(files) > 8
    for path, start, n_tokens in files:
        low, high = n_tokens // 3, n_tokens // 2
        with open_file(path) as source:
            assert (
                TokenFile(source).read(low, high)
                == token_stream[start + low : start + high]
            ).all()


def test_ignores_uncommitted_files_and_rejects_overwrite(
    spark, tmp_path, tokenizer_path
):
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "000000-lost.s8b").write_bytes(b"half a file")
    docs = documents(spark, [(1, "some text")])
    write_token_files(docs, str(tmp_path), tokenizer_path, 0)
    with pytest.raises(AnalysisException):
        write_token_files(docs, str(tmp_path), tokenizer_path, 0)
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(b"half a file"))


def test_empty_input_round_trips_to_no_rows(spark, tmp_path, tokenizer_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 0)
    assert not read_token_files(spark, str(tmp_path)).count()
