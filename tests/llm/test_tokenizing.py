from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from newsdesk.llm.tokenizing import TextEncoder, tokenizer_file

TEXT_FRAGMENTS = [
    *[" ", " ", " ", "\n", "\n", "\r", "\t", "\xa0", " ", "　", "\x85", "\x1c", "\0"],
    *[
        "the",
        "Word",
        "s",
        "'",
        "'ll",
        ".",
        ",",
        "...",
        "7",
        "42",
        "é",
        "́",
        "İ",
        "ΟΣ",
        "ж",
    ],
    *["日本", "😀", "<|endoftext|>"],
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4).map("".join),
    max_size=4,
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json", "prefixing"]
)
def tokenizer_path(request, tmp_path_factory):
    if request.param != "prefixing":
        return tokenizer_file(request.param)
    # This tokenizer prepends a space to every input, so texts must not be split before encoding.
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path_factory.mktemp("tokenizer") / "prefixing.json"))
    return path


def test_cached_encoding_matches_full_text_tokenization(spark, tokenizer_path):
    encoder = TextEncoder(spark, tokenizer_path, 7)
    reference = Tokenizer.from_file(tokenizer_path)

    @settings(max_examples=500)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            [*reference.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]

    assert_matches_reference()
