import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsdesk.llm.arrays import chunk_by_text_bytes
from newsdesk.llm.words import TokenizedTexts
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = ["a", "b", "é", "\0", " ", " ", "\n", "\t", "abcdefgh", "y" * 70]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, size):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    word_lists = [split_words(text) for text in texts]
    ngrams = [
        tuple(words[start : start + size])
        for words in word_lists
        for start in range(len(words))
    ]
    hashes = tokenized.ngram_hashes(size).tolist()

    assert tokenized.counts.tolist() == [len(words) for words in word_lists]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
    assert tokenized.spaced()[0].tobytes().decode() == " ".join(
        ["", *sum(word_lists, []), ""]
    )


@settings(max_examples=100)
@given(TEXTS, st.integers(1, 200))
def test_chunks_cover_each_text_exactly_once(texts, max_bytes):
    spans = chunk_by_text_bytes(pa.array(texts, pa.string()), max_bytes)
    assert [row for start, stop in spans for row in range(start, stop)] == list(
        range(len(texts))
    )
