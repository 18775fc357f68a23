import random
from collections import Counter

import pytest

from newsdesk.llm import shards
from newsdesk.llm.repeated_phrases import remove_repeated_phrases
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_phrase_removal(rows, window_size=13):
    def enumerate_windows(doc_id, text):
        words = [] if doc_id is None else split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    min_doc_ids, result = {}, Counter()
    for doc_id, text in rows:
        for _, window in enumerate_windows(doc_id, text):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            pos
            for pos, window in enumerate_windows(doc_id, text)
            if min_doc_ids[window] < doc_id
        ]
        removed = {pos + offset for pos in starts for offset in range(window_size)}
        kept_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        result[
            doc_id, " ".join(kept_words), len(kept_words) + len(removed), len(removed)
        ] += 1
    return result


def make_repeated_phrase_rows():
    """Build near-duplicates and overlapping excerpts, adding boilerplate to every third excerpt."""
    rng = random.Random(2)
    passage = split_words(generate_text("passage", 150))
    texts = [
        apply_random_edits(generate_text("copied", 200), seed, seed)
        for seed in range(20)
    ]
    for seed in range(100):
        start = rng.randrange(140)
        excerpt = " ".join(passage[start : start + rng.randrange(10, 40)])
        texts.append(
            f"{generate_text(seed, 15)} {excerpt} {generate_text('notice', 20) * (seed % 3 == 0)}"
        )
    return list(zip(rng.sample(range(800), len(texts)), texts))


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 5000, "automaton_bytes": 20_000}]
)
def test_matches_brute_force_regardless_of_sharding(spark, monkeypatch, sizes):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", 6 if sizes else shards.MAX_FAN_OUT)
    rows = make_repeated_phrase_rows() + make_edge_case_rows()
    assert collect_row_counts(
        remove_repeated_phrases(documents(spark, rows), **sizes)
    ) == brute_force_phrase_removal(rows)


@pytest.mark.parametrize(("window", "alphabet"), [(1, 300), (4, 6), (13, 2)])
def test_handles_adjacent_windows_from_different_source_documents(
    spark, window, alphabet
):
    rng = random.Random(window)
    words = ["é" * (n % 3) + str(n) for n in range(alphabet)]
    rows = [
        (n // 2, " ".join(rng.choices(words, k=rng.randrange(40)))) for n in range(300)
    ]
    result = remove_repeated_phrases(
        documents(spark, rows), window, automaton_bytes=300
    )
    assert collect_row_counts(result) == brute_force_phrase_removal(rows, window)


def test_removes_only_phrases_of_at_least_thirteen_words(spark):
    words = [f"w{n}" for n in range(13)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, "\n".join(["a", *words, "z"])),
    ]
    result = remove_repeated_phrases(documents(spark, rows))
    assert dict(collect_row_counts(result, "doc_id", "text").keys()) == {
        **dict(rows),
        3: "a z",
    }


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_phrases(documents(spark, [])).count()
