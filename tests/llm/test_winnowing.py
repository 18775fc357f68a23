import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from newsdesk.llm import neighbours
from newsdesk.llm.queries import compare_fingerprints
from newsdesk.llm.winnowing import (
    WORD,
    Winnowing,
    fingerprint_documents,
    fingerprint_similarity,
    matching_fingerprint_entries,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force_fingerprints(word_hashes, k, window):
    """Hash each k-gram independently, then select the rightmost minimum hash in each window."""
    hashes = []
    for start in range(max(len(word_hashes) - k + 1, bool(word_hashes))):
        value = 0
        for word_hash in [*word_hashes[start : start + k], *[0] * k][:k]:
            value = (value << 1 | value >> 63) % 2**64 ^ word_hash % 2**64
        hashes.append(value - (value >> 63 << 64))
    selected_positions = {
        min(
            range(len(hashes))[start : start + window],
            key=lambda pos: (hashes[pos], -pos),
        )
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    }
    return [(pos, hashes[pos]) for pos in sorted(selected_positions)]


def hash_words(text):
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
    return transform(words, lambda word: xxhash64(word))


@pytest.mark.parametrize(("k", "window"), [(5, 4), (1, 1), (2, 9)])
def test_fingerprints_match_brute_force_including_ties(spark, k, window):
    rng = random.Random(k)
    rows = [
        (n, " ".join(rng.choices("ab", k=n))) for n in range(70)
    ] + make_edge_case_rows()
    result = documents(spark, rows).select(
        hash_words("text"),
        Winnowing(k, window).fingerprint(col("text")),
    )
    for word_hashes, fingerprint in result.collect():
        assert fingerprint == brute_force_fingerprints(word_hashes, k, window)


def test_eight_word_overlap_always_matches_at_its_position(spark):
    rows = [
        (
            n,
            f"{'a ' * n}{generate_text(n, 8)} b c",
            f"{generate_text(-n - 1, 30)} {generate_text(n, 8).upper()} d",
        )
        for n in range(200)
    ]
    first, second = (Winnowing().fingerprint(col(name)) for name in ("first", "second"))
    pairs = spark.createDataFrame(rows, "n int, first string, second string")
    for n, matches in pairs.select(
        "n", matching_fingerprint_entries(first, second)
    ).collect():
        assert matches and all(n <= entry.position <= n + 3 for entry in matches)


def test_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (generate_text(seed, 2000) for seed in range(3))
    rows = [
        (text_a, text_a.upper()),
        (text_a + text_b, text_a + text_c),
        (text_a, text_b),
        (None, "?"),
        ("", text_a),
    ]
    rows += [(None, ""), ("!!!", "### $$$"), ("### $$$", "###\n$$$")]
    first, second = (Winnowing().fingerprint(col(name)) for name in ("first", "second"))
    pairs = spark.createDataFrame(rows, "first string, second string")
    similarities = [
        value
        for (value,) in pairs.select(fingerprint_similarity(first, second)).collect()
    ]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.03), 0, 0, 0, 1, 0, 1]


def test_symbol_only_text_gets_one_unique_fingerprint_entry(spark):
    texts = ["!!!", "### $$$", "😀", "-" * 5000 + "!", "-" * 5000 + "?"]
    fingerprinted = fingerprint_documents(
        documents(spark, list(enumerate(texts)))
    ).collect()
    assert [[entry.position for entry in row.fingerprint] for row in fingerprinted] == [
        [0]
    ] * len(texts)
    assert len({row.fingerprint[0].hash for row in fingerprinted}) == len(texts)


def test_fingerprinting_overwrites_column_without_python_udfs(spark, capsys):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "fingerprint", lit("replaced")
    )
    fingerprinted = fingerprint_documents(docs)
    fingerprinted.explain()
    assert (
        "Python" not in capsys.readouterr().out
        and fingerprinted.columns == docs.columns
    )
    fingerprints = {row.doc_id: row.fingerprint for row in fingerprinted.collect()}
    assert fingerprints[900] == fingerprints[901] == fingerprints[902] == []
    assert (
        fingerprints[903]
        == fingerprints[904]
        != []
        != fingerprints[906]
        == fingerprints[907]
    )
    assert not fingerprint_documents(documents(spark, [])).collect()


DUPLICATE_HEAVY_ROWS = [
    (n**3, generate_text(n // 3, 20 + n % 7)) for n in range(-300, 300)
] + make_edge_case_rows()


@pytest.mark.parametrize(
    "rows",
    [DUPLICATE_HEAVY_ROWS, [(None, "a"), (None, "b")], [(5, "alone")], []],
    ids=len,
)
def test_similarity_to_next_and_edited_text_matches_brute_force(
    spark, monkeypatch, rows
):
    def jaccard_similarity(*hashed_texts):
        first, second = (
            {value for _, value in brute_force_fingerprints(hashes, 5, 4)}
            for hashes in hashed_texts
        )
        return len(first & second) / len(first | second) if first | second else 1

    monkeypatch.setattr(neighbours, "_TASK_BYTES", 50_000)
    docs = documents(spark, rows)
    ordered = docs.fillna({"text": ""}).orderBy(
        desc_nulls_last("doc_id"), xxhash64("text")
    )
    hashed_rows = ordered.select("doc_id", hash_words("text")).collect()
    result = compare_fingerprints(
        docs, lambda current, following: concat_ws(" ", current, following)
    )
    assert collect_row_counts(result, "doc_id", "near_edited", "near_next") == Counter(
        (
            doc_id,
            jaccard_similarity(current, current + following),
            jaccard_similarity(current, following),
        )
        for (doc_id, current), (_, following) in zip(
            hashed_rows, hashed_rows[1:] + hashed_rows[:1]
        )
    )
