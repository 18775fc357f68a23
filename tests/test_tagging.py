import random

import pytest
from pyspark.sql import functions as F

from newsdesk.operators.enrich import enrich_posts
from newsdesk.operators.tagging import Gazetteer
from newsdesk.operators.tokens import tokenize_to_rows
from newsdesk.schemas import ENTITY_LABELS, FETCHED_POSTS, GAZETTEER, HEADLINES
from tests.rows import make_df, collect_dicts, table, collect_sorted_tuples

EXPECTED_ENTITIES = {
    "Anna de Wit bezoekt Den Haag en Gent": {
        "persons": ["Anna de Wit"],
        "locations": ["Den Haag", "Gent"],
    },
    "Gent en Den   Haag": {"locations": ["Gent", "Den Haag"]},
    "Universiteit Gent opent maandag": {"organisations": ["Universiteit Gent"]},
    "Belgen vieren Gentse Feesten in Gent, Gent juicht": {
        "groups": ["Belg"],
        "events": ["Gentse Feesten"],
        "locations": ["Gent", "Gent"],
    },
    "Noordzee beukt op Afsluitdijk": {
        "places": ["Noordzee"],
        "objects": ["Afsluitdijk"],
    },
    "[Gent] Den LIVE Haag @Gent": {"locations": ["Den Haag"]},
    "gent Gentenaar Den": {},
    "": {},
    None: {},
}


def test_entities_are_extracted_from_cleaned_text_and_grouped_by_type(spark, gazetteer):
    posts = [
        {"id": n, "rendered_content": text} for n, text in enumerate(EXPECTED_ENTITIES)
    ]
    enriched_df = enrich_posts(make_df(spark, FETCHED_POSTS, posts), gazetteer)
    assert enriched_df.dtypes == list(HEADLINES.columns.items())
    rows = collect_dicts(enriched_df.orderBy("id"))
    actual = [
        {
            entity_type: row[entity_type]
            for entity_type in ENTITY_LABELS
            if row[entity_type] != []
        }
        for row in rows
    ]
    assert actual == list(EXPECTED_ENTITIES.values())
    assert {row["media"] for row in rows} == {"null"}


def brute_force_matches(words, names):
    matches = [
        (start, len(name))
        for name in names
        for start in range(len(words))
        if tuple(words[start : start + len(name)]) == name
    ]
    return [
        (start, length)
        for start, length in matches
        if not any(
            s < start + length and start < s + n and (n, -s) > (length, -start)
            for s, n in matches
        )
    ]


@pytest.mark.parametrize("longest", [1, 3, 5])
def test_overlap_resolution_matches_brute_force(spark, longest):
    rng = random.Random(longest)
    names = {tuple(rng.choices("ab-", k=rng.randint(1, longest))) for _ in range(40)}
    texts = [rng.choices("ab-c", k=rng.randint(0, 30)) for _ in range(200)]
    texts.append(rng.choices("ab", k=1500))
    gazetteer_df = table(
        spark, GAZETTEER.ddl, [(" ".join(name), "GPE", "x") for name in names]
    )
    headlines_df = table(
        spark, "id int, headline string", list(enumerate(map(" ".join, texts)))
    )
    expected = [
        (n, *match)
        for n, words in enumerate(texts)
        for match in brute_force_matches(words, names)
    ]
    matches_df = Gazetteer.index(gazetteer_df).find(headlines_df)
    assert collect_sorted_tuples(matches_df, "id", "pos", "n_tokens") == sorted(
        expected
    )


def test_empty_gazetteer_finds_no_entities_and_keeps_all_rows(spark):
    empty_gazetteer = Gazetteer.index(make_df(spark, GAZETTEER, []))
    posts_df = make_df(spark, FETCHED_POSTS, [{"id": 1, "rendered_content": "Gent"}])
    assert collect_sorted_tuples(
        enrich_posts(posts_df, empty_gazetteer), "headline", "locations"
    ) == [("Gent", [])]


def test_token_offsets_count_code_points(spark):
    headlines_df = table(
        spark, "id int, headline string", [(1, " 😀  Sint-Jan "), (2, " ")]
    )
    assert collect_sorted_tuples(
        tokenize_to_rows(headlines_df, ["id"]), "start_pos", "end_pos", "token"
    ) == [
        (1, 2, "😀"),
        (4, 8, "Sint"),
        (8, 9, "-"),
        (9, 12, "Jan"),
    ]


def test_token_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda token: F.length(token).cast("long"))
    gazetteer_df = table(
        spark, GAZETTEER.ddl, [("Den Haag", "GPE", "a"), ("Ede", "GPE", "b")]
    )
    headlines_df = table(
        spark, "id int, headline string", [(1, "Een Haag"), (2, "Ede Den Haag Den")]
    )
    matches_df = Gazetteer.index(gazetteer_df).find(headlines_df)
    assert collect_sorted_tuples(matches_df, "id", "pos", "lemma") == [
        (2, 0, "b"),
        (2, 1, "a"),
    ]
