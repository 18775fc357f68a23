import random
import re
import time

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from newsdesk.functions.text import clean_headline, hashtags, spaced_tokens, tokens
from newsdesk.reports.polling import cleaning_step_effects
from tests.rows import evaluate, table, collect_sorted_tuples

CLEANING_CASES = {
    "RT @desk Storm raakt Gent https://t.example/a1 :)": "Storm raakt Gent",
    "Lees meer example.org/a/b #storm 2024 😀": "Lees meer #storm 2024 😀",
    "RT @desk: START om 10:30": ": START om 10:30",
    "https://t.example/a1": "",
    "a\n b c": "a b c",
    "LIVEBLOG | Storm raakt Gent": "  Storm raakt Gent",
    "[video] Brand [update] geblust": " Brand  geblust",
    "[open haak": "[open haak",
    "Breaking news: brug dicht": " news: brug dicht",
    "LIVE | Olive (premium)": "  O ()",
    "Liverpool wint": "rpool wint",
    "li[x]ve": "live",
    "zie ...krant.example/a": "zie ...",
    "&amp; rt :)\x85": "&amp; rt :)\x85",
    None: None,
}


def clean_text_reference(text):
    flags = re.ASCII | re.IGNORECASE
    url_pattern = r"(?:https?://|www\.)\S+|[a-z0-9][a-z0-9.-]*\.[a-z]{2,}/\S*"
    text = re.sub(r"@[A-Za-z0-9_]+", "", re.sub(url_pattern, "", text, flags=flags))
    filtered_words = [
        word
        for word in regex.split(r"[ \t\n\v\f\r\p{Z}]+", text)
        if word not in ("", "RT", "FAV")
        and not re.fullmatch(r"[:;=]-?[)(DPpOo/]+", word)
    ]
    marker_pattern = r"\[[^\]]*\]|liveblog|live|breaking|premium|[|]"
    return re.sub(marker_pattern, "", " ".join(filtered_words), flags=flags)


def test_cleaning_examples(spark):
    assert evaluate(spark, clean_headline, list(CLEANING_CASES)) == list(
        CLEANING_CASES.values()
    )


def test_cleaning_matches_reference_on_random_texts(spark):
    fragments = [
        *"a1.-/ :;=)D[]|@_é😀\n\x0b\x85\xa0\N{EM SPACE}\N{KELVIN SIGN}",
        " ",
        " ",
        " ",
    ]
    fragments += [".nl/", "www.", "HTTP://", "K"]
    fragments += [
        "RT",
        "FAV",
        "li",
        "ve",
        "LIVE",
        "blog",
        "brea",
        "king",
        "ing",
        "premium",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    assert evaluate(spark, clean_headline, texts) == [
        clean_text_reference(text) for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", "a.", "-", ":)", "["])
def test_cleaning_very_long_word_takes_linear_time(spark, unit):
    text = unit * 300_000 + "x"
    start_time = time.monotonic()
    assert evaluate(spark, clean_headline, [text]) == [text]
    assert time.monotonic() - start_time < 20


def test_custom_marker_pattern_can_match_whole_words_only(spark):
    def clean_with_word_boundaries(text):
        return clean_headline(text, marker_words=r"\blive\b")

    assert evaluate(spark, clean_with_word_boundaries, ["LIVE Liverpool"]) == [
        " Liverpool"
    ]


def test_tokens_are_alphanumeric_runs_and_single_other_characters(spark):
    accent = "\N{COMBINING ACUTE ACCENT}"
    expected = {
        "Sint-Jan's 2e!! 😀": ["Sint", "-", "Jan", "'", "s", "2e", "!", "!", "😀"],
        "caf\xe9": ["caf\xe9"],
        f"cafe{accent}": ["cafe", accent],
        " \N{NBSP}": [],
        None: None,
    }
    assert evaluate(spark, tokens, list(expected)) == list(expected.values())


@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=20))
def test_spaced_tokens_reconstruct_text_without_trailing_whitespace(spark, texts):
    for text, text_tokens in zip(texts, evaluate(spark, spaced_tokens, texts)):
        assert "".join(text_tokens) == regex.sub(r"[ \t\n\v\f\r\p{Z}]+\Z", "", text)


def test_hashtags_do_not_start_inside_a_word(spark):
    texts = ["#a #B_2", "x#a", "#a#b", "##a", "😀#a", "𝐀#a", "# a"]
    assert evaluate(spark, hashtags, texts) == [
        ["a", "B_2"],
        [],
        ["a"],
        ["a"],
        ["a"],
        [],
        [],
    ]


def test_cleaning_effects_are_reported_per_step(spark):
    posts_df = table(
        spark, "rendered_content string", [["RT @a x www.b :) LIVE"], ["@bc"], [None]]
    )
    assert collect_sorted_tuples(cleaning_step_effects(posts_df)) == [
        (1, "strip_urls", 1, 5),
        (2, "strip_mentions", 2, 5),
        (3, "strip_reserved", 1, 2),
        (4, "strip_smileys", 1, 2),
        (5, "collapse_whitespace", 1, 4),
        (6, "strip_editorial_markers", 1, 4),
    ]
