import random
import re
from collections import Counter

from newsdesk.llm.line_rules import LineRules, clean_documents
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

BODY = generate_text("body", 400)
FAILING_LINES = {
    "Related stories": "n_punctuation_lines",
    "BUY!! IT!! NOW!!": "n_punctuation_lines",
    "win$$$ big### today.": "n_punctuation_lines",
    " ".join(f"tag{n}" for n in range(101)): "n_punctuation_lines",
    "News | Sport | The weather.": "n_navigation_lines",
    "Start » World » Europe » Elections.": "n_navigation_lines",
    "Read more...": "n_navigation_lines",
    "© 2024 The Paper. All Rights Reserved.": "n_boilerplate_lines",
    "This site uses cookies.": "n_boilerplate_lines",
    BODY.split("\n")[0]: "n_boilerplate_lines",
}
VALID_LINES = [
    "",
    'She said: "Go home!"',
    "今日は晴れです。",
    "It rose by 5% & more, or so they say.\r",
    "A long paragraph ends one sentence. Then it goes on and breaks off before the",
    "The privacy policy was debated. " + generate_text("debate", 40).replace("\n", " "),
]


def collect_verdicts(spark, rows, rules=LineRules()):
    return documents(spark, rows).select("text", rules.verdict("text")).collect()


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_brute_force(spark):
    rng, alphabet = random.Random(4), [*"abcdefg é😀#|\xa0\t\r\n\n", "  ", " "]
    rows = [
        (n, "".join(rng.choices(alphabet, k=n))) for n in range(400)
    ] + make_edge_case_rows()
    for text, verdict in collect_verdicts(spark, rows):
        assert brute_force_metrics(text or "").items() <= verdict.asDict().items()
        assert not (verdict.base_failed and verdict.kept)


def test_each_rule_removes_only_matching_lines(spark):
    rows = [(1, f"{BODY}\n{line}") for line in [*FAILING_LINES, *VALID_LINES]]
    for text, verdict in collect_verdicts(spark, rows):
        rule = FAILING_LINES.get(text.removeprefix(f"{BODY}\n"))
        assert verdict.kept and verdict.text == (BODY if rule else text), text[
            len(BODY) :
        ]
        assert not rule or verdict[rule] == 1


def test_drops_document_only_when_more_than_half_is_removed(spark):
    n_chars = sum(map(len, split_words(BODY)))
    docs = documents(
        spark, [(extra, f"{BODY}\n{'x' * (n_chars + extra)}") for extra in (0, 0, 1)]
    )
    assert collect_row_counts(clean_documents(docs)) == collect_row_counts(
        documents(spark, [(0, BODY)] * 2)
    )


def test_empty_input_returns_no_rows(spark):
    assert not clean_documents(documents(spark, [])).count()
