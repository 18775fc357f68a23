"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsdesk.llm import pii
from newsdesk.llm.top_level_domains import TOP_LEVEL_DOMAINS
from newsdesk.llm.transducers import OBFUSCATION_PREFILTER_PATTERN, RewrittenText
from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "jo.b [at] example [dot] org"),
    ("email", "jo(at)mail.example.org"),
    ("email", "jo dot b AT mail DOT example dot org"),
    ("email", "jo@example(.)org"),
    ("email", "jo @ example.org"),
    ("email", "jо​.b＠exаmple．org"),
    ("email", "jo apenstaartje example punt nl"),
    ("email", "jo at example dot ch"),
    ("email", "jo at example dot it"),
    ("email", "jo at example dot ca"),
    ("email", "jo at example dot co dot za"),
    ("email", "jo at example dot museum"),
    ("email", "jo at example point ch"),
    ("email", "jo arobase example point paris"),
    ("email", "a dot b dot c dot d dot e dot f at example dot com"),
    ("email", "j" * 70 + " [at] " + "example" * 10 + " [dot] com"),
    ("email", "jo at " + "mail dot " * 10 + "example dot com"),
    ("email", "jo  at  example  dot  com"),
    ("email", "jo ( dot ) b.c [at]\r\nexample\tdot\norg"),
    ("phone", "plus three, two, four, seven, zero, one,\ntwo,  three, four, five, six"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "１９２。０。２。１７"),
    ("card", "four one one one 1111 1111 one one one one"),
    ("card", "𝟒𝟏𝟏𝟏 ١١١١–1111 1111"),
    ("phone", "plus one (two zero two) five five five-0 1 two three"),
    ("phone", "+drie twee vier zeven nul een twee drie vier vijf zes"),
]
TEXT_FRAGMENTS = [
    *"@@...--  +()_é\n07",
    "a",
    "bc",
    "25",
    "256",
    "1.2",
    "4111 1111",
    "+1 202 555",
    "b.c",
]
OBFUSCATION_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    "(.)",
    "one ",
    "two",
    " dash ",
    "plus ",
    "​",
    "ﬁ",
    "１",
    "org",
]


def is_valid(kind, candidate):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", candidate))]
    luhn = sum(
        sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8).map("".join))
def test_plain_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, pattern in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    actual = [span[:3] for span in pii.find_spans(text) if not span[3]]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_PII)
def test_obfuscated_pii_spans_map_to_source_offsets(kind, written):
    text = f"😀 ﬁrst​, write to {written}; thanks"
    spans = [
        (span_kind, text[start:end])
        for span_kind, start, end, is_obfuscated in pii.find_spans(text)
        if is_obfuscated
    ]
    assert spans == [(kind, written)]
    assert pii.redact(text) == text.replace(written, f"[{kind.upper()}]")


def test_redacts_spelled_out_email_for_every_top_level_domain():
    assert {pii.redact(f"jo at example dot {tld}") for tld in TOP_LEVEL_DOMAINS} == {
        "[EMAIL]"
    }


@pytest.mark.parametrize(
    "text",
    [
        "Meet us at example.org, or at noon. Look at this.",
        "They stood at one point near the door, at some point later.",
        "And at one point it rained, so at some point today we stop.",
        "Water at boiling point is hot, and at that point co-workers left.",
        "Look at this dot in the corner.",
        "She worked at the dot com firm for one or two years.",
        "one two three four five, once I caught a fish alive",
        "Обычный текст без адресов. Ελληνικό κείμενο.",
    ],
)
def test_ordinary_prose_is_not_redacted(text):
    assert pii.redact(text) == text


def test_plain_pii_spans_are_not_duplicated_or_extended():
    text = "Ｗrite at jo.72@mail.example.com or look at 192.0.2.17; +1 202 555 0123 un jour"
    assert pii.redact(text) == "Ｗrite at [EMAIL] or look at [IP]; [PHONE] un jour"
    assert len(pii.find_spans(text)) == 3
    assert pii.redact("+1 202 555 0123,\nun jour") == "[PHONE],\nun jour"


@settings(max_examples=1000)
@given(
    st.lists(st.sampled_from([*"ab.- ,\n", *OBFUSCATION_FRAGMENTS]), min_size=6).map(
        "".join
    )
)
def test_alignments_are_monotonic_and_prefilter_has_no_false_negatives(text):
    rewritten = RewrittenText(text)
    spans = [rewritten.source_span(pos, pos + 1) for pos in range(len(rewritten.text))]
    assert spans == sorted(spans) and all(
        0 <= start < end <= len(text) for start, end in spans
    )
    assert (
        rewritten.text == text
        or pc.match_substring_regex(
            pa.scalar(text), OBFUSCATION_PREFILTER_PATTERN
        ).as_py()
    )


@pytest.mark.parametrize("lead", ["", "one ", "jo at b"])
@pytest.mark.parametrize(
    "unit",
    [*"a7 ,", "7.", "a@", "@a", "+1(", "one ", "a.", "[at]"]
    + ["a dot ", "b at b dot ", "at dot dot "],
)
def test_scans_repetitive_input_in_linear_time(lead, unit):
    start_time = time.process_time()
    pii.find_spans(lead + unit * 100_000 + "1 2 3 jo@example.org")
    assert time.process_time() - start_time < 10


def test_redaction_changes_only_texts_with_pii(spark):
    obfuscated = [(n, f"<{value}>") for n, (_, value) in enumerate(OBFUSCATED_PII)]
    redacted = [
        (n, f"<[{kind.upper()}]>") for n, (kind, _) in enumerate(OBFUSCATED_PII)
    ]
    result = pii.redact_documents(documents(spark, obfuscated + make_edge_case_rows()))
    assert collect_row_counts(result) == collect_row_counts(
        documents(spark, redacted + make_edge_case_rows())
    )


def test_redacts_every_row_in_multi_slice_batch(spark):
    prefixes = spark.range(60, numPartitions=1).selectExpr(
        "repeat('wörd ', 20000 + int(id)) AS lead"
    )
    docs = prefixes.selectExpr("lead", "lead || 'jo@example.org' AS text")
    assert pii.redact_documents(docs).filter("text = lead || '[EMAIL]'").count() == 60


def test_edge_case_rows_have_no_spans_and_empty_input_returns_no_rows(spark):
    spans = documents(spark, make_edge_case_rows()).select(pii.detect_pii_spans("text"))
    assert spans.collect() == [([],)] * len(make_edge_case_rows())
    assert not pii.redact_documents(documents(spark, [])).collect()
