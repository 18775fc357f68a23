"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on the text deobfuscated by
:mod:`newsdesk.llm.transducers`. Matches found only in the second pass are mapped back to offsets in
the original text.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from newsdesk.llm.per_text import apply_text_udf
from newsdesk.llm.transducers import OBFUSCATION_PREFILTER_PATTERN, RewrittenText

Span = tuple[int, int]

SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}
SPANS_TYPE = pa.list_(pa.struct(SPAN_FIELDS))

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and scanning backwards for the local part.

    Trying every word as a local part would take quadratic time.
    """
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19:
            doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
            if (sum(digits[::-2]) + doubled_sum) % 10 == 0:
                yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= len(_digits(match[0])) <= 15
    )


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
PII_KINDS = tuple(DETECTORS)


def detect_pii_spans(text: Column | str) -> Column:
    """Return the PII spans in ``text`` as ``array<struct<kind, start, end, disguised>>``.

    Spans are sorted by start and then in ``PII_KINDS`` order. Offsets count code points in the
    original text, and ends are exclusive. Unobfuscated spans of the same kind never overlap, but
    other spans may. Null or empty text has no spans.
    """

    def personal_data(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text) if text else [] for text in _prefilter_texts(texts)],
            SPANS_TYPE,
        )

    return apply_text_udf(
        personal_data, from_arrow_type(SPANS_TYPE).simpleString(), text
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlaps.

    All rows and other columns are preserved. Null text stays null, and empty input produces empty
    output. Each text is loaded fully into task memory regardless of length, and is processed in
    linear time.
    """

    def redacted(texts: pa.Array) -> pa.Array:
        redacted_texts = [text and redact(text) for text in _prefilter_texts(texts)]
        return pc.coalesce(pa.array(redacted_texts, texts.type), texts)

    return docs.withColumn("text", apply_text_udf(redacted, "string", "text"))


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    deobfuscated, spans = RewrittenText(text), []
    for kind, detect in DETECTORS.items():
        raw_spans = list(detect(text))
        spans += [(kind, start, end, False) for start, end in raw_spans]
        for span in detect(deobfuscated.text) if deobfuscated.text != text else ():
            start, end = deobfuscated.source_span(*span)
            n_preceding = bisect_right(
                raw_spans, start, key=lambda raw_span: raw_span[0]
            )
            if not n_preceding or raw_spans[n_preceding - 1][1] < end:
                spans.append((kind, start, end, True))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def redact(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Keep texts containing a digit, ``@`` or signs of obfuscation; replace the rest with None."""
    candidate_mask = pc.match_substring_regex(
        texts, OBFUSCATION_PREFILTER_PATTERN
    ).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]
