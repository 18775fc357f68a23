"""Normalize obfuscated text while tracking character offsets in the source.

A transducer yields ordered ``(start, end, replacement)`` edits. Applying them produces a new text
and an alignment. Alignments compose, so a span found after several rewrites maps back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

from newsdesk.llm.top_level_domains import TOP_LEVEL_DOMAINS

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Maps non-Latin letters and Unicode punctuation to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһԛԝӏ", "aeopcyxijsdhqwl")),
    **dict(zip("АВЕКМНОРСТХУІЈЅ", "ABEKMHOPCTXYIJS")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}

# Zero to nine in English, Dutch, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "nul een twee drie vier vijf zes zeven acht negen",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_NAMES = ("at", "apenstaartje", "arobase", "arroba")
DOT_NAMES = ("dot", "punt", "punkt", "point", "punto")

# A spelled-out email address may end in any TLD, but many TLDs are also ordinary words. A match
# that could be English prose ("at one point it", "at this dot in") must end in a common TLD or a
# country code that is not a word.
COMMON_TLDS = "com org net edu gov info io eu nl be de fr es uk".split()
AMBIGUOUS_COUNTRY_TLDS = (
    "ad ai al am as at by do id im in is it me mr ms my no pm re so st to tv us".split()
)
DETERMINERS = (
    "this that each every any some one no which what another his her its their".split()
)
# Articles never start a domain, and only count as the digit 1 if another digit is spelled out.
ARTICLES = ("a", "an", "the", "een", "un")

# No identifier has fewer digits than the shortest IP address.
MIN_DIGITS = 4

_SPACE = r"[ \t-\r]"
_SPACE_OR_COMMA = r"[ \t-\r,]"
_DIGITS = {
    name: str(value)
    for names in DIGIT_NAMES
    for value, name in enumerate(names.split())
}
_WORD_TO_SYMBOL = {**_DIGITS, "plus": "+", "dash": "-", **dict.fromkeys(DOT_NAMES, ".")}


def _regex_alternation(patterns: Iterable[str]) -> str:
    return "(?:" + "|".join(sorted(patterns, key=len, reverse=True)) + ")"


def _prefix_grouped_alternation(names: Iterable[str]) -> str:
    """Build a regex alternation grouped by first letter, to avoid trying every alternative."""
    groups = groupby(sorted(names), key=lambda name: name[0])
    return _regex_alternation(
        prefix + _regex_alternation(name[1:] for name in group)
        for prefix, group in groups
    )


def _bracketed(pattern: str) -> str:
    return rf"[\[({{<]{_SPACE}*{pattern}{_SPACE}*[\])}}>]"


# Accented Latin letters are excluded because they are normal spelling, not obfuscation.
_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7F\xC0-\u017F]")
_VARIANT_SELECTORS = range(0xFE00, 0xFE10)

_DIGIT = rf"(?:[0-9]|(?<![^\W\d]){_regex_alternation(_DIGITS)}(?![^\W\d]))"
_DOT_MARK = _bracketed(_regex_alternation([*DOT_NAMES, r"\."]))
_DIGIT_SEPARATOR = (
    rf"(?:{_SPACE}*{_DOT_MARK}{_SPACE}*|{_SPACE_OR_COMMA}+{_regex_alternation([*DOT_NAMES, 'dash'])}{_SPACE_OR_COMMA}+"
    r"|[ \t-\r,().-]*)"
)
_NUMBER = re.compile(
    rf"(?:\bplus{_SPACE}*|\+{_SPACE}+)?{_DIGIT}(?:{_DIGIT_SEPARATOR}{_DIGIT}){{{MIN_DIGITS - 1},}}",
    re.I,
)
# Leading separators only match from the start of their run, which keeps the search linear.
_NUMBER_PART = re.compile(
    rf"(?:(?<!{_SPACE_OR_COMMA}){_SPACE_OR_COMMA}+)?(?:{_DOT_MARK}|({_regex_alternation(_WORD_TO_SYMBOL)})){_SPACE_OR_COMMA}*|(?<=\+){_SPACE}+",
    re.I,
)

_AT_MARK = _bracketed(_regex_alternation([*AT_NAMES, "@"]))
_SPOKEN_DOT = rf"(?:{_SPACE}+{_regex_alternation(DOT_NAMES)}{_SPACE}+|{_SPACE}*{_DOT_MARK}{_SPACE}*)"
_LABEL = r"[a-z0-9-]+"
_LABELS = rf"(?!{_regex_alternation(ARTICLES)}{_SPACE}){_LABEL}(?:(?:\.|{_SPOKEN_DOT}){_LABEL})*"
_UNAMBIGUOUS_COUNTRY_TLD = _prefix_grouped_alternation(
    tld
    for tld in TOP_LEVEL_DOMAINS
    if len(tld) == 2 and tld not in AMBIGUOUS_COUNTRY_TLDS
)
_UNAMBIGUOUS_TLD_SUFFIX = rf"{_SPOKEN_DOT}(?:{_regex_alternation(COMMON_TLDS)}|{_UNAMBIGUOUS_COUNTRY_TLD}(?!-\w))\b"
_ANY_TLD_SUFFIX = rf"{_SPOKEN_DOT}{_prefix_grouped_alternation(TOP_LEVEL_DOMAINS)}\b"
_AFTER_ENGLISH_AT = (
    rf"{_LABELS}{_UNAMBIGUOUS_TLD_SUFFIX}"
    rf"|(?!{_regex_alternation(DETERMINERS)}{_SPACE}+\w){_LABELS}(?!{_SPACE}+point{_SPACE}){_ANY_TLD_SUFFIX}"
)
_AT_AND_DOMAIN = re.compile(
    rf"(?P<at>{_AT_MARK}{_SPACE}*|(?<!{_SPACE})@|(?<={_SPACE})(?:@{_SPACE}+"
    rf"|at{_SPACE}+(?={_AFTER_ENGLISH_AT})"
    rf"|(?!at){_regex_alternation(AT_NAMES)}{_SPACE}+(?={_LABELS}{_ANY_TLD_SUFFIX})))"
    rf"{_LABEL}(?:(?:\.|{_SPOKEN_DOT}){_LABEL})+",
    re.I,
)
# These two patterns match reversed text, from an at sign back to the start of the email address.
_REVERSED_DOT_NAME = _regex_alternation(name[::-1] for name in DOT_NAMES)
_REVERSED_LOCAL_PART = re.compile(
    rf"(?P<gap>{_SPACE}*)(?:[\w%+-][\w.%+-]*(?:{_SPACE}+{_REVERSED_DOT_NAME}{_SPACE}+"
    rf"|{_SPACE}*[\])}}>]{_SPACE}*(?:{_REVERSED_DOT_NAME}|\.){_SPACE}*[\[({{<]{_SPACE}*))*"
    r"[\w.%+-]+",
    re.I,
)
_ADDRESS_DOT = re.compile(_SPOKEN_DOT, re.I)

# RE2 prefilter that matches anything the last two transducers would rewrite. A text with no match
# and no unusual characters can skip all transducers.
OBFUSCATION_PREFILTER_PATTERN = (
    rf"[^\x00-\x7F\x{{C0}}-\x{{17F}}]|(?i:[0-9@]|{_AT_MARK}|{_DOT_MARK}"
    rf"|{_SPACE_OR_COMMA}{_regex_alternation([*DOT_NAMES, 'dash'])}{_SPACE_OR_COMMA}"
    rf"|{_regex_alternation(_DIGITS)}[ \t-\r,().-]+{_regex_alternation(_DIGITS)})"
)


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Replace homoglyphs, full-width and styled characters with ASCII, and drop invisible ones."""
    for match in _UNUSUAL_CHAR.finditer(text):
        character = match[0]
        if (
            unicodedata.category(character) in ("Cf", "Me")
            or ord(character) in _VARIANT_SELECTORS
        ):
            replacement = ""
        elif character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = HOMOGLYPHS.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield *match.span(), replacement


def write_digits(text: str) -> Iterator[Edit]:
    """Convert "plus three two four 7 one" to "+32471", in runs of at least ``MIN_DIGITS`` digits."""
    for number_match in _NUMBER.finditer(text):
        parts = list(_NUMBER_PART.finditer(text, *number_match.span()))
        if len(parts) == 1 and (parts[0][1] or "").lower() in ARTICLES:
            continue
        for part in parts:
            fallback = "." if part[0].strip() else ""
            yield *part.span(), (
                _WORD_TO_SYMBOL.get(part[1].lower(), part[0]) if part[1] else fallback
            )


def write_at_and_dot(text: str) -> Iterator[Edit]:
    """Deobfuscate email addresses such as "jo dot b [at] example (dot) org".

    "at" and "dot" are also ordinary words. Without brackets, they only match within a complete
    address whose domain also has an obfuscated dot, so "meet us at example.org" is left unchanged.

    Matching expands outwards from each at sign, so there is no limit on address length.
    """
    reversed_text, prev_end = text[::-1], 0
    for match in _AT_AND_DOMAIN.finditer(text):
        at_start, at_end = match.span("at")
        local_part = _REVERSED_LOCAL_PART.match(
            reversed_text, len(text) - at_start, len(text) - prev_end
        )
        if not local_part:
            continue
        at_start = at_start - len(local_part["gap"])
        prev_end = match.end()
        for dot in _ADDRESS_DOT.finditer(text, len(text) - local_part.end(), at_start):
            yield *dot.span(), "."
        if match["at"] != "@":
            yield at_start, at_end, "@"
        for dot in _ADDRESS_DOT.finditer(text, at_end, match.end()):
            yield *dot.span(), "."


TRANSDUCERS: tuple[Transducer, ...] = (fold_homoglyphs, write_digits, write_at_and_dot)


class RewrittenText:
    """The result of applying transducers to a text, with alignments that map spans to the source."""

    def __init__(
        self, source: str, transducers: Iterable[Transducer] = TRANSDUCERS
    ) -> None:
        self.text = source
        # For each transducer, its edits as (new start, new end, old start, old end).
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            parts = []
            alignment = [(0, 0, 0, 0)]
            read_pos = 0
            write_pos = 0
            for start, end, replacement in transducer(self.text):
                parts += self.text[read_pos:start], replacement
                write_pos += start - read_pos + len(replacement)
                alignment.append((write_pos - len(replacement), write_pos, start, end))
                read_pos = end
            if parts:
                self.text = "".join([*parts, self.text[read_pos:]])
                self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to the smallest source span that produced it."""
        for alignment in reversed(self._alignments):
            edit_index = bisect_right(alignment, start, key=lambda edit: edit[0]) - 1
            _, new_end, old_start, old_end = alignment[edit_index]
            start = old_start if start < new_end else old_end + start - new_end
            edit_index = bisect_left(alignment, end, key=lambda edit: edit[0]) - 1
            _, new_end, _, old_end = alignment[edit_index]
            end = old_end + max(end - new_end, 0)
        return start, end
