"""Expressions for cleaning post text into headlines and tokenizing them."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    try_url_decode,
)

# Editorial markers that outlets use to flag a post, in match order. The lookahead on the first
# letter avoids trying every alternative at every position.
MARKER_WORDS = "(?=[lbp])(?:liveblog|live|breaking|premium)"
# A note in square brackets. Group 1 captures the rest of the text from an unclosed bracket,
# so that it is not rescanned from every later bracket.
NOTE = r"\[[^\]]*+\]|(\[[^\]]*+)"

# Words that the platform adds to a shared post, and ASCII smileys. Both match only as whole words.
RESERVED_WORDS = "RT|FAV"
SMILEY = r"[:;=]-?[)(DPpOo/]++"
_HANDLE = "[A-Za-z0-9_]"
MENTION = f"@{_HANDLE}+"

# A URL starts with a scheme or "www.", or is a bare host with a path. The bare host is tried only
# at the start of a run of host characters, which keeps matching linear on very long words.
# Group 1 captures the run's leading dots and dashes, which are not part of the URL.
URL = (
    r"(?i)(?:https?://|www\.)\S+"
    r"|(?<![a-z0-9.-])([.-]*+)[a-z0-9][a-z0-9.-]*\.[a-z]{2,}+/\S*"
)

_SPACE = r"\s\p{Z}"
_ALPHANUMERIC = r"\p{L}\p{N}"
TOKEN = rf"[{_ALPHANUMERIC}]+|[^{_SPACE}]"


def strip_urls(text: Column) -> Column:
    return regexp_replace(text, URL, "$1")


def strip_mentions(text: Column) -> Column:
    return regexp_replace(text, MENTION, "")


def strip_reserved(text: Column) -> Column:
    return _strip_whole_words(text, RESERVED_WORDS)


def strip_smileys(text: Column) -> Column:
    return _strip_whole_words(text, SMILEY)


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    # Skip the common case of a single space before an ASCII word, which avoids most replacements.
    return trim(regexp_replace(text, f"(?! ?[!-~])[{_SPACE}]+", " "))


def strip_editorial_markers(text: Column, marker_words: str = MARKER_WORDS) -> Column:
    """Remove bracketed notes, pipes and marker words, even inside words ("Oliver" becomes "Or").

    This lossy matching is the default because stored headlines are defined by it. Pass a pattern
    with word boundaries to avoid it in a new store.
    """
    # Replace each note with a pipe so the surrounding letters cannot form a marker word.
    without_notes = regexp_replace(text, NOTE, "|$1")
    return regexp_replace(without_notes, f"(?i){marker_words}|[|]", "")


SITE_NOISE_STEPS = (
    strip_urls,
    strip_mentions,
    strip_reserved,
    strip_smileys,
    collapse_whitespace,
)


def strip_site_noise(text: Column) -> Column:
    """Remove URLs, mentions, reserved words and smileys, and normalize whitespace."""
    for step in SITE_NOISE_STEPS:
        text = step(text)
    return text


def clean_headline(text: Column, marker_words: str = MARKER_WORDS) -> Column:
    """Convert a post's text into its stored headline.

    Hashtags, numbers, emoji and the spaces around a removed marker are preserved.
    """
    return strip_editorial_markers(strip_site_noise(text), marker_words)


def tokens(text: Column) -> Column:
    """Tokenize text into alphanumeric runs and individual symbols, discarding whitespace."""
    return regexp_extract_all(text, lit(TOKEN), 0)


def spaced_tokens(text: Column) -> Column:
    """Like :func:`tokens`, but each token keeps its leading whitespace."""
    return regexp_extract_all(text, lit(rf"\G[{_SPACE}]*+(?:{TOKEN})"), 0)


def words(text: Column) -> Column:
    """Extract all runs of alphanumeric characters."""
    return regexp_extract_all(text, lit(f"[{_ALPHANUMERIC}]+"), 0)


def lowercase_words(text: Column) -> Column:
    """Extract words, then lowercase each one separately."""
    return transform(words(text), lambda word: lower(word))


def hashtags(text: Column) -> Column:
    """Extract hashtags as written, without the ``#``. A ``#`` inside a word is ignored."""
    tag_chars = f"{_ALPHANUMERIC}_"
    return regexp_extract_all(text, lit(f"(?:^|[^{tag_chars}])#([{tag_chars}]+)"), 1)


def extract_mentioned_handles(text: Column) -> Column:
    """Extract mentioned handles, ignoring an ``@`` after a handle character, as in an email."""
    return regexp_extract_all(text, lit(f"@(?<!{_HANDLE}@)({_HANDLE}+)"), 1)


def extract_reposted_handle(text: Column) -> Column:
    """Return the handle from a leading ``RT @handle``, or an empty string if there is none."""
    return regexp_extract(text, rf"\ART @({_HANDLE}+)", 1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def percent_decode(text: Column) -> Column:
    """Decode URL percent-encoding, preserving plus signs. Malformed input is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _strip_whole_words(text: Column, pattern: str) -> Column:
    """Remove standalone matches. The lookahead is first as it fails faster than the lookbehind."""
    return regexp_replace(
        text, f"(?={pattern})(?<![^{_SPACE}])(?:{pattern})(?![^{_SPACE}])", ""
    )
