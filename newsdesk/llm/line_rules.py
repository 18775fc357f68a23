"""Quality filters that remove low-quality lines and reject documents with too little text left."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from newsdesk.llm.arrays import (
    flatten_bytes,
    to_list_array,
    list_sizes,
    counts_to_offsets,
)
from newsdesk.llm.per_text import apply_text_udf
from newsdesk.llm.words import TokenizedTexts, count_repeated_words
from newsdesk.operators.staging import evaluate_once

SYMBOLS = "#*$%&|<>"

# Sentence terminators in Latin, Arabic, Indic and East Asian scripts, and the closing quotes and
# brackets that may follow them.
SENTENCE_ENDS = ".!?…؟۔।。！？"
CLOSERS = "\"'”’»)\\]」』"

# Web page navigation labels, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log ?in",
    "sign (?:in|up)",
    "(?:next|previous)(?: page)?",
    r"page \d+(?: of \d+)?",
    "back to top",
    "skip to (?:main )?content",
    "read more",
    "lees meer",
    "weiterlesen",
    "lire la suite",
    "leer más",
)

# Phrases found in legal notices, consent banners and social sharing prompts.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechten voorbehouden",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    r"(?:©|copyright) ?\d{4}",
    "licensed under",
    "released under the .* licen[cs]e",
    "terms of (?:use|service)",
    "(?:privacy|cookie) policy",
    "(?:uses?|accept(?: all)?) cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "follow us on",
    "share this (?:article|page|post)",
    "lorem ipsum",
)

VERDICT_TYPE = """struct<
    text: string, n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long,
    n_repeat_words: long, n_punctuation_lines: long, n_navigation_lines: long,
    n_boilerplate_lines: long, lost_share: double, base_failed: boolean, kept: boolean
>"""


@dataclass(frozen=True)
class LineRules:
    """Document-level quality thresholds, followed by line-level thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5

    max_fragment_words: int = 10
    max_unpunctuated_words: int = 100
    max_symbols_per_word: float = 0.5
    max_words_per_menu_item: int = 4
    max_notice_words: int = 40

    def verdict(self, text: Column | str) -> Column:
        """Return a struct column with the cleaned ``text``, quality metrics and a ``kept`` flag.

        ``base_failed`` is true if a text has too few words, or too many words in repeated trigrams.
        Any other text is kept unless the removed lines account for more than ``max_lost_share`` of
        its word characters. Counts refer to the original text. A null text is treated as empty:
        nothing is removed and it fails the length check. Blank lines are preserved.
        """
        return apply_text_udf(self._judge_texts, VERDICT_TYPE, text)

    def _judge_texts(self, texts: pa.Array) -> pa.Array:
        lines_by_doc = pc.split_pattern(texts.fill_null(""), "\n")
        lines = lines_by_doc.flatten()
        n_lines = list_sizes(lines_by_doc)
        doc_offsets = counts_to_offsets(n_lines)

        def sum_per_document(line_values: np.ndarray) -> np.ndarray:
            return np.diff(counts_to_offsets(line_values)[doc_offsets])

        line_words = TokenizedTexts(lines)
        doc_words = TokenizedTexts(texts)
        n_whitespace = pc.binary_length(lines).to_numpy() - line_words.total_per_text(
            line_words.n_bytes
        )
        word_chars = pc.utf8_length(lines).to_numpy() - n_whitespace
        n_symbols = _count(lines, SYMBOLS)
        is_duplicate = _duplicate_line_mask(lines, n_lines) & (line_words.counts > 0)
        failure_masks = {
            "n_punctuation_lines": self._bad_punctuation(
                lines, line_words.counts, n_symbols
            ),
            "n_navigation_lines": self._is_navigation(lines, line_words.counts),
            "n_boilerplate_lines": self._is_notice(lines, line_words.counts)
            | is_duplicate,
        }
        keep_mask = ~np.logical_or.reduce(list(failure_masks.values()))

        lost_share = sum_per_document(word_chars * ~keep_mask) / np.maximum(
            sum_per_document(word_chars), 1
        )
        n_repeat_words = count_repeated_words(doc_words, 3)
        base_failed = doc_words.counts < self.min_words
        base_failed |= 100 * n_repeat_words > self.max_repeat_percent * doc_words.counts
        kept_lines = to_list_array(
            lines.filter(keep_mask), counts_to_offsets(keep_mask)[doc_offsets]
        )
        fields = {
            "text": pc.binary_join(kept_lines, pa.scalar("\n", texts.type)),
            "n_words": doc_words.counts,
            "word_chars": sum_per_document(word_chars),
            "n_symbols": sum_per_document(n_symbols),
            "n_dup_lines": sum_per_document(is_duplicate),
            "n_repeat_words": n_repeat_words,
            **{name: sum_per_document(mask) for name, mask in failure_masks.items()},
            "lost_share": lost_share,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= self.max_lost_share),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _bad_punctuation(
        self, lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray
    ) -> np.ndarray:
        """Flag unterminated fragments, long lines with no terminator, and symbol-heavy lines.

        A paragraph that is only truncated still counts as prose and is kept.
        """
        has_end_punctuation = _matches_regex(
            lines, rf"[{SENTENCE_ENDS}:;,][{CLOSERS}]*\s*$"
        )
        has_terminator = _matches_regex(lines, f"[{SENTENCE_ENDS}]")
        n_marks = n_symbols + _count_regex_matches(lines, "[!?]{2,}")
        return (n_words > 0) & (
            ((n_words <= self.max_fragment_words) & ~has_end_punctuation)
            | ((n_words > self.max_unpunctuated_words) & ~has_terminator)
            | (n_marks > self.max_symbols_per_word * n_words)
        )

    def _is_navigation(self, lines: pa.Array, n_words: np.ndarray) -> np.ndarray:
        """Flag menus or breadcrumbs with three or more short items, and standalone labels."""
        n_separators = _count_regex_matches(lines, r"\||\s[»›>·•/]\s")
        is_menu = (n_separators >= 2) & (
            n_words - n_separators <= self.max_words_per_menu_item * (n_separators + 1)
        )
        return is_menu | _matches_regex(
            lines, rf"(?i)^[^\pL\pN]*(?:{'|'.join(NAVIGATION_LABELS)})\PL*$"
        )

    def _is_notice(self, lines: pa.Array, n_words: np.ndarray) -> np.ndarray:
        has_phrase = _matches_regex(lines, rf"(?i){'|'.join(BOILERPLATE_PHRASES)}")
        return has_phrase & (n_words <= self.max_notice_words)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the rows that pass the quality rules, with failing lines removed from ``text``.

    Rows are evaluated independently, so duplicate rows get the same result. Other columns are
    unchanged, and empty input gives empty output. Each text, regardless of length, is held in task
    memory in full along with its intermediate arrays.
    """
    wrapped = docs.selectExpr("struct(*) AS row")
    valid_docs = evaluate_once(wrapped, "verdict", rules.verdict("row.text")).filter(
        "verdict.kept"
    )
    cleaned_row = valid_docs["row"].withField("text", valid_docs["verdict.text"])
    return valid_docs.select(cleaned_row.alias("row")).select("row.*")


def _duplicate_line_mask(lines: pa.Array, n_lines: np.ndarray) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(n_lines)), n_lines)
    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(doc_indices * len(lines) + line_codes, return_index=True)[1]
    ] = False
    return is_duplicate


def _count(lines: pa.Array, ascii_characters: str) -> np.ndarray:
    data, offsets = flatten_bytes(lines)
    is_target_byte = np.isin(np.arange(256), list(ascii_characters.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))


def _matches_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_regex_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()
