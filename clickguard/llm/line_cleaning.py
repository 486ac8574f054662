"""Quality filters that remove low-quality lines first, then reject documents that lose too much of their text."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickguard.llm.arrays import (
    to_list_array,
    is_duplicate,
    factorise,
    lengths_to_offsets,
    parent_indices,
    to_raw_bytes,
    sequence_sums,
)
from clickguard.llm.batches import sanitise_text, with_computed_columns
from clickguard.llm.words import Words

# Markup and decorative symbols, emphasis marks, and navigation menu separators.
SYMBOLS = b"#*$%&|<>"
EMPHASIS = b"!?"
SEPARATORS = ("|", ">", ">>", "/", "»", "›", "•", "·")

SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？؟۔।።]"""
REPEAT_WORDS = 3

_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    punctuation_lines long, navigation_lines long, boilerplate_lines long, removed_share double, kept boolean,
    cleaned_text string
"""


@dataclass(frozen=True)
class CleaningRules:
    """Line-level and document-level thresholds. Shares are fractions of the characters in words unless noted.

    A line fails the *punctuation* rule if it has no sentence terminator, or if its symbols and emphasis marks exceed
    both ``max_mark_share`` and the ``free_marks`` count. It is *navigation* if it is only a menu entry, or if two or
    more separators make up at least ``min_separator_share`` of its words. It is *boilerplate* if it duplicates an
    earlier line, or contains a notice phrase and has at most ``max_notice_words`` words.
    """

    max_mark_share: float = 0.1
    free_marks: int = 3
    min_separator_share: float = 0.2
    menu_entries: tuple[str, ...] = (
        "home",
        "menu",
        "search",
        "log in",
        "sign in",
        "sign up",
        "contact us",
        "about us",
        "next page",
        "previous page",
        "read more",
        "click here",
        "back to top",
        "skip to content",
        "share this",
    )
    notice_phrases: tuple[str, ...] = (
        "all rights reserved",
        "privacy policy",
        "terms of use",
        "terms of service",
        "cookie policy",
        "use cookies",
        "uses cookies",
        "enable javascript",
        "subscribe to our newsletter",
        "lorem ipsum",
    )
    max_notice_words: int = 30
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def _match_lines(lines: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(lines, pattern, ignore_case=True))


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or r"[^\s\S]"


def _count_ascii(words: Words, characters: bytes) -> np.ndarray:
    data, offsets = to_raw_bytes(words.spellings)
    return words.total(sequence_sums(np.isin(data, list(characters)), offsets))


def _clean_texts(texts: pa.Array, rules: CleaningRules) -> list:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.values
    offsets = np.asarray(lines_by_doc.offsets)
    words = Words.of(lines)
    n_words = words.counts()
    n_chars = words.total(pc.utf8_length(words.spellings))
    n_symbols = _count_ascii(words, SYMBOLS)
    n_marks = n_symbols + _count_ascii(words, EMPHASIS)
    n_separators = words.total(pc.is_in(words.spellings, pa.array(SEPARATORS)))
    is_duplicate_line = (n_words > 0) & is_duplicate(
        parent_indices(offsets) << 32 | factorise(lines)
    )

    lacks_terminator = (n_words > 0) & ~_match_lines(lines, SENTENCE_END)
    fails_punctuation = lacks_terminator | (
        n_marks > np.maximum(rules.max_mark_share * n_chars, rules.free_marks)
    )
    is_menu = n_separators >= np.maximum(rules.min_separator_share * n_words, 2)
    is_navigation = is_menu | _match_lines(
        lines,
        rf"^[^\pL\pN]*({_build_alternation_pattern(rules.menu_entries)})[^\pL\pN]*$",
    )
    is_boilerplate = is_duplicate_line | (
        n_words <= rules.max_notice_words
    ) & _match_lines(lines, _build_alternation_pattern(rules.notice_phrases))
    keep_line = ~(fails_punctuation | is_navigation | is_boilerplate)

    metrics = [
        sequence_sums(per_line, offsets)
        for per_line in (n_words, n_chars, n_symbols, is_duplicate_line)
    ]
    failure_counts = [
        sequence_sums(mask, offsets)
        for mask in (fails_punctuation, is_navigation, is_boilerplate)
    ]
    total_words, total_chars, *_ = metrics
    n_repeat_words = replace(words, offsets=words.offsets[offsets]).repeated(
        REPEAT_WORDS
    )
    base_failed = (total_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * total_words
    )
    removed_share = sequence_sums(n_chars * ~keep_line, offsets) / np.maximum(
        total_chars, 1
    )
    keep_doc = ~base_failed & (removed_share <= rules.max_removed_share)
    filtered_lines = to_list_array(
        lines.filter(keep_line), lengths_to_offsets(keep_line)[offsets]
    )
    cleaned_texts = pc.binary_join(filtered_lines, pa.scalar("\n", lines.type))
    return [
        *metrics,
        n_repeat_words,
        base_failed,
        *failure_counts,
        removed_share,
        keep_doc,
        cleaned_texts,
    ]


def clean_lines(
    docs: DataFrame, rules: CleaningRules = CleaningRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add ``cleaned_text``, with failing lines removed, and a ``kept`` flag for documents that pass the filters.

    Also add these metrics for the original text:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``, the number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``, the number of words in repeated trigrams;
    - ``base_failed``, whether the text is too short or too repetitive to be worth cleaning;
    - ``punctuation_lines``, ``navigation_lines`` and ``boilerplate_lines``, where a line may fail multiple rules;
    - ``removed_share``, the fraction of ``word_chars`` that was removed.

    Lines with no words are always kept. Null or empty text has zero counts, is cleaned to an empty string and isn't
    kept. Maximum share thresholds are inclusive. No shuffle is required.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    return with_computed_columns(
        docs, _SCHEMA, lambda texts: _clean_texts(texts, rules), sanitise_text(text_col)
    )
