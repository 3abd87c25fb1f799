"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content."""

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstream.llm.batches import (
    EncodedWords,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    run_starts,
    to_struct_array,
    segment_sums,
    text_function,
    split_words,
)
from tillstream.llm.steps import with_struct_fields

SYMBOLS = "#*$%&|<>"
# Terminal punctuation, optionally followed by closing quotes and brackets.
SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*\s*$"""
# Delimiters between menu and breadcrumb entries.
SEPARATORS = r"[|•·›]|\s[>»/]\s"
# Phrases typical of legal notices, consent banners and other page boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "spdx-license-identifier",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, n_punctuation_lines bigint, n_navigation_lines bigint,
    n_boilerplate_lines bigint, lost_share double, clean_text string"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents.

    A line fails the *punctuation* rule if it has fewer than `fragment_words` words and no terminal punctuation,
    or if its symbols and exclamation marks exceed both one in total and `max_marks_per_word` per word. It fails
    *navigation* if it has two or more separators and at most `max_entry_words` words per entry. It fails
    *boilerplate* if it duplicates an earlier line, or has at most `max_notice_words` words and contains one of
    the `boilerplate` phrases.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5
    fragment_words: int = 10
    max_marks_per_word: float = 0.5
    max_entry_words: int = 4
    max_notice_words: int = 40
    boilerplate: tuple[str, ...] = BOILERPLATE


def _count_characters(texts: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    data, offsets = to_byte_buffer(texts)
    match_mask = data.tobytes().translate(
        bytes(chr(byte) in characters for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(match_mask, bool)), offsets)
    )


def _factorize(values) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    text_indices = _offsets_to_parent_indices(words.offsets)
    is_repeated = np.zeros(len(words.codes), bool)
    starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    vocab_size = len(words.vocabulary)
    bigrams = _factorize(
        (text_indices[starts] * vocab_size + words.codes[starts]) * vocab_size
        + words.codes[starts + 1]
    )
    trigrams = _factorize(bigrams * vocab_size + words.codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_repeated, words.offsets)


def _find_line_violations(
    lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray, rules: QualityRules
) -> dict:
    """Return a boolean mask of failing lines for each rule. Lines with no words pass every rule."""

    def count_matches(pattern: str, mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(lines), np.int64)
        counts[mask] = pc.count_substring_regex(
            lines.filter(mask), pattern, ignore_case=True
        ).to_numpy()
        return counts

    is_short = (n_words > 0) & (n_words < rules.fragment_words)
    is_fragment = is_short & (count_matches(SENTENCE_END, is_short) == 0)
    is_noisy = _count_characters(lines, SYMBOLS + "!") > np.maximum(
        1, rules.max_marks_per_word * n_words
    )
    n_separators = count_matches(SEPARATORS, n_words > 0)
    may_be_notice = (n_words <= rules.max_notice_words) & bool(rules.boilerplate)
    return {
        "punctuation": is_fragment | is_noisy,
        "navigation": (n_separators >= 2)
        & (n_words - n_separators <= rules.max_entry_words * (n_separators + 1)),
        "boilerplate": is_duplicate
        | (
            count_matches("|".join(map(re.escape, rules.boilerplate)), may_be_notice)
            > 0
        ),
    }


def _assess_quality(texts: pa.Array, rules: QualityRules) -> pa.Array:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_offsets = lines_by_text.offsets.to_numpy()
    words = split_words(lines)
    words_per_line = np.diff(words.offsets)
    words = words._replace(offsets=words.offsets[line_offsets])
    max_seen_id = np.maximum.accumulate(
        _factorize(
            _offsets_to_parent_indices(line_offsets) * len(lines) + _factorize(lines)
        )
    )
    is_duplicate = ~run_starts(max_seen_id) & (words_per_line > 0)

    violations = _find_line_violations(lines, words_per_line, is_duplicate, rules)
    drop_mask = np.logical_or.reduce(list(violations.values()))
    chars_per_line = segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes],
        lengths_to_offsets(words_per_line),
    )
    word_chars = segment_sums(chars_per_line, line_offsets)
    lost_share = segment_sums(chars_per_line * drop_mask, line_offsets) / np.maximum(
        word_chars, 1
    )
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_words(words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=_count_characters(texts, SYMBOLS),
        n_dup_lines=segment_sums(is_duplicate, line_offsets),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (lost_share <= rules.max_lost_share),
        **{
            f"n_{rule}_lines": segment_sums(mask, line_offsets)
            for rule, mask in violations.items()
        },
        lost_share=lost_share,
        clean_text=pc.binary_join(
            to_list_array(
                lines.filter(~drop_mask), lengths_to_offsets(~drop_mask)[line_offsets]
            ),
            "\n",
        ),
    )


def clean_lines(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add `clean_text`, with the lines that fail `rules` removed, and a document-level `kept` flag.

    A document is rejected if `lost_share`, the fraction of word characters removed, is too high, or if it is
    `base_failed`: too short, or mostly repeated trigrams. The underlying metrics are also added and describe the
    original text. Existing columns with the same names are overwritten.

    Each row's full text is evaluated independently, without a shuffle, so duplicate rows get the same result and
    other columns are unconstrained. A null text is treated as empty: it has no words and is rejected.
    """
    return with_struct_fields(
        docs_df,
        text_function(functools.partial(_assess_quality, rules=rules), _SCHEMA)(
            text_col
        ),
    )
