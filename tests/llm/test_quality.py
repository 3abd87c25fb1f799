"""Tests for line-level quality rules on synthetic pages, and for quality counts against a pure-Python reference."""

import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    random_words,
    random_text,
)
from tillstream.llm.quality import clean_lines
from tillstream.llm.queries import quality_verdicts, read_corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_counts_match_reference_over_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "a a a a",
        "x\n\nx\n \n \nx \nx",
        "x",
        "<a|b> 5% #1",
        random_text(49),
        random_text(50),
    ]
    texts += [
        "\n".join(random_words(size, size, vocabulary=size // 20))
        for size in (60, 200, 900, 300_000)
    ]
    rows = collect_sorted_by_id(
        clean_lines(documents(spark, texts).coalesce(1)).drop("text", "clean_text")
    )
    assert [tuple(row)[1:7] for row in rows] == [
        reference_quality_counts(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_filters_lines_then_rejects_documents_over_removal_threshold(spark):
    body = [random_text(40, 1), "", '"Yes!"', random_text(40, 2)]
    menu = " | ".join(random_words(200))
    boilerplate = [
        "Home > Shop > Phones",
        "Click here",
        "WIN$$$ NOW!!!",
        "© Made-up Ltd. All Rights Reserved.",
        body[2],
    ]
    page, menu_page = collect_sorted_by_id(
        clean_lines(
            documents(spark, ["\n".join(body + boilerplate), "\n".join([*body, menu])])
        )
    )
    assert page.kept and page.clean_text == menu_page.clean_text == "\n".join(body)
    assert (
        page.n_punctuation_lines,
        page.n_navigation_lines,
        page.n_boilerplate_lines,
    ) == (3, 1, 2)
    assert (
        not menu_page.kept and not menu_page.base_failed and menu_page.lost_share > 0.5
    )


def test_sample_corpus_counts_match_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(quality_verdicts(spark, data_dir), "quality_counts", data_dir)


def test_verdicts_match_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = (
        quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        matches_label = [
            row.kept == bool(label) for row in rows if row.quality == label
        ]
        assert sum(matches_label) >= 0.98 * len(matches_label) > 0
