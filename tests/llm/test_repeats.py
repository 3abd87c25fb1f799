"""Tests for suffix arrays against naive sorting, and for substring deduplication against brute-force window counts."""

import os.path
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.suffix_array import compute_lcp_array, sort_suffixes


def brute_force_remove_repeats(texts, width):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    for text in texts:
        spans = []
        for pos in range(len(text) - width + 1):
            if counts[text[pos : pos + width]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + width,
                    )
                )
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        yield spans, b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )


def assert_matches_reference(spark, texts, width, **options):
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), width, **options)
    )
    for row, (spans, expected_bytes) in zip(
        rows, brute_force_remove_repeats(texts, width), strict=True
    ):
        assert (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) == (
            spans,
            expected_bytes,
        ), row.doc_id
        assert row.n_removed == sum(stop - start for start, stop in spans)
    return rows


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=300).map(str.encode), st.integers(8, 70))
def test_suffix_and_lcp_arrays_match_naive_sort(data, depth):
    suffix_array = sort_suffixes(data, depth)
    prefixes = [data[pos : pos + depth] for pos in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected


def test_removes_exactly_the_bytes_in_repeated_windows(spark):
    base = random_text(400, 1).encode("ascii", "ignore").decode()
    long_text = random_text(200_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{base[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{base[300:500]}{delimiter}" for delimiter in "34"),
        base[600:750],
        base[750:900],
        f"5{base[600:900]}",
        f"{base[1000:1250]}|{base[1000:1250]}",
        "z" * 200,
        "y" * 201,
        "na " * 30_000,
        "\x00" * 230,
        *[random_text(90, 3)] * 3,
        *["short copy"] * 2,
        long_text,
        long_text[32_600:33_100] + long_text[-300:],
    ]
    assert_matches_reference(spark, texts, 200)


@pytest.mark.parametrize("width, lot_size", [(200, 2), (16, 1), (50, 256)])
def test_finds_repeats_across_shards_of_skewed_anchor(spark, width, lot_size):
    rng = random.Random(0)
    shared_passage = random_text(30, 7)
    texts = [
        f"{random_text(25, rng.randrange(150))} {shared_passage} {random_text(25, rng.randrange(150))}"
        for _ in range(120)
    ]
    assert_matches_reference(spark, texts, width, lot_size=lot_size)


def test_text_drops_multibyte_characters_split_by_removed_span(spark):
    shared_passage = random_text(60, 4)
    rows = assert_matches_reference(
        spark, [f"a{shared_passage}é1", f"b{shared_passage}è2"], 200
    )
    assert [(bytes(row.kept_bytes), row.kept_text) for row in rows] == [
        (b"a\xa91", "a1"),
        (b"b\xa82", "b2"),
    ]
