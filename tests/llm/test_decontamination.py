"""Tests for decontamination against a dynamic-programming edit distance. The benchmark items are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
    random_text,
)
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.edit_index import (
    EditIndex,
    MatchSettings,
    normalize_words,
    searcher,
    substring_distance,
)
from tillstream.llm.queries import benchmark_leaks, read_corpus


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


def test_search_meets_target_recall_at_max_edits_without_false_positives():
    rng = random.Random(0)
    match_settings = MatchSettings()
    items = [random_words(rng.randint(8, 90), seed) for seed in range(60)]
    texts = []
    for doc_id in range(600):
        words = list(items[doc_id % 60])
        for _ in range(
            match_settings.max_edits(len(words)) * (2 if doc_id >= 540 else 1)
        ):
            pos = rng.randrange(len(words))
            edit_type = rng.randrange(3)
            words[pos : pos + (edit_type > 0)] = random_words(
                edit_type < 2, rng.random()
            )
        texts.append(
            [
                *random_words(doc_id % 3 * 9, -doc_id - 0.5),
                *words,
                *random_words(doc_id % 2 * 9, doc_id + 0.5),
            ]
        )
    search = searcher(EditIndex(list(enumerate(map(" ".join, items))), match_settings))
    results = search(pa.array(map(" ".join, texts))).to_pylist()
    actual = {
        (doc_id, match["item_id"], match["distance"])
        for doc_id, matches in enumerate(results)
        for match in matches
    }
    distances = [
        (doc_id, doc_id % 60, reference_substring_distance(items[doc_id % 60], text))
        for doc_id, text in enumerate(texts)
    ]
    expected = {
        row
        for row in distances
        if row[2] <= match_settings.max_edits(len(items[row[1]]))
    }
    assert (
        actual <= expected
        and len(actual) >= 0.98 * len(expected)
        and len(expected) < 600
    )


def test_finds_very_long_item_with_rewritten_prefix():
    words = random_words(6400)
    search = searcher(EditIndex([(1, " ".join(words))], MatchSettings()))
    texts = [
        " ".join(["rewritten"] * n_replaced + words[n_replaced:])
        for n_replaced in (1280, 1281)
    ]
    assert search(pa.array(texts)).to_pylist() == [
        [{"item_id": 1, "distance": 1280}],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_items_regardless_of_position_case_and_spacing(spark, block_bytes):
    long_item = random_text(30, 1)
    short_item = random_text(12, 2)
    cjk_item = "下列哪一个数字是最小的质数"
    items = [
        (1, long_item),
        (1, long_item),
        (None, short_item),
        (3, cjk_item),
        (4, None),
        (5, "one"),
        (6, ""),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    words = long_item.split()
    contaminated_texts = [
        long_item,
        f"{random_text(150_000, 9)} “{long_item.upper().replace(' ', ',  ')}”",
        f"x {short_item} {short_item}",
        f"问：{cjk_item}？",
    ]
    docs = documents(
        spark,
        [
            *contaminated_texts,
            " ".join(words[:15]),
            " ".join(words[15:]),
            *EDGE_CASE_TEXTS,
        ],
    ).coalesce(1)
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark_df, block_bytes=block_bytes).drop("text")
    )
    assert [list(map(tuple, row.matches)) for row in rows[:4]] == [
        [(1, 0)],
        [(1, 0)],
        [(None, 0)],
        [(3, 0)],
    ]
    assert [row.doc_id for row in rows if row.contaminated] == [0, 1, 2, 3]
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(rows)


def test_flags_exactly_the_contaminated_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    items = {
        row.item_id: " ".join(normalize_words(row.text)[1:-1])
        for row in read_corpus(spark, data_dir, "benchmark").collect()
    }
    texts = [
        " ".join(normalize_words(doc.text))
        for doc in collect_sorted_by_id(read_corpus(spark, data_dir))
    ]
    expected = [
        [item_id for item_id in sorted(items) if items[item_id] in text]
        for text in texts
    ]
    assert (
        any(expected)
        and [
            row.item_ids
            for row in collect_sorted_by_id(benchmark_leaks(spark, data_dir))
        ]
        == expected
    )
