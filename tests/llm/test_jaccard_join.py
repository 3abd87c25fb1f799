"""Tests for the parity-sketch Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    random_words,
    random_text,
)
from tillstream.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillstream.llm.parity_sketch import SimilaritySettings, parity_bits, sketch_keys
from tillstream.llm.queries import jaccard_components


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[pos : pos + width]) for pos in range(max(1, len(words) - width + 1))
    } - {()}


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_groups(texts, similarity):
    shingle_sets, labels = [shingles(text, similarity.words) for text in texts], list(
        range(len(texts))
    )
    for a, b in itertools.combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], similarity.percent
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(zip(map(len, shingle_sets), labels))


def generate_near_duplicates(n_words, count, seed):
    """Generate texts by lightly editing random earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    variants = [random_words(n_words, seed)]
    while len(variants) < count:
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 1 + n_words // 40)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = random_words(
                rng.randrange(3), rng.random()
            )
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(3, 90),
        SimilaritySettings(5, 80),
        SimilaritySettings(1, 50),
        SimilaritySettings(2, 100),
    ],
)
def test_sketches_have_no_false_negatives(similarity):
    texts = [
        text
        for size in (1, 4, 9, 17, 33, 66, 130)
        for text in generate_near_duplicates(size, 25, size)
    ]
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    hashes = list(similarity.hashes(pa.array(texts)))
    sketches = sketch_keys(pa.array(texts), similarity).to_pylist()
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert np.bitwise_count(
            parity_bits(hashes[a], 9) ^ parity_bits(hashes[b], 9)
        ).sum() <= len(shingle_sets[a] ^ shingle_sets[b])
        if meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], similarity.percent
        ):
            band_pairs = itertools.product(sketches[a]["bands"], sketches[b]["bands"])
            assert any(
                len({*left["keys"]} & {*right["keys"]}) > left["spare"]
                for left, right in band_pairs
            )


@pytest.mark.parametrize(
    "similarity, piece_size",
    [
        (SimilaritySettings(3, 90), 256),
        (SimilaritySettings(3, 90), 2),
        (SimilaritySettings(), 1),
    ],
)
def test_near_duplicate_groups_match_brute_force(spark, similarity, piece_size):
    texts = [
        text
        for size in (3, 12, 34, 64, 200)
        for text in generate_near_duplicates(size, 60, size)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\tWORDS",
        random_text(60_000),
        random_text(60_000) + " more",
        random_text(50_000),
    ]
    random.Random(0).shuffle(texts)
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            documents(spark, texts), similarity, piece_size=piece_size
        )
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == brute_force_groups(
        texts, similarity
    )


@pytest.mark.parametrize(
    "similarity, piece_size",
    [(SimilaritySettings(3, 90), 256), (SimilaritySettings(), 3)],
)
def test_join_returns_each_similar_pair_of_distinct_texts_once(
    spark, similarity, piece_size
):
    texts = [
        text
        for size in (3, 12, 34, 66, 200)
        for text in generate_near_duplicates(size, 50, size)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\tWORDS",
        random_text(60_000),
        random_text(60_000) + " more",
        *texts[::7],
    ]
    random.Random(0).shuffle(texts)
    min_id_by_text = {
        text or "": doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    shingle_sets = sorted(
        (doc_id, shingles(text, similarity.words))
        for text, doc_id in min_id_by_text.items()
    )
    expected = [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in itertools.combinations(shingle_sets, 2)
        if not left.isdisjoint(right)
        and meets_jaccard_threshold(left, right, similarity.percent)
    ]
    pairs_df, members_df = similar_pairs(
        documents(spark, texts), similarity, piece_size=piece_size
    )
    assert len(expected) > 100
    assert (
        sorted(
            map(tuple, pairs_df.select("id_a", "id_b", "n_shared", "n_union").collect())
        )
        == expected
    )
    assert [row.representative_id for row in collect_sorted_by_id(members_df)] == [
        min_id_by_text[text or ""] for text in texts
    ]


def test_join_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    docs = documents(
        spark, ["a b", "A b", "A b", "a  b", None], [None, 3, 3, 3, 4]
    ).selectExpr("*", "1 id", "2 digest")
    pairs_df, members_df = similar_pairs(docs)
    assert [(row.id_a, row.id_b) for row in collect_sorted_by_id(pairs_df)] == [
        (None, 3),
        (None, 3),
        (3, 3),
    ]
    assert pairs_df.distinct().count() == 3 and members_df.count() == 5
    assert all(df.isEmpty() for df in similar_pairs(docs.limit(0)))


def test_deduplication_uses_inclusive_threshold_and_keeps_smallest_id(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(words),
        " ".join(words[:18]),
        " ".join(words[3:]),
        None,
        None,
        "same row",
        "same row",
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, [9, 4, 7, 1, 2, 3, 3]), SimilaritySettings(1, 90)
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        1,
        2,
        3,
        4,
        7,
    ]


def test_sample_corpus_components_match_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        jaccard_components(spark, data_dir), "jaccard_components", data_dir
    )
