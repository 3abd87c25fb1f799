"""Tests for language identification: cross-parsing against substring search, and accuracy on held-out documents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_sorted_by_id, documents
from tillstream.llm import language_id
from tillstream.llm.language_id import (
    SEGMENT_BYTES,
    LanguageModel,
    identify_languages,
    train_language_models,
    build_suffix_automaton,
)
from tillstream.llm.queries import language_predictions, read_corpus


def brute_force_phrase_count(text, reference):
    count = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        phrase = ""
        for char in text[start : start + SEGMENT_BYTES]:
            count += not phrase
            phrase = phrase + char if phrase + char in reference else ""
    return count


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=80),
    st.lists(st.text("abcd", max_size=100), min_size=1, max_size=4),
)
def test_phrase_counts_match_brute_force(reference, texts):
    texts = [text * 7 for text in texts]
    parsers = language_id.parsers_of(
        [
            LanguageModel(
                "x",
                len(reference),
                build_suffix_automaton(reference.encode()).tobytes(),
            )
        ]
    )
    (counts,) = language_id.count_phrases(pa.array(texts), parsers)
    assert counts.tolist() == [
        brute_force_phrase_count(text, reference) for text in texts
    ]


def test_meets_target_accuracy_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = (
        language_predictions(spark, data_dir)
        .join(read_corpus(spark, data_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 250 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.98 * len(rows)
    assert all(0 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    training_rows = [
        ("en", "the cat and the dog"),
        ("ru", "кошка и собака"),
        ("twin", "the cat and the dog"),
    ]
    training_df = spark.createDataFrame(
        [*training_rows, (None, "zzz"), ("none", None), ("digits", "123")],
        "lang string, text string",
    )
    models = train_language_models(training_df)
    assert [model.name for model in models] == ["en", "ru", "twin"]
    assert (
        train_language_models(training_df.union(training_df).repartition(3)) == models
    )

    texts = [
        None,
        "",
        "12 ?! 😀",
        "THE DOG",
        "Собака",
        "the cat " * 500 + "собака и кошка " * 200_000,
    ]
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, texts), models).drop("text")
    )
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "en", "ru", "ru"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[3].score <= 0.5 < rows[
        4
    ].score
    assert identify_languages(documents(spark, ["text"]), ()).first().lang_pred == "und"
