"""Edge-case tests for every operator and stage: empty input, nulls, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, random_text
from tests.support import started_ahead
from tillstream.llm import bpe, stages
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.jaccard_join import near_duplicate_groups
from tillstream.llm.language_id import identify_languages, train_language_models
from tillstream.llm.quality import clean_lines
from tillstream.llm.queries import read_corpus
from tillstream.llm.repeats import remove_repeats
from tillstream.llm.sharding import assign_shards
from tillstream.llm.steps import settle
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.url_filter import classify_urls
from tillstream.llm.vocabulary import BYTE_BPE, WORD_BPE, tokenizer_path
from tillstream.sources.scratch import new_scratch_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = """_result _digest _spans _key _range _row _matches _place _learned _rank _other__digest _other__place digest
    id key count label name others rank size kept clean_text kept_text matches score shard host token_ids a.b""".split()


def _through_token_files(spark, docs, data):
    write_token_files(
        docs, path := new_scratch_path(spark, "tokens"), tokenizer_path(WORD_BPE), 2
    )
    return read_token_files(spark, path)


OPERATORS = {
    "repeats": lambda spark, docs, data: remove_repeats(docs),
    "token files": _through_token_files,
    "groups": lambda spark, docs, data: near_duplicate_groups(docs),
    "urls": lambda spark, docs, data: classify_urls(
        docs, F.col("lang") == "en", url_col="source"
    ),
    "languages": lambda spark, docs, data: identify_languages(
        docs, train_language_models(docs)
    ),
    "bpe": lambda spark, docs, data: bpe.encode_texts(docs, tokenizer_path(BYTE_BPE)),
    "shards": lambda spark, docs, data: assign_shards(docs, 3),
    "leaks": lambda spark, docs, data: find_contamination(
        docs, read_corpus(spark, data, "benchmark")
    ),
    "quality": lambda spark, docs, data: clean_lines(docs),
}
STAGES = {
    stage.__name__: stage
    for stage in (
        stages.apply_quality_rules,
        stages.keep_one_near_duplicate,
        stages.cut_repeated_passages,
        stages.drop_benchmark_leaks,
        stages.tokenize,
    )
}
EDGE_CASE_ROWS = [
    (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
] + [
    (None, random_text(80, 1), "en", "http://a.test/1", 1),
    (None, None, None, None, None),
    *[(50, random_text(80, 2), "de", "http://a.test/2", 2)] * 2,
    (50, random_text(80, 3), "de", "", 3),
]
EXPECTED_ROW_COUNTS = {
    "apply_quality_rules": 4,
    "keep_one_near_duplicate": len(EDGE_CASE_ROWS) - 1,
    "cut_repeated_passages": len(EDGE_CASE_ROWS) - 3,
}


@pytest.fixture(scope="module")
def results(request, spark, sample_data):
    def run_transform(name):
        transform = (OPERATORS | STAGES)[name]
        docs = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).coalesce(2)
        inputs = (
            docs,
            docs.select(
                "*", *(F.lit("own").alias(column) for column in CONFLICTING_COLUMNS)
            ),
            spark.createDataFrame([], SCHEMA),
        )
        return [
            [
                row.asDict()
                for row in transform(spark, df, str(sample_data / "sf0.001")).collect()
            ]
            for df in inputs
        ]

    with started_ahead(request, run_transform) as futures:
        yield futures


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_handles_edge_case_tables(request, results, name):
    baseline_rows, conflict_rows, empty_rows = results[request.node.nodeid].result()
    assert (
        len(baseline_rows) == EXPECTED_ROW_COUNTS.get(name, len(EDGE_CASE_ROWS))
        and not empty_rows
    )
    assert sorted(
        repr({column: row[column] for column in baseline_rows[0]})
        for row in conflict_rows
    ) == sorted(map(repr, baseline_rows))
    if "text" in baseline_rows[0]:
        assert {
            row[column]
            for row in conflict_rows
            for column in CONFLICTING_COLUMNS
            if column not in baseline_rows[0]
        } == {"own"}


def test_cleaning_stage_results_propagate_to_tokenization(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    shared_passage = random_text(60, 9)
    texts = [
        random_text(300, 1) + "\nHome | News | Contact",
        "too short.",
        random_text(300, 1) + " Almost a copy.",
        f"{random_text(100, 2)}1{shared_passage}",
        f"{random_text(100, 3)}2{shared_passage}",
        f"{random_text(100, 4)} {read_corpus(spark, data_dir, 'benchmark').first().text}",
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    for stage in list(STAGES.values())[:-1]:
        docs = settle(stage(spark, docs, data_dir))
        assert docs.schema == spark.createDataFrame([], SCHEMA).schema
    expected = {
        0: random_text(300, 1),
        3: random_text(100, 2) + "1",
        4: random_text(100, 3) + "2",
    }
    assert [
        (row.doc_id, row.text, row.n_chars) for row in collect_sorted_by_id(docs)
    ] == [(*row, len(row[1])) for row in expected.items()]
    assert [
        (row.doc_id, row.round_trip)
        for row in collect_sorted_by_id(stages.tokenize(spark, docs, data_dir))
    ] == [(doc_id, True) for doc_id in expected]
