"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import functools
import random
from importlib.resources import files

import duckdb

# Synthetic edge cases for text splitting, case conversion and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    "Two  words ",
    "ÉCOLE école ΟΔΟΣ İstanbul ǅ e\u0301 ß.",
    "J\u030c Ê\u0301 ÀÞ×Ÿ word$$$ Wow!! a:b;c?",
    "a\u00a0 b\u2003 \u2003c\u0085\n d\u3000 \x1c e\u200b f",
    "nul\x00byte \x00\x00 \ufffd",
    "手机 壳，红色。😀😀 👩‍👩‍👧",
    "it's I'LL we've 'd.'s 1234567 3.14,15 ...,, a.b,c",
    "x<|endoftext|>y <|endoftext|> <|ENDOFTEXT|><|startoftext|>.",
    "a" * 700,
    "   leading and trailing   \n",
]


@functools.cache
def _generate_word(number):
    return "".join(
        random.Random(number).choices("abcdefghijklmnopqrstuvwxyzé", k=2 + number % 7)
    )


def random_words(count, seed=0, vocabulary=5000):
    """Sample `count` words from a fixed vocabulary of random letter strings."""
    rng = random.Random(seed)
    return [_generate_word(rng.randrange(vocabulary)) for _ in range(count)]


def random_text(count, seed=0):
    return " ".join(random_words(count, seed)) + "."


def documents(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def assert_matches_sql(df, query_name, data_dir):
    """Assert that `df` matches the DuckDB reference query in `tillstream.llm` on the columns that query returns."""
    connection = duckdb.connect(config={"threads": 2})
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        files("tillstream.llm").joinpath(f"{query_name}.sql").read_text()
    )
    assert list(
        map(tuple, collect_sorted_by_id(df.select(expected.columns)))
    ) == sorted(expected.fetchall())
