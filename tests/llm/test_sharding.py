"""Tests for histogram-sort sharding: balanced sizes, global sort order and contiguous slots."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tillstream.llm.sharding import assign_shards, sort_key, write_shards


def collect_shards(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.withColumn(
        "key", sort_key(F.col("doc_id"), F.coalesce("text", F.lit("")))
    ).collect():
        shards[row.shard].append(row)
    sorted_shards = [
        sorted(shards[shard], key=lambda row: row.slot) for shard in sorted(shards)
    ]
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in sorted_shards
    )
    keys = [row.key for rows in sorted_shards for row in rows]
    assert keys == sorted(keys)
    return shards


@pytest.mark.parametrize(
    "n_shards, tolerance", [(8, 0.005), (3, 0.0), (50, 0.02), (1, 0.005)]
)
def test_shards_are_balanced_on_skewed_input(spark, n_shards, tolerance):
    text_expr = "if(id % 3 = 0, repeat('h', 50), concat(id div 4, repeat('é', int(id div 4 % 40))))"
    shards = collect_shards(
        assign_shards(
            spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text"),
            n_shards,
            tolerance,
        )
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(n_shards)]
    mean = sum(sizes) / n_shards
    assert sum(map(len, shards.values())) == 30_000
    assert all(abs(size - mean) <= max(2 * tolerance * mean, 90) for size in sizes)
    assignments = {
        (row.text, row.shard)
        for rows in shards.values()
        for row in rows
        if row.text[0] != "h"
    }
    assert len(assignments) == len({text for text, _ in assignments}) or not tolerance


def test_assigns_all_rows_of_small_input_with_edge_cases_and_duplicates(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "x" * 500_000, "same", "same"]
    sharded_df = assign_shards(
        documents(spark, texts, [None, *range(len(texts) - 3), 77, 77]), 8
    )
    rows = [
        row for shard_rows in collect_shards(sharded_df).values() for row in shard_rows
    ]
    assert sorted(row.size for row in rows) == sorted(
        len((text or "").encode()) + 1 for text in texts
    )
    assert {row.shard for row in rows} <= set(range(8))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert (
        spark.read.parquet(str(tmp_path / "shards"))
        .select(sharded_df.columns)
        .exceptAll(sharded_df)
        .isEmpty()
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = assign_shards(
        spark.range(99).selectExpr("id AS doc_id", "string(id) AS text"), 4
    )._jdf.queryExecution()
    plan = plan.executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
