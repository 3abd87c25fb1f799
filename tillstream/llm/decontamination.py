"""Detect and drop documents that contain an exact or near match of a benchmark item."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import text_function
from tillstream.llm.chunks import CHUNK_SLICE_BYTES, lazy_per_worker
from tillstream.llm.edit_index import EditIndex, MatchSettings, searcher
from tillstream.llm.steps import settle, unique_column_name, text_digest
from tillstream.operators.keyed import skew_safe_join
from tillstream.operators.ordered import (
    RANGE_PARTITION_COL,
    assign_range_partitions,
    with_running_sum,
)

BLOCK_BYTES = 4 << 20
_MATCHES_SCHEMA = "array<struct<item_id: bigint, distance: int>>"


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the distinct items into one or more blocks, each exceeding `block_bytes` by at most one item."""
    item_bytes = F.expr("octet_length(text) + 16L")
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items
        return
    sort_cols = ["item_id", "text"]
    items = settle(
        with_running_sum(
            assign_range_partitions(items, [], sort_cols),
            [],
            RANGE_PARTITION_COL,
            sort_cols,
            item_bytes,
            "end",
        )
    )
    for start in range(0, total_bytes, block_bytes):
        yield items.filter(F.col("end").between(start + 1, start + block_bytes)).select(
            *sort_cols
        )


def _find_block_matches(
    block: DataFrame, text: Column, matching: MatchSettings
) -> Column:
    get_searcher = lazy_per_worker(
        searcher, EditIndex(block.orderBy("item_id", "text").collect(), matching)
    )
    return text_function(
        lambda texts: get_searcher()(texts), _MATCHES_SCHEMA, CHUNK_SLICE_BYTES
    )(text)


def _with_matches(
    docs: DataFrame,
    matches_col: str,
    benchmark: DataFrame,
    matching: MatchSettings,
    text: Column,
    block_bytes: int,
) -> DataFrame:
    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    if not other_blocks:
        return docs.withColumn(
            matches_col, _find_block_matches(first_block, text, matching)
        )
    digest_col = unique_column_name(docs, "_digest")
    all_matches = None
    for block in (first_block, *other_blocks):
        block_matches = docs.select(
            text.alias("text"),
            _find_block_matches(block, text, matching).alias("matches"),
        )
        block_matches = settle(
            block_matches.select(
                text_digest(F.col("text")).alias(digest_col),
                F.explode("matches").alias("match"),
            )
        )
        all_matches = all_matches.union(block_matches) if all_matches else block_matches
    all_matches = all_matches.groupBy(digest_col).agg(
        F.sort_array(F.collect_set("match")).alias(matches_col)
    )
    joined_df = skew_safe_join(
        docs.withColumn(digest_col, text_digest(text)).drop(matches_col),
        all_matches,
        [digest_col],
    ).drop(digest_col)
    return joined_df.withColumn(
        matches_col, F.coalesce(matches_col, F.array().cast(_MATCHES_SCHEMA))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each full text for benchmark items (`item_id`, `text`) and add `matches` and `contaminated` columns.

    Each match holds an item id and its word-level edit distance; see `edit_index` for the algorithm. The benchmark
    is indexed and broadcast in blocks of `block_bytes`, with one corpus scan per block. With a single block, the
    corpus is not shuffled.

    Null or empty texts and empty benchmarks produce no matches. Null and short items are ignored, items are
    deduplicated, and a null item id is reported as null. Matches depend only on the text, so duplicate rows get
    the same result. Existing columns with the output names are overwritten.
    """
    matched_df = _with_matches(
        docs, "matches", benchmark, matching, F.col(text_col), block_bytes
    )
    return matched_df.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving the input schema."""
    matches_col = unique_column_name(docs, "_matches")
    matched_df = _with_matches(
        docs, matches_col, benchmark, matching, F.col(text_col), BLOCK_BYTES
    )
    return matched_df.filter(F.size(matches_col) == 0).drop(matches_col)
