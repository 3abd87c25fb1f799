"""Test the generic operators against brute-force results on random data with key skew, ties and nulls."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql
from tillstream.operators.ordered import (
    MAX_PUSHDOWN_LIMIT,
    RANGE_PARTITION_COL,
    with_preceding_max,
    rank_top_rows,
    assign_range_partitions,
    rank_within_groups,
    with_running_sum,
)
from tillstream.operators.sliding import SlidingWindows
from tillstream.operators.temporal import (
    interval_join_exists,
    asof_join_max,
    interval_join_max,
)
from tillstream.plans.accounts.queries import user_history
from tillstream.session import configured

KEYS = ["hot", "hot", "hot", "a", "", None]


@pytest.fixture(scope="module")
def timed(spark):
    rng = random.Random(2)
    left_rows = [
        (row_id, rng.choice([*KEYS, "alone"]), rng.randrange(-150, 150))
        for row_id in range(500)
    ]
    right_rows = [
        (rng.choice(KEYS), rng.randrange(-150, 150), rng.randrange(1000))
        for _ in range(80)
    ]
    dfs = (
        spark.createDataFrame(left_rows, "number int, key string, at bigint"),
        spark.createDataFrame(right_rows, "key string, at bigint, value int"),
    )

    def brute_force_join(before, after):
        return {
            row_id: [
                value
                for right_key, right_ts, value in right_rows
                if right_key == key and ts - before <= right_ts <= ts + after
            ]
            for row_id, key, ts in left_rows
        }

    return dfs, brute_force_join


def collect_by_row_number(df, column):
    rows = df.select("number", column).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def force_partition_count(spark, num_partitions):
    """Pin the shuffle partition count, disabling AQE coalescing so small inputs still span multiple partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return configured(spark, settings)


@pytest.mark.parametrize("pieces", [1, 7, 60])
def test_asof_join_max_matches_brute_force(spark, timed, pieces):
    dfs, brute_force_join = timed
    expected = {
        row_id: max(values, default=None)
        for row_id, values in brute_force_join(1000, 0).items()
    }
    with force_partition_count(spark, pieces):
        assert (
            collect_by_row_number(asof_join_max(*dfs, ["key"], "at", "value"), "value")
            == expected
        )


def test_range_partitioning_balances_skewed_key(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id < 10000, 0, id) AS key", "id AS at"
    )
    with force_partition_count(spark, 20):
        sizes = [
            size
            for _, size in assign_range_partitions(skewed_df, ["key"], ["at"])
            .groupBy(RANGE_PARTITION_COL)
            .count()
            .collect()
        ]
    assert sum(sizes) == 30_000 and max(sizes) < 3000


def test_user_history_is_correct_across_partitions(spark, odd_data):
    with force_partition_count(spark, 25):
        assert (
            assert_matches_sql(user_history(spark, odd_data), user_history, odd_data)
            > 0
        )


@pytest.mark.parametrize("reach", [1, 7, 40])
@pytest.mark.parametrize("pieces", [1, 5])
def test_interval_join_max_matches_brute_force(timed, reach, pieces):
    dfs, brute_force_join = timed
    expected = {
        row_id: max(values, default=None)
        for row_id, values in brute_force_join(reach, reach).items()
    }
    assert (
        collect_by_row_number(
            interval_join_max(*dfs, ["key"], "at", "value", reach, pieces), "value"
        )
        == expected
    )


@pytest.mark.parametrize("before, after", [(0, 9), (4, 4), (13, 0)])
def test_interval_join_exists_matches_brute_force(timed, before, after):
    dfs, brute_force_join = timed
    expected = {
        row_id: bool(values)
        for row_id, values in brute_force_join(before, after).items()
    }
    assert (
        collect_by_row_number(
            interval_join_exists(*dfs, ["key"], "at", before, after, "found"), "found"
        )
        == expected
    )


def test_running_aggregates_continue_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (row_id, rng.choice(KEYS), row_id // 7, rng.randrange(-50, 50 + row_id))
        for row_id in range(200)
    ]
    df = spark.createDataFrame(rows, "number int, key string, piece int, value int")
    window_args = (["key"], "piece", ["number"], F.col("value"), "figure")
    expected_sums, expected_maxima = {}, {}
    for key in set(KEYS):
        row_ids, values = zip(
            *[(row_id, value) for row_id, row_key, _, value in rows if row_key == key]
        )
        expected_sums.update(zip(row_ids, accumulate(values)))
        expected_maxima.update(zip(row_ids, [None, *accumulate(values, max)]))
    assert (
        collect_by_row_number(with_running_sum(df, *window_args), "figure")
        == expected_sums
    )
    assert (
        collect_by_row_number(with_preceding_max(df, *window_args), "figure")
        == expected_maxima
    )


def test_group_ranks_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    rows = [(row_id, rng.choice(KEYS), rng.randrange(3)) for row_id in range(2000)]
    key_counts, expected = Counter(), {}
    for row_id, key, _ in sorted(rows, key=lambda row: (-row[2], row[0])):
        key_counts[key] += 1
        expected[row_id] = key_counts[key]
    scores = session.createDataFrame(rows, "number int, key string, score int")
    assert (
        collect_by_row_number(
            rank_within_groups(scores, ["key"], [F.desc("score"), "number"]), "rank"
        )
        == expected
    )


@pytest.mark.parametrize("depth", [0, 7, MAX_PUSHDOWN_LIMIT + 7])
def test_top_n_ranks_below_and_above_pushdown_limit(spark, depth):
    limits = spark.range(2).selectExpr("id AS key", f"{depth} AS depth")
    ranked = rank_top_rows(
        spark.range(3000).selectExpr("id AS number", "id % 2 AS key"),
        ["key"],
        ["number"],
        limits,
    )
    assert collect_by_row_number(ranked, "rank") == {
        row_id: row_id // 2 + 1 for row_id in range(2 * depth)
    }


@pytest.mark.parametrize("length, slide", [(300, 10), (10, 10), (70, 10), (950, 10)])
def test_bitmasks_encode_exactly_the_windows_containing_each_timestamp(
    spark, length, slide
):
    windows = SlidingWindows(length, slide)
    timestamps = range(-700, 700, 9)
    masks_df = windows.spread(spark.range(-700, 700, 9).toDF("ts"))
    expected = [
        (ts, end)
        for ts in timestamps
        for end in range(-2000, 2000, slide)
        if end - length <= ts < end
    ]
    assert (
        sorted(
            windows.each_window(masks_df, "mask").select("ts", "window_end").collect()
        )
        == expected
    )


@pytest.mark.parametrize("length, slide", [(25, 10), (5, 10), (10, 0)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError):
        SlidingWindows(length, slide)
