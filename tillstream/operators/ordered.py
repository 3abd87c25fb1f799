"""Running aggregates and ranks that scale to groups of any size.

A plain window sorts a whole group in one task. Here each group is first split into contiguous range
partitions. One window runs within each partition, and a second, over one row per partition, carries
the aggregate across partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.keyed import Order, skew_safe_join, top_n_per_key
from tillstream.sources.scratch import materialize

# By default, Spark pushes a rank limit below the shuffle for up to this many rows per group.
MAX_PUSHDOWN_LIMIT = 1000

RANGE_PARTITION_COL = "_piece"


def assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add each row's partition ID as `RANGE_PARTITION_COL`. Without ties, partitions are balanced despite key skew.

    Range partitioning samples its bounds, so they differ between runs. The result is materialized to keep
    the partition IDs stable when it is read more than once.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            RANGE_PARTITION_COL, F.spark_partition_id()
        )
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    piece: str,
    order: Order,
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Add aggregates over preceding rows in the same partition (`_inside`) and preceding partitions (`_carried`)."""

    def preceding_window(partition_by: Sequence[str], order_by: Order):
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    across_partitions = (
        df.groupBy(*keys, piece)
        .agg(agg_func(value).alias("_carried"))
        .withColumn(
            "_carried", agg_func("_carried").over(preceding_window(keys, [piece]))
        )
        .filter("_carried IS NOT NULL")
    )
    within_partition = df.withColumn(
        "_inside", agg_func(value).over(preceding_window([*keys, piece], order))
    )
    return skew_safe_join(within_partition, across_partitions, [*keys, piece])


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    piece: str,
    order: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows, or null for its first row."""
    partial_aggs = _aggregate_preceding_rows(df, keys, piece, order, value, F.max)
    return partial_aggs.withColumn(name, F.greatest("_inside", "_carried")).drop(
        "_inside", "_carried"
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    piece: str,
    order: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running sum of `value` within each group, including the current row."""
    partial_aggs = _aggregate_preceding_rows(df, keys, piece, order, value, F.sum)
    total = F.zeroifnull("_inside") + F.zeroifnull("_carried") + value
    return partial_aggs.withColumn(name, total).drop("_inside", "_carried")


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: Order, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. `order` must have no ties within a group."""
    return with_running_sum(
        assign_range_partitions(df, keys, order),
        keys,
        RANGE_PARTITION_COL,
        order,
        F.lit(1),
        name,
    ).drop(RANGE_PARTITION_COL)


def rank_top_rows(
    df: DataFrame, keys: Sequence[str], order: Order, limits: DataFrame
) -> DataFrame:
    """Return at least the top N rows per group with their `rank`, where N is its maximum `depth` in `limits`.

    Only groups whose limit exceeds `MAX_PUSHDOWN_LIMIT` require a full sort.
    """
    is_large = F.col("depth") > MAX_PUSHDOWN_LIMIT
    pushdown_limit, any_large = limits.agg(
        F.zeroifnull(F.max(F.when(~is_large, F.col("depth")))), F.bool_or(is_large)
    ).first()
    if not any_large:
        return top_n_per_key(df, keys, order, pushdown_limit)
    large_limits = (
        limits.filter(is_large).groupBy(*keys).agg(F.max("depth").alias("_depth"))
    )
    fully_sorted = (
        rank_within_groups(skew_safe_join(df, large_limits, keys, "inner"), keys, order)
        .filter("rank <= _depth")
        .drop("_depth")
    )
    return top_n_per_key(
        skew_safe_join(df, large_limits, keys, "left_anti"), keys, order, pushdown_limit
    ).unionByName(fully_sorted)
