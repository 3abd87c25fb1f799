"""Per-key ranking, deduplication and joins that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.schemas import POSITION

Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based rank in `rank_col`.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles at most `n` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {n}")


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = tuple(POSITION)
) -> DataFrame:
    """Return the latest row per key by `version_cols`, which default to the row's position in its topic."""
    return first_row_per_key(df, keys, [F.desc(name) for name in version_cols])


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed, to `lookup_df`, which has few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from
    a shuffle. A regular join to a grouped or deduplicated DataFrame reuses its partitioning, which prevents
    the split. Null-safe join keys hash differently, so each side gets its own shuffle and the split applies.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to each row. Unlike a window function, this does not force a hot key into one task."""
    return skew_safe_join(df, df.groupBy(*keys).agg(*agg_exprs), keys)
