"""As-of and interval joins that avoid a per-key Cartesian product.

Both sides must have an integer time column with the same name. Hot keys are partitioned by time,
and their rows are pre-aggregated to one per timestamp before sorting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import floor_div
from tillstream.operators.keyed import skew_safe_join
from tillstream.operators.ordered import (
    RANGE_PARTITION_COL,
    with_preceding_max,
    assign_range_partitions,
)


def _build_timeline(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Return one row per key and timestamp, with the maximum right-side value and `_asked` set if a left row exists."""
    probes = left.select(*keys, time_col, F.lit(True).alias("_asked"))
    return (
        probes.unionByName(
            right.select(*keys, time_col, value_col), allowMissingColumns=True
        )
        .groupBy(*keys, time_col)
        .agg(F.max(value_col).alias(value_col), F.max("_asked").alias("_asked"))
    )


def asof_join_max(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    piece_width: int | None = None,
) -> DataFrame:
    """As-of join: add the maximum right-side `value_col` for each left row's key at or before its timestamp.

    Unmatched rows get null. Each key is range-partitioned by time using sampled boundaries. Pass
    `piece_width` to use fixed-width ranges when timestamps are coarse enough to bound the partition size.
    """
    timeline = _build_timeline(left, right, keys, time_col, value_col)
    if piece_width:
        timeline = timeline.withColumn(
            RANGE_PARTITION_COL, floor_div(time_col, piece_width)
        )
    else:
        timeline = assign_range_partitions(timeline, keys, [time_col])
    max_values = (
        with_preceding_max(
            timeline,
            keys,
            RANGE_PARTITION_COL,
            [time_col],
            F.col(value_col),
            "_earlier",
        )
        .filter("_asked")
        .select(*keys, time_col, F.greatest(value_col, "_earlier").alias(value_col))
    )
    return skew_safe_join(left, max_values, [*keys, time_col])


def _with_prefix_suffix_max(
    df: DataFrame, keys: Sequence[str], value_col: str, piece_width: int | None
) -> DataFrame:
    """Add the inclusive prefix maximum `_head` and suffix maximum `_tail` at each probe row's offset in its bucket."""
    for role, sign in {"head": 1, "tail": -1}.items():
        value_expr = f"if(_role = '{role}', `{value_col}`, NULL)"
        offset_expr = f"{sign} * _phase"
        if piece_width is None:
            running_max = f"max({value_expr}) OVER (PARTITION BY {', '.join(keys)}, _slot ORDER BY {offset_expr})"
            df = df.selectExpr("*", f"{running_max} AS _{role}")
        else:
            partitioned = df.withColumn(
                RANGE_PARTITION_COL, F.expr(f"{offset_expr} div {piece_width}")
            )
            order_by = [F.expr(offset_expr), F.expr("_role = 'ask'")]
            df = with_preceding_max(
                partitioned,
                [*keys, "_slot"],
                RANGE_PARTITION_COL,
                order_by,
                F.expr(value_expr),
                f"_{role}",
            )
    return df


def interval_join_max(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: int,
    num_splits: int = 1,
) -> DataFrame:
    """Interval join: add the maximum right-side `value_col` within +/- `tolerance` (inclusive), or null.

    Time is bucketed by the interval width, so each interval is a suffix of one bucket plus a prefix of
    the next, both split at the same offset. Aligning adjacent buckets and sorting by offset resolves all
    their intervals with one running maximum in each direction. Increase `num_splits` if a single bucket
    of a key may be too large for one task; this does not change the result.
    """
    width = 2 * tolerance
    timeline = _build_timeline(left, right, keys, time_col, value_col)
    stack_expr = f"stack(3, 'head', `{time_col}`, 'tail', `{time_col}` + {width}, 'ask', `{time_col}` + {tolerance}) AS (_role, _at)"
    stacked = timeline.selectExpr("*", stack_expr).filter(
        f"if(_role = 'ask', _asked, `{value_col}` IS NOT NULL)"
    )
    stacked = stacked.selectExpr(
        "*", f"_at - pmod(_at, {width}) AS _slot", f"pmod(_at, {width}) AS _phase"
    )
    max_values = _with_prefix_suffix_max(
        stacked, keys, value_col, None if num_splits == 1 else width // num_splits + 1
    )
    max_values = max_values.filter("_role = 'ask'").selectExpr(
        *keys, time_col, f"greatest(_head, _tail) AS `{value_col}`"
    )
    return skew_safe_join(left, max_values, [*keys, time_col])


def interval_join_exists(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    lookahead: int,
    output_col: str,
) -> DataFrame:
    """Flag each left row whose key has a right-side match in `[time - lookback, time + lookahead]`.

    Time is bucketed by the interval width, so every interval contains a bucket boundary. A match exists
    if the last right row before that boundary, or the first at or after it, falls within the interval.
    """
    width = lookback + lookahead
    ts = F.col(time_col)
    boundaries = (
        right.select(
            *keys, time_col, F.explode(F.array(F.lit(0), F.lit(1))).alias("_ahead")
        )
        .groupBy(*keys, (floor_div(time_col, width) + F.col("_ahead")).alias("_border"))
        .agg(
            F.max(F.when(F.col("_ahead") == 1, ts)).alias("_last_before"),
            F.min(F.when(F.col("_ahead") == 0, ts)).alias("_first_after"),
        )
    )
    start = F.try_subtract(ts, F.lit(lookback))
    end = F.try_add(ts, F.lit(lookahead))
    has_match = (F.col("_last_before") >= start) | (F.col("_first_after") <= end)
    return (
        skew_safe_join(
            left.withColumn("_border", floor_div(end, width)),
            boundaries,
            [*keys, "_border"],
        )
        .withColumn(output_col, F.coalesce(has_match, F.lit(False)))
        .drop("_border", "_last_before", "_first_after")
    )
