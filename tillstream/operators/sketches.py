"""Approximate aggregations backed by mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import shift_day
from tillstream.operators.activity import PERIOD_DAYS

# 2^14 registers or retained hashes give a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14


def channel_sketches(launches: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of device IDs per day and channel."""
    # Hash first so that empty IDs are counted; sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("mid"), SKETCH_SIZE_LOG2)
    return launches.groupBy("log_date", "ch").agg(sketch.alias("sketch"))


def estimate_active(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices over trailing 1-, 7- and 30-day windows from daily channel sketches."""
    period_estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL), true)) AS {name}"
        )
        for name, days in PERIOD_DAYS.items()
    ]
    return (
        sketches.withColumn(
            "age", F.expr(f"explode(sequence(0, {max(PERIOD_DAYS.values()) - 1}))")
        )
        .withColumn("log_date", shift_day("log_date", F.col("age")))
        .join(sketches.select("log_date").distinct(), "log_date", "left_semi")
        .groupBy("log_date", "ch")
        .agg(*period_estimates)
        .filter("dau > 0")
    )


def audience_sketches(launches: DataFrame) -> DataFrame:
    """Build a theta `sketch` of device IDs per day. Unlike HyperLogLog, theta sketches support intersection."""
    sketch = F.theta_sketch_agg(F.xxhash64("mid"), SKETCH_SIZE_LOG2)
    return launches.groupBy("log_date").agg(sketch.alias("sketch"))


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of the audience sketches for every pair of days."""
    # Only dates go through this unpartitioned window; the sketches are joined back afterwards.
    later_days = Window.orderBy("log_date").rowsBetween(1, Window.unboundedFollowing)
    days = sketches.select(
        F.col("log_date").alias("day_a"),
        F.collect_list("log_date").over(later_days).alias("later"),
    )
    return (
        days.select("day_a", F.explode("later").alias("day_b"))
        .repartition("day_a", "day_b")
        .join(sketches.selectExpr("log_date AS day_a", "sketch AS a"), "day_a")
        .join(sketches.selectExpr("log_date AS day_b", "sketch AS b"), "day_b")
        .withColumn(
            "on_either",
            F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_SIZE_LOG2)),
        )
        .withColumn(
            "on_both",
            F.least(
                F.theta_sketch_estimate(F.theta_intersection("a", "b")), "on_either"
            ),
        )
        .select("day_a", "day_b", "on_both", "on_either")
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find the values that account for at least `min_share` of each field's non-null rows.

    Counts are accurate to within `error`, expressed as a fraction of those rows.
    Each task keeps one frequent-items sketch per field, so memory does not grow with cardinality.
    False positives are possible just below `min_share`, but never at `2 * error` or more below it.
    """
    cutoff = min_share - error
    # The sketch's error is at most 3.5 / sketch_size of the total count.
    sketch_size = math.ceil(4 / error)
    top_k = math.ceil(1 / (cutoff - error))
    return (
        df.unpivot([], list(fields), "field", "value")
        .filter("value IS NOT NULL")
        .groupBy("field")
        .agg(
            F.expr(f"approx_top_k(value, {top_k}, {sketch_size}) AS top"),
            F.count("*").alias("total"),
        )
        .selectExpr("field", "inline(top) AS (value, estimate)", "total")
        .filter(F.col("estimate") >= F.col("total") * cutoff)
    )
