"""Active and new device metrics.

Launches are first deduplicated to one row per device and day, both before and after the shuffle. Each
device then has at most one row per calendar day, so window partitions stay small even for hot devices.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import SECOND, batch_start, local_day, shift_day
from tillstream.operators.keyed import (
    first_row_per_key,
    skew_safe_join,
    with_group_aggregates,
)
from tillstream.operators.records import reject_reason

DEVICE_DAY_KEYS = ["log_date", "mid"]
LAUNCH_SORT_KEYS = ["ts", "msg_offset"]
SEGMENT_COLUMNS = ["area", "os", "ch", "vs"]
PERIOD_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def first_launches(launches: DataFrame) -> DataFrame:
    """Return the first launch per device and day."""
    return first_row_per_key(launches, DEVICE_DAY_KEYS, LAUNCH_SORT_KEYS)


def new_devices(launches: DataFrame) -> DataFrame:
    """Return each device's first launch across all days."""
    return first_row_per_key(launches, ["mid"], LAUNCH_SORT_KEYS)


def get_first_launch_dates(launches: DataFrame) -> DataFrame:
    """Return the first launch date for each device."""
    return (
        launches.filter("log_date IS NOT NULL")
        .groupBy("mid")
        .agg(F.min("log_date").alias("log_date"))
    )


def drop_seen_devices(launches: DataFrame, seen_devices: DataFrame) -> DataFrame:
    """Drop launches whose device is already recorded for the same day."""
    return skew_safe_join(
        launches, seen_devices.select(*DEVICE_DAY_KEYS), DEVICE_DAY_KEYS, "left_anti"
    )


def flag_new_devices(daily_first_launches: DataFrame) -> DataFrame:
    """Add `is_new` to daily first launches, true if the device has no launch on an earlier day."""
    first_launch_date = F.min("log_date").over(Window.partitionBy("mid"))
    return daily_first_launches.withColumn(
        "is_new", F.col("log_date") == first_launch_date
    )


def count_devices(daily_first_launches: DataFrame, *group_cols: str) -> DataFrame:
    """Count active `devices` and `new_devices`, grouped by day and `group_cols`."""
    return (
        flag_new_devices(daily_first_launches)
        .groupBy("log_date", *group_cols)
        .agg(F.count("*").alias("devices"), F.count_if("is_new").alias("new_devices"))
    )


def dau_by_hour(daily_first_launches: DataFrame) -> DataFrame:
    """Count devices by the hour of their first daily launch, so hourly counts sum to that day's DAU."""
    return daily_first_launches.groupBy("log_date", "log_hour").agg(
        F.count("*").alias("devices")
    )


def filter_unseen_launches(
    launches: DataFrame, interval: int = 10 * SECOND
) -> DataFrame:
    """Keep the launches from the earliest batch for each device and day."""
    batched = launches.select(
        "msg_offset",
        batch_start("arrived_at", interval).alias("batch_start"),
        *DEVICE_DAY_KEYS,
        "ts",
    )
    return (
        with_group_aggregates(
            batched, DEVICE_DAY_KEYS, F.min("batch_start").alias("first_batch")
        )
        .filter("batch_start = first_batch")
        .drop("first_batch")
        .distinct()
    )


def count_launches_by_stage(
    records: DataFrame, interval: int = 10 * SECOND
) -> DataFrame:
    """Count raw launch records per batch at each stage: received, parsed, unseen and kept."""
    launch_counts = records.groupBy(
        batch_start("arrived_at", interval).alias("batch_start"),
        F.isnull(reject_reason("startup")).alias("usable"),
        local_day("ts").alias("log_date"),
        "mid",
    ).agg(F.count("*").alias("copies"))
    # Pre-aggregation leaves each device and day with one row per batch instead of one per launch.
    first_batch = F.min("batch_start").over(
        Window.partitionBy("usable", *DEVICE_DAY_KEYS)
    )
    return (
        launch_counts.withColumn(
            "unseen", F.col("usable") & (F.col("batch_start") == first_batch)
        )
        .groupBy("batch_start")
        .agg(
            F.sum("copies").alias("received"),
            F.expr("sum(if(usable, copies, 0))").alias("parsed"),
            F.expr("sum(if(unseen, copies, 0))").alias("unseen"),
            F.count_if("unseen").alias("kept"),
        )
    )


def count_devices_by_segment(daily_first_launches: DataFrame) -> DataFrame:
    """Count daily active and new devices for every subset of the segment columns.

    `rolled_up` is the grouping ID, with a bit set for each omitted column. Counts are pre-aggregated at
    the finest grain before being expanded into grouping sets.
    """
    grouping_sets = [
        ["log_date", *subset]
        for size in range(len(SEGMENT_COLUMNS) + 1)
        for subset in combinations(SEGMENT_COLUMNS, size)
    ]
    return (
        count_devices(daily_first_launches, *SEGMENT_COLUMNS)
        .groupingSets(grouping_sets, "log_date", *SEGMENT_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("devices").alias("devices"),
            F.sum("new_devices").alias("new_devices"),
        )
        .select("log_date", "rolled_up", *SEGMENT_COLUMNS, "devices", "new_devices")
    )


def retention(daily_first_launches: DataFrame) -> DataFrame:
    """Compute day-N retention for device cohorts defined by first launch date and channel."""
    cohort_key = F.min(F.struct("log_date", "ch")).over(Window.partitionBy("mid"))
    # Every device in a cohort is active on day 0, so the maximum retained count is the cohort size.
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_date", "ch"))
    return (
        daily_first_launches.withColumn("origin", cohort_key)
        .groupBy(
            F.col("origin.log_date").alias("cohort_date"),
            F.col("origin.ch").alias("ch"),
            F.datediff(F.to_date("log_date"), F.to_date("origin.log_date")).alias(
                "day_offset"
            ),
        )
        .agg(F.count("*").alias("retained"))
        .select(
            "cohort_date",
            "ch",
            "day_offset",
            cohort_size.alias("cohort_size"),
            "retained",
        )
        .withColumn("retention", F.expr("retained / cohort_size"))
    )


def count_rolling_active_devices(launches: DataFrame) -> DataFrame:
    """Compute exact distinct device counts over the 1, 7 and 30 days ending on each active day.

    A device is counted once per period, via its last active day in that period. Each active day thus
    covers the gap until the device's next one, so only the counts per day and gap need to be exploded.
    """
    next_active_date = F.lead("log_date").over(
        Window.partitionBy("mid").orderBy("log_date")
    )
    gap = F.least(
        F.datediff(F.to_date(next_active_date), F.to_date("log_date")),
        F.lit(max(PERIOD_DAYS.values())),
    )
    period_aggs = [
        F.expr(f"sum(if(age < {days}, devices, 0)) AS {name}")
        for name, days in PERIOD_DAYS.items()
    ]
    return (
        launches.select(*DEVICE_DAY_KEYS)
        .distinct()
        .withColumn("gap", gap)
        .groupBy("log_date", "gap")
        .agg(F.count("*").alias("devices"))
        .withColumn("age", F.expr("explode(sequence(0, gap - 1))"))
        .groupBy(shift_day("log_date", F.col("age")).alias("log_date"))
        .agg(*period_aggs)
        .filter("dau > 0")
        .withColumn("stickiness", F.expr("dau / mau"))
    )
