"""Sessionize device activity using an inactivity gap.

Time is bucketed into slots as wide as the gap, so all of a device's activity in one slot belongs to one session.
Pre-aggregating by slot leaves only a few rows per device per day, regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, floor_div
from tillstream.operators.coupons import IS_CLAIM
from tillstream.operators.keyed import skew_safe_join

SESSION_GAP = 30 * MINUTE
COUNT_COLUMNS = ("launches", "event_count", "coupons")


def to_activity_intervals(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Convert launches and events to zero-length activity intervals."""
    common_cols = ["mid", "uid", "ts AS start_ts", "ts AS end_ts"]
    return launches.selectExpr(
        *common_cols, "1 AS launches", "0 AS event_count", "0 AS coupons"
    ).unionByName(
        events.selectExpr(
            *common_cols,
            "0 AS launches",
            "1 AS event_count",
            f"int({IS_CLAIM}) AS coupons",
        )
    )


def interval_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge several activity intervals into one."""
    bounds = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
    return bounds + [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def aggregate_account_slots(intervals: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate activity by device, `slot` and account."""
    return intervals.groupBy(
        "mid", floor_div("start_ts", gap).alias("slot"), "uid"
    ).agg(*interval_merge_aggregates())


def assign_session_numbers(intervals: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Add a per-device `session` number that increments whenever inactivity exceeds `gap`."""
    device_window = Window.partitionBy("mid").orderBy("start_ts")
    max_preceding_end = F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.try_subtract("start_ts", max_preceding_end) > gap, F.lit(True)
    )
    session_number = F.count_if("_opens").over(device_window)
    return (
        intervals.withColumn("_opens", is_session_start)
        .withColumn("session", session_number)
        .drop("_opens")
    )


def count_accounts(
    sessions: DataFrame, slots: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Add `accounts`, the number of distinct accounts in `slots` for the device during the session."""
    covered_slot = F.explode(
        F.sequence(floor_div("start_ts", gap), floor_div("end_ts", gap))
    )
    session_slots = sessions.select("mid", "start_ts", covered_slot.alias("slot"))
    account_counts = (
        skew_safe_join(
            slots.select("mid", "slot", "uid"), session_slots, ["mid", "slot"], "inner"
        )
        .groupBy("mid", "start_ts")
        .agg(F.count_distinct("uid").alias("accounts"))
    )
    return sessions.join(account_counts, ["mid", "start_ts"], "left").fillna(
        {"accounts": 0}
    )
