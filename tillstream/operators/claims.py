"""Coupon claim analytics: trending items, multi-device accounts and load metrics for the alert rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import floor_div
from tillstream.operators.keyed import skew_safe_join, top_n_per_key
from tillstream.operators.sliding import (
    WINDOWS_PER_BLOCK,
    SlidingWindows,
    count_per_window,
)

LOAD_METRICS = ("newest_events", "event_count", "account_groups", "claimer_groups")


def trending_items(
    claim_counts: DataFrame,
    windows: SlidingWindows,
    n: int,
    target_windows: DataFrame | None = None,
) -> DataFrame:
    """Return the `n` most claimed items per window, restricted to `target_windows` if given.

    `claim_counts` holds the number of `claims` per item and `ts`.
    """
    windowed_counts = windows.copy_to_windows(claim_counts)
    if target_windows is not None:
        windowed_counts = windowed_counts.join(target_windows, "window", "left_semi")
    totals = windowed_counts.groupBy("window", "itemid").agg(
        F.sum("claims").alias("claims")
    )
    return top_n_per_key(totals, ["window"], [F.desc("claims"), "itemid"], n).select(
        windows.end_of("window").alias("window_end"), "rank", "itemid", "claims"
    )


def claim_spans(claims: DataFrame) -> DataFrame:
    """Aggregate claims to the earliest `first_ts` and latest `last_ts` per account and device."""
    return claims.groupBy("uid", "mid").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def roaming_accounts(spans: DataFrame, min_devices: int = 3) -> DataFrame:
    """Return accounts with claims on at least `min_devices` devices, and when they reached that threshold."""
    flagged_accounts = (
        top_n_per_key(spans, ["uid"], ["first_ts"], min_devices)
        .filter(F.col("rank") == min_devices)
        .selectExpr("uid", "first_ts AS flagged_ts")
    )
    account_stats = spans.groupBy("uid").agg(
        F.count("*").alias("devices"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return account_stats.join(flagged_accounts, "uid").select(
        "uid", "devices", "first_ts", "flagged_ts", "last_ts"
    )


def drop_counted_windows(
    account_masks: DataFrame, counted_masks: DataFrame
) -> DataFrame:
    """Clear each account's window bits that are already set in `counted_masks`, dropping rows with none left."""
    join_keys = ["mid", "uid", "block"]
    previous_masks = counted_masks.groupBy(*join_keys).agg(
        F.bit_or("active").alias("_active"), F.bit_or("claimed").alias("_claimed")
    )
    new_masks = {
        mask: F.expr(f"{mask} & ~coalesce(_{mask}, 0)")
        for mask in ("active", "claimed")
    }
    return (
        skew_safe_join(account_masks, previous_masks, join_keys)
        .withColumns(new_masks)
        .filter("active | claimed != 0")
        .drop("_active", "_claimed")
    )


def window_load(
    events: DataFrame, accounts: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Count each window's last-slide events, total events, active accounts and claiming accounts."""
    slide_counts = events.groupBy(windows.first_window("ts").alias("first")).agg(
        F.min("ts").alias("ts"), F.count("*").alias("weight")
    )
    first_bit = F.when(
        floor_div("first", WINDOWS_PER_BLOCK) == F.col("block"), F.expr("mask & -mask")
    ).otherwise(0)
    event_metrics = [
        first_bit.alias("newest_events"),
        F.col("mask").alias("event_count"),
    ]
    account_metrics = [
        F.col("active").alias("account_groups"),
        F.col("claimed").alias("claimer_groups"),
    ]
    event_masks, account_masks = (
        df.select("block", "weight", *metrics).unpivot(
            ["block", "weight"], None, "figure", "bits"
        )
        for df, metrics in (
            (windows.spread(slide_counts), event_metrics),
            (accounts.withColumn("weight", F.lit(1)), account_metrics),
        )
    )
    counts_by_metric = F.map_from_entries(F.collect_list(F.struct("figure", "counts")))
    blocks = (
        event_masks.unionByName(account_masks)
        .filter("bits != 0")
        .groupBy("block", "figure")
        .agg(
            count_per_window("bits", "weight").alias("counts"),
            F.bit_or("bits").alias("bits"),
        )
        .groupBy("block")
        .agg(counts_by_metric.alias("counts"), F.bit_or("bits").alias("bits"))
    )
    return windows.each_window(blocks, "bits").selectExpr(
        "window_end",
        *[f"coalesce(counts['{name}'][bit], 0) AS {name}" for name in LOAD_METRICS],
    )
