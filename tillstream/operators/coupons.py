"""Coupon abuse detection: multiple accounts claim coupons on one device without viewing any item.

Within a device's window, claimers are the accounts with a coupon event; all guests count as one account.
A window triggers an alert if it meets the claimer threshold and no claimer viewed an item in it.

The rule is evaluated on per-account bitmasks, so a hot device's rows are partitioned by account and
time block. Events are collected only afterwards, and only for the claimers in alerting windows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, floor_div, local_day, local_minute
from tillstream.operators.keyed import latest, skew_safe_join, top_n_per_key
from tillstream.operators.sliding import (
    SlidingWindows,
    count_per_window,
    has_window,
    aggregate_window_mask,
)
from tillstream.sources.scratch import materialize

CLAIM, VIEW = "coupon", "clickItem"
IS_CLAIM = f"evid = '{CLAIM}'"

# Rule variants from loosest to strictest, as predicates on the output of `find_candidate_windows`.
RULE_VARIANTS = {
    "count_only": "true",
    "claimers": "NOT claimer_viewed",
    "strict": "NOT claimer_viewed AND NOT has_bystander",
}


@dataclass(frozen=True)
class CouponRule:
    """Claimer threshold and sliding window configuration for coupon abuse alerts."""

    min_accounts: int = 3
    windows: SlidingWindows = SlidingWindows()


DEFAULT_RULE = CouponRule()


def alert_id(mid: Column | str, ts: Column | str) -> Column:
    """Build the deduplication key that limits a device to one alert per local minute."""
    return F.concat_ws("_", mid, local_minute(ts))


def assign_sliding_windows(
    events: DataFrame, rule: CouponRule = DEFAULT_RULE, time_col: str = "ts"
) -> DataFrame:
    """Add the `block` and `mask` of each event's windows, producing the `windowed` input used below."""
    required_cols = dict.fromkeys(["mid", "uid", "evid", "itemid", "ts", time_col])
    return rule.windows.spread(events.select(*required_cols), time_col)


def coupon_accounts(windowed: DataFrame, block: str = "block") -> DataFrame:
    """Aggregate the `active`, `claimed` and `viewed` window bitmasks per device, account and block."""
    return windowed.groupBy("mid", "uid", block).agg(
        F.bit_or("mask").alias("active"),
        F.expr(f"bit_or(if({IS_CLAIM}, mask, 0))").alias("claimed"),
        F.expr(f"bit_or(if(evid = '{VIEW}', mask, 0))").alias("viewed"),
    )


def aggregate_action_masks(windowed: DataFrame) -> DataFrame:
    """Pre-aggregate events for `find_alerting_windows` to one mask per device, account, block and action type."""
    claims_and_views = windowed.filter(F.col("evid").isin(CLAIM, VIEW))
    return claims_and_views.groupBy("mid", "uid", "evid", "block").agg(
        F.bit_or("mask").alias("mask")
    )


def find_candidate_windows(
    account_masks: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Find device windows that meet the claimer threshold, with the flags that can suppress an alert."""
    blocks = (
        account_masks.groupBy("mid", "block")
        .agg(
            count_per_window("claimed").alias("claimers"),
            F.bit_or("claimed").alias("claimed"),
            F.expr("bit_or(claimed & viewed)").alias("viewed"),
            F.expr("bit_or(active & ~claimed)").alias("bystanders"),
        )
        .filter(F.array_max("claimers") >= rule.min_accounts)
    )
    return (
        rule.windows.each_window(blocks, "claimed")
        .select(
            "mid",
            "block",
            "bit",
            "window_end",
            F.expr("claimers[bit] AS accounts"),
            has_window("viewed").alias("claimer_viewed"),
            has_window("bystanders").alias("has_bystander"),
        )
        .filter(F.col("accounts") >= rule.min_accounts)
    )


def find_alerting_windows(
    windowed: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per device and alerting window, with the claimer count in `accounts`."""
    claimers = coupon_accounts(windowed.filter(F.col("evid").isin(CLAIM, VIEW))).filter(
        "claimed != 0"
    )
    return (
        find_candidate_windows(claimers, rule)
        .filter(RULE_VARIANTS["claimers"])
        .drop("claimer_viewed", "has_bystander")
    )


def throttle_alerts(windows: DataFrame, period: int = MINUTE) -> DataFrame:
    """Keep each device's latest alerting window per `period` (one minute by default), by window end."""
    bucketed_windows = windows.withColumn("_period", floor_div("window_end", period))
    return latest(bucketed_windows, ["mid", "_period"], ["window_end"]).drop("_period")


def filter_events_in_windows(
    windowed: DataFrame, windows: DataFrame, *group_cols: str
) -> DataFrame:
    """Keep the events in the given device windows, restricting `mask` to those windows.

    If `group_cols` (columns of `windows`) are given, an event is returned once per group it belongs to.
    """
    window_masks = windows.groupBy("mid", "block", *group_cols).agg(
        aggregate_window_mask().alias("_chosen")
    )
    return (
        skew_safe_join(windowed, window_masks, ["mid", "block"], "inner")
        .withColumn("mask", F.expr("mask & _chosen"))
        .filter("mask != 0")
        .drop("_chosen")
    )


def filter_claims_in_windows(
    windowed: DataFrame, windows: DataFrame, *group_cols: str
) -> DataFrame:
    """Apply `filter_events_in_windows` to coupon claim events only."""
    return filter_events_in_windows(windowed.filter(IS_CLAIM), windows, *group_cols)


def get_claimer_events(
    windowed: DataFrame,
    windows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return all claimer events in the given windows, restricting `mask` to windows where the account claimed.

    `materialize_fn` materializes the claimers. That table is small relative to the events, so once Spark
    knows its size it can broadcast it and avoid shuffling the events.
    """
    join_keys = ["mid", "uid", "block"]
    claimers = materialize_fn(
        filter_claims_in_windows(windowed, windows)
        .groupBy(*join_keys)
        .agg(F.bit_or("mask").alias("claimed"))
    )
    claimer_events = skew_safe_join(windowed, claimers, join_keys, "inner")
    return (
        claimer_events.withColumn("mask", F.expr("mask & claimed"))
        .filter("mask != 0")
        .drop("claimed")
    )


def _aggregate_window_details(
    claimer_events: DataFrame, rule: CouponRule, extra_agg: Column
) -> DataFrame:
    return (
        rule.windows.each_window(claimer_events, "mask")
        .groupBy("mid", "window_end")
        .agg(
            # Wrap uid in a struct to preserve the null guest uid, which collect_set would otherwise drop.
            F.expr("sort_array(collect_set(struct(uid))).uid AS uids"),
            F.expr(
                f"sort_array(collect_set(if({IS_CLAIM}, itemid, NULL))) AS item_ids"
            ),
            extra_agg,
        )
    )


def build_window_alerts(claimer_events: DataFrame, rule: CouponRule) -> DataFrame:
    """Build one alert per window from the output of `get_claimer_events`.

    Each alert is timestamped at the window end and lists its accounts, items and time-ordered actions.
    """
    actions = F.expr("sort_array(collect_list(struct(ts, uid, evid))).evid AS events")
    window_end = F.col("window_end")
    alert_cols = {
        "ts": window_end,
        "alert_id": alert_id("mid", window_end),
        "alert_date": local_day(window_end),
    }
    return _aggregate_window_details(claimer_events, rule, actions).withColumns(
        alert_cols
    )


def build_coupon_alerts(
    windowed: DataFrame,
    rule: CouponRule = DEFAULT_RULE,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Build the alerts to store: one per device and minute, timestamped at the end of its last alerting window."""
    windows = throttle_alerts(find_alerting_windows(windowed, rule))
    return build_window_alerts(
        get_claimer_events(windowed, windows, materialize_fn), rule
    )


def summarize_windows(
    claimer_events: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Summarize each window from `get_claimer_events`: its accounts, items and whether its alert is `stored`."""
    latest_ts_in_minute = F.max("ts").over(Window.partitionBy("alert_id"))
    # Pre-aggregate equivalent events before exploding them into their windows.
    claimed_item = F.expr(f"if({IS_CLAIM}, itemid, NULL) AS itemid")
    event_counts = claimer_events.groupBy(
        "mid", "block", "mask", "uid", "evid", claimed_item
    ).count()
    return (
        _aggregate_window_details(
            event_counts, rule, F.sum("count").alias("event_count")
        )
        .withColumnRenamed("window_end", "ts")
        .select(
            "mid",
            "ts",
            alert_id("mid", "ts").alias("alert_id"),
            "uids",
            "item_ids",
            "event_count",
        )
        .withColumn("stored", F.col("ts") == latest_ts_in_minute)
    )


def get_top_alert_items(alerts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` items per day by alert count."""
    counts = (
        alerts.select("alert_date", F.explode("item_ids").alias("itemid"))
        .groupBy("alert_date", "itemid")
        .agg(F.count("*").alias("alerts"))
    )
    ranked = top_n_per_key(counts, ["alert_date"], [F.desc("alerts"), "itemid"], n)
    return ranked.select("alert_date", "rank", "itemid", "alerts")


def summarize_alerted_devices(alerts: DataFrame) -> DataFrame:
    """Return the alert count and the first and last alert timestamps per day and device."""
    return alerts.groupBy("alert_date", "mid").agg(
        F.count("*").alias("alerts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def find_flagged_accounts(
    windowed: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Return each account that claimed in an alerting window, with the end time of the first such window."""
    claims = filter_claims_in_windows(
        windowed.filter("uid IS NOT NULL"),
        materialize(find_alerting_windows(windowed, rule)),
    )
    return (
        rule.windows.each_window(claims, "mask")
        .groupBy("uid")
        .agg(F.min("window_end").alias("flagged_ts"))
    )


def build_alert_episodes(
    windowed: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Group each device's consecutive alerting windows into episodes (gaps and islands)."""
    # Window partitions stay small: a device has at most one row per slide, regardless of event volume.
    row_number = F.row_number().over(Window.partitionBy("mid").orderBy("window_end"))
    episode_id = floor_div("window_end", rule.windows.slide) - row_number
    windows = materialize(
        find_alerting_windows(windowed, rule).withColumn("episode", episode_id)
    )
    spans = windows.groupBy("mid", "episode").agg(
        F.min("window_end").alias("first_ts"),
        F.max("window_end").alias("last_ts"),
        F.count("*").alias("windows"),
        F.max("accounts").alias("peak_accounts"),
    )
    claim_stats = (
        filter_claims_in_windows(windowed, windows, "episode")
        .groupBy("mid", "episode")
        .agg(
            F.count_distinct(F.struct("uid")).alias("accounts"),
            F.count_distinct("itemid").alias("item_count"),
        )
    )
    return spans.join(claim_stats, ["mid", "episode"]).select(
        "mid",
        "first_ts",
        "last_ts",
        "windows",
        "accounts",
        "peak_accounts",
        "item_count",
    )


def compare_rules(
    events: DataFrame,
    thresholds: Sequence[int] = (2, 3, 4, 5, 6),
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Count alerting windows, alerts and devices for each rule variant and account threshold."""
    loosest_rule = CouponRule(min(thresholds), windows)
    variants_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in RULE_VARIANTS.items()
    )
    threshold = F.explode(F.lit(list(thresholds)))
    device_stats = (
        find_candidate_windows(
            coupon_accounts(assign_sliding_windows(events, loosest_rule)), loosest_rule
        )
        .withColumn("rule", F.expr(f"explode(array({variants_sql}))"))
        .withColumn("min_accounts", threshold)
        .filter("rule IS NOT NULL AND accounts >= min_accounts")
        .groupBy("rule", "min_accounts", "mid")
        .agg(
            F.count("*").alias("windows"),
            F.count_distinct(floor_div("window_end", MINUTE)).alias("alerts"),
        )
    )
    zero_counts = (
        events.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(RULE_VARIANTS))).alias("rule"))
        .select(
            "rule",
            threshold.alias("min_accounts"),
            F.lit(0).alias("windows"),
            F.lit(0).alias("alerts"),
        )
    )
    return (
        device_stats.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("rule", "min_accounts")
        .agg(
            F.sum("windows").alias("windows"),
            F.sum("alerts").alias("alerts"),
            F.count("mid").alias("devices"),
        )
    )


def get_claim_edges(events: DataFrame) -> DataFrame:
    """Return the distinct (device, account) pairs with a coupon claim."""
    return (
        events.filter(f"{IS_CLAIM} AND uid IS NOT NULL").select("mid", "uid").distinct()
    )
