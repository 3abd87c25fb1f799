"""Coupon abuse queries: rule-based alerts, rule tuning, and detection of patterns the rule misses."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.backfills import backfill_alerts
from tillstream.models.abuse import score_devices
from tillstream.models.anomalies import score_device_days
from tillstream.operators import coupons
from tillstream.operators.graphs import find_account_rings, find_devices_within_hops
from tillstream.operators.revenue import compute_flagged_revenue
from tillstream.operators.sketches import find_heavy_hitters
from tillstream.sources.history import History
from tillstream.sources.store import Store
from tillstream.streaming import events as event_jobs
from tillstream.streaming.alerts import (
    WALL_CLOCK_ALERTS,
    start_alert_job,
    start_wall_clock_alert_job,
)
from tillstream.streaming.replay import replay, replay_chain, replay_in_order
from tillstream.streaming.watermarked import (
    CLOSED_ALERT_WINDOWS,
    start_watermarked_alert_job,
)
from tillstream.tables import ALERTS

# Review verdicts from this date onward are held out of training and used to evaluate the abuse model.
VERDICT_HOLDOUT_START = "2025-04-09"


def _load_windowed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupons.assign_sliding_windows(History(spark, data_dir).events())


def coupon_alert_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the event topic and alert on devices with three claiming accounts and no browsing in five minutes."""
    return replay(
        spark, start_alert_job, data_dir, "topic_messages", target=target
    ).read(ALERTS)


def coupon_alert_wall_clock(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return alerts over arrival-time windows, emitted immediately with a wall-clock timestamp."""
    store = replay_in_order(
        spark,
        start_wall_clock_alert_job,
        data_dir,
        "event",
        target=target,
        to_the_end=True,
    )
    return store.read(WALL_CLOCK_ALERTS)


def closed_alert_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the alerting windows closed by a one-minute watermark. Each is emitted once and never updated."""
    store = replay_in_order(
        spark,
        start_watermarked_alert_job,
        data_dir,
        "event",
        target=target,
        to_the_end=True,
    )
    return store.read(CLOSED_ALERT_WINDOWS)


def posts_to_alerted_devices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute daily alerted devices end to end, from posted logs through the event topic."""
    return coupons.summarize_alerted_devices(
        replay_chain(spark, "alerts", data_dir, "log_posts", target).read(ALERTS)
    )


def coupon_alert_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill alerts over the full history and return every alerting window, marking those stored as alerts."""
    return backfill_alerts(Store(spark, target), History(spark, data_dir).events())


def top_alert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per day by number of stored alerts."""
    alerts = coupons.build_coupon_alerts(_load_windowed_events(spark, data_dir))
    return coupons.get_top_alert_items(Store(spark).reload(ALERTS, alerts))


def coupon_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's consecutive alerting windows into episodes for investigation."""
    return coupons.build_alert_episodes(_load_windowed_events(spark, data_dir))


def coupon_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert volume under alternative thresholds and looser or stricter rule variants."""
    return coupons.compare_rules(History(spark, data_dir).events())


def alerted_account_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portion of daily revenue from accounts already flagged by an alert."""
    flagged_accounts = coupons.find_flagged_accounts(
        _load_windowed_events(spark, data_dir)
    )
    return compute_flagged_revenue(History(spark, data_dir).orders(), flagged_accounts)


def alert_stage_counts_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Measure the alert job's load by counting events, accounts and claiming accounts per sliding window."""
    store = replay(
        spark, event_jobs.start_window_load_job, data_dir, "event_logs", target=target
    )
    return store.read(event_jobs.WINDOW_LOAD).drop("day")


def trending_coupon_items_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top ten items by coupon claims over a one-hour window that slides every five minutes."""
    store = replay(
        spark, event_jobs.start_trending_job, data_dir, "event_logs", target=target
    )
    return store.read(event_jobs.TRENDING_ITEMS).drop("day")


def roaming_accounts_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find accounts that claim coupons on three or more devices, a pattern the per-device rule misses."""
    store = replay(
        spark, event_jobs.start_roaming_job, data_dir, "event_logs", target=target
    )
    return store.read(event_jobs.ROAMING_ACCOUNTS)


def coupon_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of devices and accounts linked by coupon claims."""
    return find_account_rings(
        coupons.get_claim_edges(History(spark, data_dir).events())
    )


def alert_neighbourhood(
    spark: SparkSession, data_dir: str, max_hops: int = 3
) -> DataFrame:
    """Find devices within `max_hops` of an alerted device, where each hop is a shared account."""
    alerting_windows = coupons.find_alerting_windows(
        _load_windowed_events(spark, data_dir)
    )
    return find_devices_within_hops(
        alerting_windows,
        coupons.get_claim_edges(History(spark, data_dir).events()),
        max_hops,
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices, accounts and items with at least 1% of all coupon claims, using bounded memory."""
    claims = History(spark, data_dir).events().filter(coupons.IS_CLAIM)
    return find_heavy_hitters(claims, ["mid", "uid", "itemid"]).withColumnRenamed(
        "estimate", "claims"
    )


def abuse_device_classifier(
    spark: SparkSession,
    data_dir: str,
    start: str = VERDICT_HOLDOUT_START,
    target: str | None = None,
) -> DataFrame:
    """Score every device for abuse with a model trained on review verdicts from before `start`."""
    history = History(spark, data_dir)
    return score_devices(
        Store(spark, target), history.events(), history.table("device_reviews"), start
    )


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and explain an anomaly score per device and day, to detect unlabelled abuse."""
    history = History(spark, data_dir)
    return score_device_days(history.launches(), history.events())
