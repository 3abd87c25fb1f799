"""Queries for active devices, new devices and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import local_day
from tillstream.jobs import audiences
from tillstream.jobs.maintenance import launch_changes, merge_launches
from tillstream.models.device_return import predict_returns
from tillstream.operators import activity
from tillstream.plans import HOLDOUT_START
from tillstream.schemas import LAUNCH_SCHEMA
from tillstream.sources.history import History
from tillstream.sources.inputs import read_table
from tillstream.sources.store import Store
from tillstream.streaming.active_devices import start_dau_job
from tillstream.streaming.replay import replay, replay_chain
from tillstream.streaming.sessions import SESSION, SESSIONS, start_session_job
from tillstream.streaming.watermarked import start_watermarked_dau_job
from tillstream.tables import FIRST_LAUNCHES


def _read_first_launch_table(store: Store) -> DataFrame:
    return store.read(FIRST_LAUNCHES).select(
        *[name for name in LAUNCH_SCHEMA if name != "ts"], "log_date", "log_hour", "ts"
    )


def _load_first_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.first_launches(History(spark, data_dir).launches())


def dau_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replay the launch topic and return the first-launch table, with one row per device and day."""
    return _read_first_launch_table(
        replay(spark, start_dau_job, data_dir, "topic_messages", target=target)
    )


def watermarked_dau_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the first-launch table with the watermarked job, which keeps bounded state in Spark's state store."""
    store = replay(
        spark, start_watermarked_dau_job, data_dir, "topic_messages", target=target
    )
    return _read_first_launch_table(store)


def posts_to_active_devices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count hourly active and new devices end to end, from posted logs through the launch topic."""
    store = replay_chain(spark, "active-devices", data_dir, "log_posts", target)
    return activity.count_devices(store.read(FIRST_LAUNCHES), "log_hour")


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active and new devices by the hour of their first launch."""
    return activity.count_devices(_load_first_launches(spark, data_dir), "log_hour")


def first_launch_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load launches that arrived on their event date, merge in late arrivals, and return the changes."""
    store = Store(spark)
    launches = History(spark, data_dir).launches()
    is_late = F.coalesce(
        local_day(F.unix_millis("arrived_at")) > F.col("log_date"), F.lit(False)
    )
    before_merge = store.reload(
        FIRST_LAUNCHES, activity.first_launches(launches.filter(~is_late))
    )
    merge_launches(store, launches.filter(is_late))
    return launch_changes(before_merge, store.read(FIRST_LAUNCHES))


def unseen_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launches left after deduplicating against devices seen in earlier ten-second batches."""
    return activity.filter_unseen_launches(History(spark, data_dir).launches())


def launch_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the launches left after each stage of daily deduplication, per ten-second batch."""
    return activity.count_launches_by_stage(read_table(spark, data_dir, "startup_logs"))


def new_devices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store and return each device's first-seen date with its initial account, area and version."""
    return audiences.store_new_devices(
        Store(spark, target), History(spark, data_dir).launches()
    )


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active and new devices for every combination of area, OS, channel and version."""
    return activity.count_devices_by_segment(_load_first_launches(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for daily cohorts of new devices, by install channel."""
    return activity.retention(_load_first_launches(spark, data_dir))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active device counts for every day."""
    return activity.count_rolling_active_devices(History(spark, data_dir).launches())


def device_sessions_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each device's launches and events with a 30-minute inactivity gap."""
    store = replay(
        spark, start_session_job, data_dir, "startup_logs", "event_logs", target=target
    )
    return store.read(SESSIONS).select(*SESSION)


def approx_active_devices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active devices per channel from stored daily sketches."""
    store = Store(spark, target)
    audiences.store_channel_sketches(store, History(spark, data_dir).launches())
    return audiences.active_devices(store)


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the intersection and union of active devices for every pair of days from stored sketches."""
    store = Store(spark, target)
    audiences.store_audience_sketches(store, History(spark, data_dir).launches())
    return audiences.audience_overlaps(store)


def approx_new_devices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate daily new devices using a stored Bloom filter instead of the full set of previously seen IDs."""
    return audiences.count_new_devices(
        Store(spark, target), History(spark, data_dir).launches()
    )


def device_return_prediction(
    spark: SparkSession,
    data_dir: str,
    start: str = HOLDOUT_START,
    target: str | None = None,
) -> DataFrame:
    """Predict the probability that each device seen before `start` is active in the week beginning on that date."""
    return predict_returns(
        Store(spark, target), History(spark, data_dir).launches(), start
    )
