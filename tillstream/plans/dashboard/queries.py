"""Queries for the dashboard's totals and hourly series across all days."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.dashboard import (
    HOURLY_RESPONSES,
    daily_totals,
    hourly_series,
    hours_to_maps,
    load_tables,
)
from tillstream.sources.history import History
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store
from tillstream.streaming.dashboard import hourly_figures, start_dashboard_job
from tillstream.streaming.replay import replay


def _build_populated_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store(spark)
    history = History(spark, data_dir)
    load_tables(store, history.launches(), history.orders())
    return store


def realtime_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for active devices, new devices and order revenue."""
    return daily_totals(_build_populated_store(spark, data_dir))


def realtime_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly device counts and revenue alongside the previous day's, and write them as JSON responses."""
    store = _build_populated_store(spark, data_dir)
    series = materialize(hourly_series(store))
    store.reload(HOURLY_RESPONSES, hours_to_maps(series))
    return series


def live_dashboard_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the streaming job's final hourly metrics, corrected for late launches and order updates."""
    return hourly_figures(
        replay(spark, start_dashboard_job, data_dir, "topic_messages", target=target)
    )
