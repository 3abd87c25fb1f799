"""Dashboard queries for daily totals and hourly series over the first-launch, first-seen and order tables.

Launches with an out-of-range timestamp are stored with a null date, so they are excluded from all results.
"""

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import shift_day
from tillstream.operators.activity import (
    dau_by_hour,
    get_first_launch_dates,
    first_launches,
)
from tillstream.operators.revenue import aggregate_gmv, aggregate_hourly_gmv
from tillstream.parallel import Background
from tillstream.schemas import text
from tillstream.sources.store import Store, Table
from tillstream.tables import FIRST_LAUNCHES, FIRST_SEEN, ORDERS

# Metric ids and labels of the daily totals, in dashboard display order.
TOTALS = {
    "dau": "Active devices",
    "new_mid": "New devices",
    "order_amount": "Order revenue",
}
SERIES = ("dau", "order_amount")
PERIODS = ("yesterday", "today")

HOURLY_RESPONSES = Table(
    "hour_answers",
    text("day", "id") | dict.fromkeys(PERIODS, "map<string,double>"),
    format="json",
)


def load_tables(store: Store, launches: DataFrame, orders: DataFrame) -> None:
    """Backfill the first-launch, first-seen and order tables from historical data."""
    with Background(store.spark) as background:
        background.start(store.reload, FIRST_LAUNCHES, first_launches(launches))
        background.start(store.reload, FIRST_SEEN, get_first_launch_dates(launches))
        background.start(store.reload, ORDERS, orders)


def _unpivot_totals(totals: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{id_}', {pos}, '{label}', double({id_})"
        for pos, (id_, label) in enumerate(TOTALS.items(), 1)
    )
    return totals.selectExpr(
        "day", f"stack({len(TOTALS)}, {stack_args}) AS (id, position, name, value)"
    )


def _read_metric_rows(store: Store, days: Collection[str] | None = None) -> DataFrame:
    """Union the active-device, new-device and revenue rows that feed the daily totals."""
    devices = store.read(FIRST_LAUNCHES, days).selectExpr(
        "log_date AS day", "1 AS devices"
    )
    new_devices = store.read(FIRST_SEEN, days).selectExpr(
        "log_date AS day", "1 AS new_devices"
    )
    revenue = aggregate_gmv(store.read(ORDERS, days)).selectExpr(
        "create_date AS day", "gmv"
    )
    return devices.unionByName(new_devices, allowMissingColumns=True).unionByName(
        revenue, allowMissingColumns=True
    )


def _total_aggregations() -> list[Column]:
    return [
        F.count("devices").alias("dau"),
        F.count("new_devices").alias("new_mid"),
        F.max("gmv").alias("order_amount"),
    ]


def daily_totals(store: Store) -> DataFrame:
    """Return DAU, new devices and revenue for every day with a launch or an order."""
    return _unpivot_totals(
        _read_metric_rows(store)
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*_total_aggregations())
    )


def realtime_total(store: Store, date: str) -> DataFrame:
    """Return DAU, new devices and revenue for one date (0, 0 and null if it has no data). Reads only that day."""
    date = datetime.date.fromisoformat(date).isoformat()
    return _unpivot_totals(
        _read_metric_rows(store, [date]).agg(
            F.lit(date).alias("day"), *_total_aggregations()
        )
    )


def _read_hourly_series(
    store: Store, series_id: str, days: Collection[str] | None = None
) -> DataFrame:
    """Return each hourly value twice: as 'today' for its own date and as 'yesterday' for the next date."""
    if series_id == "dau":
        hourly_metrics = dau_by_hour(store.read(FIRST_LAUNCHES, days))
    elif series_id == "order_amount":
        hourly_metrics = aggregate_hourly_gmv(store.read(ORDERS, days)).drop(
            "order_count"
        )
    else:
        raise ValueError(
            f"unknown series {series_id!r}; choose one of {', '.join(SERIES)}"
        )
    return (
        hourly_metrics.toDF("shown", "hour", "value")
        .filter("shown IS NOT NULL")
        .select(
            "*",
            F.posexplode(F.lit(list(reversed(PERIODS)))).alias("days_ago", "period"),
        )
        .select(
            shift_day("shown", F.col("days_ago")).alias("day"),
            F.lit(series_id).alias("id"),
            "period",
            "hour",
            F.col("value").cast("double"),
        )
    )


def hourly_series(store: Store) -> DataFrame:
    """Return hourly DAU and revenue for every day with data, along with the previous day's values."""
    hourly_metrics = _read_hourly_series(store, "dau").unionByName(
        _read_hourly_series(store, "order_amount")
    )
    has_data = F.expr("bool_or(period = 'today') OVER (PARTITION BY day)")
    return (
        hourly_metrics.withColumn("has_data", has_data)
        .filter("has_data")
        .drop("has_data")
    )


def _period_maps() -> list[Column]:
    def collect_entries(period: str) -> Column:
        return F.collect_list(
            F.when(F.col("period") == period, F.struct("hour", "value"))
        )

    return [
        F.map_from_entries(F.sort_array(collect_entries(period))).alias(period)
        for period in PERIODS
    ]


def hours_to_maps(hourly_metrics: DataFrame) -> DataFrame:
    """Aggregate to one row per day and id, with `yesterday` and `today` as hour-to-value maps."""
    return hourly_metrics.groupBy("day", "id").agg(*_period_maps())


def realtime_hours(store: Store, date: str, series_id: str) -> DataFrame:
    """Return one row with a series' `yesterday` and `today` maps for one date. Reads only those two days."""
    today = datetime.date.fromisoformat(date)
    days = [today.isoformat(), (today - datetime.timedelta(days=1)).isoformat()]
    return (
        _read_hourly_series(store, series_id, days)
        .filter(F.col("day") == days[0])
        .agg(*_period_maps())
    )
