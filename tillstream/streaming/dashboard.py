"""Streaming job that maintains pre-aggregated hourly device and revenue metrics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.records import (
    accepted,
    with_log_date_and_hour,
    normalize_orders,
)
from tillstream.schemas import MONEY_TYPE, POSITION, text
from tillstream.sources.store import Store, Table
from tillstream.sources.topics import read_topics
from tillstream.streaming.runner import MicroBatch, start_job

_HOUR = text("day", "hour")
_LAUNCH = _HOUR | {"mid": "string", "ts": "bigint"}
_METRICS = dict.fromkeys(("first_launches", "new_devices", "order_count"), "bigint") | {
    "gmv": "decimal(28,2)"
}

# Track the current contribution of each device and order so that a correction can retract it.
COUNTED_DEVICE_DAYS = Table(
    "counted_device_days", _LAUNCH, ("day",), ("day", "mid"), ("ts",), lowest_wins=True
)
COUNTED_DEVICES = Table(
    "counted_devices", _LAUNCH, key=("mid",), version=("ts",), lowest_wins=True
)
COUNTED_ORDERS = Table(
    "counted_orders",
    _HOUR | {"id": "string", "total_amount": MONEY_TYPE} | POSITION,
    key=("id",),
    version=tuple(POSITION),
)
HOURLY_METRICS = Table(
    "hourly_figures", {"day": "string", "hour": "int"} | _METRICS, key=("day", "hour")
)


def _merge_with_retractions(
    batch: MicroBatch, table: Table, rows: DataFrame
) -> DataFrame:
    """Merge rows into a table. Return upserted rows with `sign` 1 and the rows they replaced with `sign` -1."""
    upserted = batch.merge(table, rows, batch.stored(table, rows))
    retractions = upserted.filter("previous IS NOT NULL").selectExpr(
        "previous.*", "-1 AS sign"
    )
    return (
        upserted.drop("previous").withColumn("sign", F.lit(1)).unionByName(retractions)
    )


def _update_hourly_metrics(batch: MicroBatch, messages: DataFrame) -> None:
    decoded = batch.decode(messages, "startup", "order")
    column_mapping = {
        "log_date": "day",
        "log_hour": "hour",
        "create_date": "day",
        "create_hour": "hour",
    }
    launches = with_log_date_and_hour(accepted(decoded, "startup")).withColumnsRenamed(
        column_mapping
    )
    orders = normalize_orders(accepted(decoded, "order")).withColumnsRenamed(
        column_mapping
    )
    metric_specs = [
        (COUNTED_DEVICE_DAYS, launches, ["sign AS first_launches"]),
        (COUNTED_DEVICES, launches, ["sign AS new_devices"]),
        (COUNTED_ORDERS, orders, ["sign AS order_count", "sign * total_amount AS gmv"]),
    ]
    futures = [
        (batch.start(_merge_with_retractions, batch, table, rows), exprs)
        for table, rows, exprs in metric_specs
    ]
    deltas = [
        future.result().selectExpr("day", "int(hour) AS hour", *exprs)
        for future, exprs in futures
    ]
    hourly_deltas = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            deltas,
        )
        .groupBy("day", "hour")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in _METRICS])
    )
    batch.accumulate(HOURLY_METRICS, hourly_deltas)


def start_dashboard_job(
    spark: SparkSession, source: str, target: str, interval_s: float | None = 10
) -> StreamingQuery:
    """Incrementally update the hourly metrics with each batch's additions and retractions."""
    messages = read_topics(spark, source, "startup", "order")
    return start_job("dashboard", messages, _update_hourly_metrics, target, interval_s)


def hourly_figures(store: Store) -> DataFrame:
    """Return the metrics for every hour with at least one first launch or order."""
    metrics = store.read(HOURLY_METRICS).filter("first_launches > 0 OR order_count > 0")
    return metrics.withColumn("gmv", F.col("gmv").cast("double"))
