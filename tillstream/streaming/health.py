"""Health checks that use stored batch reports to show whether the five topic jobs meet their trigger intervals."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR, SECOND
from tillstream.sources.store import Store, Table
from tillstream.sources.topics import open_topics
from tillstream.streaming import active_devices, alerts, orders, sales, users
from tillstream.tables import (
    FIRST_LAUNCHES,
    FIRST_SEEN,
    ORDERS,
    USERS,
    get_batch_reports_table,
)


@dataclass(frozen=True)
class MonitoredJob:
    """A job's start function, trigger interval, input topics and state tables."""

    start: Callable[..., StreamingQuery]
    interval_s: int
    topics: tuple[str, ...]
    state: tuple[Table, ...]


MONITORED_JOBS = {
    active_devices.JOB: MonitoredJob(
        active_devices.start_dau_job,
        active_devices.INTERVAL_S,
        ("startup",),
        (FIRST_LAUNCHES, FIRST_SEEN),
    ),
    orders.JOB: MonitoredJob(
        orders.start_gmv_job, orders.INTERVAL_S, ("order",), (ORDERS,)
    ),
    alerts.JOB: MonitoredJob(
        alerts.start_alert_job,
        alerts.INTERVAL_S,
        ("event",),
        (alerts.SEEN_EVENTS, alerts.ALERT_MASKS),
    ),
    users.JOB: MonitoredJob(
        users.start_user_job, users.INTERVAL_S, ("user",), (USERS,)
    ),
    sales.JOB: MonitoredJob(
        sales.start_sale_job,
        sales.INTERVAL_S,
        ("order", "order_line"),
        (sales.PENDING_ORDERS, sales.PENDING_LINES),
    ),
}


def _sum_stage_counts(stage: str) -> Column:
    return F.zeroifnull(F.sum(F.col("counts")[stage]))


def _compute_job_health(
    store: Store, job_name: str, topic_sizes: dict[str, int] | None, recent: int
) -> DataFrame:
    job = MONITORED_JOBS[job_name]
    available = (
        None
        if topic_sizes is None
        else sum(topic_sizes.get(topic, 0) for topic in job.topics)
    )
    backlog = (
        F.lit(None)
        if available is None
        else F.greatest(available - _sum_stage_counts("received"), F.lit(0))
    )
    recent_duration = F.when(
        F.unix_millis("ended_at") > F.unix_millis(F.now()) - recent,
        F.col("duration_ms"),
    )
    return store.read(get_batch_reports_table(job_name)).agg(
        F.lit(job_name).alias("job"),
        F.lit(job.interval_s).alias("interval_s"),
        F.count(recent_duration).alias("recent_batches"),
        F.count_if(recent_duration > job.interval_s * SECOND).alias("overruns"),
        F.avg(recent_duration).alias("mean_batch_ms"),
        F.max(recent_duration).alias("max_batch_ms"),
        _sum_stage_counts("received").alias("received_rows"),
        backlog.cast("bigint").alias("backlog_rows"),
        _sum_stage_counts("failed").alias("failed_rows"),
        _sum_stage_counts("late").alias("late_rows"),
        F.lit(sum(store.size(table) for table in job.state))
        .cast("bigint")
        .alias("state_bytes"),
    )


def build_health_report(
    store: Store,
    source: str,
    jobs: Collection[str] = MONITORED_JOBS,
    recent: int = HOUR,
) -> DataFrame:
    """Return one row per job with its status, interval, batch durations, backlog, late rows and state size.

    Durations cover the last `recent` milliseconds. The jobs may be running in other processes. Backlog is the
    number of messages in the topics at `source` that a job has not received yet. A row is late if it arrived
    more than a minute after its event time; late rows are still processed.
    """
    status = (
        F.when(F.col("overruns") > 0, "slow")
        .when(F.col("recent_batches") > 0, "ok")
        .when(F.col("backlog_rows") > 0, "stalled")
        .otherwise("idle")
    )
    topic_sizes = open_topics(source).sizes(store.spark)
    metrics = reduce(
        DataFrame.unionByName,
        [_compute_job_health(store, name, topic_sizes, recent) for name in jobs],
    )
    return metrics.select("job", status.alias("status"), *metrics.columns[1:])
