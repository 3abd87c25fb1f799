"""Combined launch, alert and sales job that bounds its state by closing old days.

The standalone jobs accept arbitrarily late messages, so they retain their state tables indefinitely.
This job runs their steps on a single stream and closes each day a fixed delay after it ends. Closing a day
retains its results and evicts its state. Messages that arrive for a closed day are quarantined, not counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import (
    DAY,
    local_time_to_millis,
    local_day,
    local_days,
    order_day_hour,
)
from tillstream.operators.coupons import DEFAULT_RULE
from tillstream.operators.sales import WAIT_LIMIT
from tillstream.schemas import text
from tillstream.sources.store import Store, Table
from tillstream.sources.topics import read_topics
from tillstream.streaming.active_devices import keep_first_launches
from tillstream.streaming.alerts import ALERT_MASKS, SEEN_EVENTS, keep_alerts
from tillstream.streaming.runner import MicroBatch, start_job
from tillstream.streaming.sales import (
    PENDING_LINES,
    PENDING_ORDERS,
    join_and_upsert_sales,
)
from tillstream.tables import ALERTS, FIRST_LAUNCHES, get_high_water_mark_table

JOB, INTERVAL_S = "day_close", 10
CLOSING_DELAY = DAY
TOPICS = ("startup", "event", "order", "order_line")
DAY_CLOSED = "day_closed"

DAILY_MESSAGE_COUNTS = Table(
    "day_messages",
    text("day") | dict.fromkeys(("accepted", "late"), "bigint"),
    key=("day",),
)
PAIRED_LINES = Table(
    "paired_lines",
    {"line_offset": "bigint", "line_pos": "int", "day": "string"},
    ("day",),
    ("line_offset", "line_pos"),
)

# Each state table and the lookback before midnight that the next day needs. Device deduplication needs no
# separate state table: it uses the day's first launches, which no batch reads once the day is closed.
STATE_RETENTION = (
    (SEEN_EVENTS, DEFAULT_RULE.windows.length),
    (ALERT_MASKS, 0),
    (PENDING_ORDERS, WAIT_LIMIT),
    (PENDING_LINES, WAIT_LIMIT),
)


def _message_day() -> Column:
    """Return the event date of a decoded message. Order lines have no event time, so they use the arrival date."""
    return (
        F.when(F.col("topic") == "order", order_day_hour("create_time")["create_date"])
        .when(F.col("topic") == "order_line", local_day(F.unix_millis("arrived_at")))
        .otherwise(local_day("ts"))
    )


def get_first_open_day(high_water_mark: int | None, delay: int) -> str:
    """Return the earliest day open at the high-water mark. If unset, return "", which sorts before every date."""
    return (
        ""
        if high_water_mark is None
        else local_days(high_water_mark - delay, high_water_mark - delay)[0] or ""
    )


def close_days(store: Store, first_open_day: str) -> None:
    """Evict state that is only needed for days before `first_open_day`. This operation is idempotent.

    The evicted directories are reported by `Store.superseded`.
    """
    for table, lookback in STATE_RETENTION:
        if closed_days := [
            day for day in store.partitions(table) if day < first_open_day
        ]:
            is_retained = (
                F.col(table.sort_by[0])
                >= local_time_to_millis(F.lit(f"{first_open_day} 00:00:00")) - lookback
            )
            store.reload(
                table, store.read(table, closed_days).filter(is_retained), closed_days
            )


def start_day_close_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = INTERVAL_S,
    delay: int = CLOSING_DELAY,
    users: str | None = None,
) -> StreamingQuery:
    """Maintain first launches, alerts and sales, closing each day `delay` milliseconds after it ends.

    Closing is driven by arrival time. A message is late if its day was closed when it arrived or when it is
    processed; the latter only makes a difference when messages are processed out of arrival order.
    """

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        store = batch.store
        prev_cutoff, new_cutoff = (
            get_first_open_day(high_water_mark, delay)
            for high_water_mark in batch.advance(messages)
        )
        first_open_day = F.greatest(
            local_day(F.unix_millis("arrived_at") - delay), F.lit(prev_cutoff)
        )
        rejection_reason = F.when(_message_day() < first_open_day, DAY_CLOSED)
        decoded = batch.decode(
            messages.filter(F.col("topic").isin(*TOPICS)),
            *TOPICS,
            refusal=rejection_reason,
        )

        batch.start(keep_first_launches, batch, decoded)
        batch.start(keep_alerts, batch, decoded, DEFAULT_RULE, "alerts")
        counts = decoded.filter(f"reason IS NULL OR reason = '{DAY_CLOSED}'").groupBy(
            _message_day().alias("day")
        )
        counts = counts.agg(
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.count("reason").alias("late"),
        )
        batch.start(batch.accumulate, DAILY_MESSAGE_COUNTS, counts)
        matched_lines = join_and_upsert_sales(
            batch, decoded, Store(store.spark, users or target)
        )
        batch.write(
            PAIRED_LINES,
            matched_lines.withColumn(
                "day", local_day(F.unix_millis("line_arrived_at"))
            ),
        )

        if new_cutoff != prev_cutoff:
            # Closing is a separate idempotent write that must see all of this batch's writes.
            batch.wait()
            close_days(Store(store.spark, target, f"{store.label}.close"), new_cutoff)

    return start_job(JOB, read_topics(spark, source), process_batch, target, interval_s)


def summarize_days(store: Store, delay: int = CLOSING_DELAY) -> DataFrame:
    """Return the closed status, accepted and late message counts, and output row counts for each day with messages."""
    (high_water_mark,) = (
        store.read(get_high_water_mark_table(JOB)).agg(F.max("horizon")).first()
    )
    is_closed = F.col("day") < get_first_open_day(high_water_mark, delay)
    summary = (
        store.read(DAILY_MESSAGE_COUNTS)
        .filter("day IS NOT NULL")
        .select("day", is_closed.alias("closed"), "accepted", "late")
    )
    for name, table in {
        "devices": FIRST_LAUNCHES,
        "paired_lines": PAIRED_LINES,
        "alerts": ALERTS,
    }.items():
        summary = summary.join(
            store.read(table).groupBy(table.partition_by[0]).count().toDF("day", name),
            "day",
            "left",
        )
    return summary.fillna(0)
