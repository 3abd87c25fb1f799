"""Coupon-abuse alert jobs: an exact event-time job and a low-latency wall-clock job."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import MINUTE, SECOND, floor_div, local_day
from tillstream.operators.coupons import (
    DEFAULT_RULE,
    CouponRule,
    find_alerting_windows,
    get_claimer_events,
    build_window_alerts,
    assign_sliding_windows,
    aggregate_action_masks,
    throttle_alerts,
)
from tillstream.operators.keyed import skew_safe_join
from tillstream.operators.records import accepted
from tillstream.schemas import ALERT_SCHEMA, text
from tillstream.sources.merging import (
    read_time_spans,
    build_replacement_upsert,
    compute_time_spans,
)
from tillstream.sources.store import Table
from tillstream.sources.topics import read_topics
from tillstream.streaming.runner import ALL_ROWS, MicroBatch, start_job
from tillstream.tables import ALERTS

JOB, INTERVAL_S = "alerts", 10

_EVENT = text("mid", "uid", "evid", "itemid", "day") | {"ts": "bigint"}
SEEN_EVENTS = Table("alert_events", _EVENT, partition_by=("day",), sort_by=("ts",))
# Rule evaluation state: bitmasks of the windows in which an account claimed or viewed. `ts` is the block start time.
ALERT_MASKS = Table(
    "alert_masks",
    text("mid", "uid", "evid", "day")
    | dict.fromkeys(("block", "mask", "ts"), "bigint"),
    partition_by=("day",),
    sort_by=("ts",),
)
RECENT_ARRIVALS = Table(
    "recent_arrivals",
    _EVENT | {"arrival": "bigint"},
    partition_by=("day",),
    sort_by=("arrival",),
)
WALL_CLOCK_ALERTS = Table(
    "wall_clock_alerts",
    ALERT_SCHEMA | {"window_end": "bigint"},
    ("alert_date",),
    key=("alert_id",),
    version=("window_end",),
)


def keep_alerts(
    batch: MicroBatch,
    decoded: DataFrame,
    rule: CouponRule = DEFAULT_RULE,
    stage: str = "written",
) -> None:
    """Recompute alerts for the window blocks affected by the batch's decoded events.

    Evaluating the rule needs only the stored masks for those devices and blocks. Stored events are read only around
    alerting windows, to populate alert details. The batch report records the alert count under `stage`.
    """
    store = batch.store
    block_span = rule.windows.block_span
    events = accepted(decoded, "event")
    batch.write(SEEN_EVENTS, events.withColumn("day", local_day("ts")))
    windowed = assign_sliding_windows(events, rule)
    masks = batch.keep(
        aggregate_action_masks(windowed).withColumn(
            "ts", F.try_multiply("block", F.lit(block_span))
        )
    )
    batch.write(ALERT_MASKS, masks.withColumn("day", local_day("ts")))
    stale_alerts = store.read(ALERTS, [])
    if not store.is_new(ALERT_MASKS):
        affected_blocks = windowed.select("mid", "block").distinct()
        spans = compute_time_spans(
            events, "ts", margin=block_span + rule.windows.length
        )
        masks = masks.unionByName(
            read_time_spans(store, ALERT_MASKS, "ts", spans, affected_blocks).drop(
                "day"
            )
        )
        stored_alerts = read_time_spans(store, ALERTS, "ts", spans).withColumn(
            "block", floor_div("ts", block_span)
        )
        stale_alerts = skew_safe_join(
            stored_alerts, affected_blocks, affected_blocks.columns, "left_semi"
        )

    windows = batch.keep(
        throttle_alerts(find_alerting_windows(masks, rule)), **{stage: ALL_ROWS}
    )
    if batch.counts[stage] and not store.is_new(SEEN_EVENTS):
        spans = compute_time_spans(windows, "window_end", margin=rule.windows.length)
        stored_events = read_time_spans(
            store, SEEN_EVENTS, "ts", spans, windows.select("mid")
        )
        events = events.unionByName(stored_events, allowMissingColumns=True)
    alerts = build_window_alerts(
        get_claimer_events(assign_sliding_windows(events, rule), windows, batch.keep),
        rule,
    )
    batch.write(
        ALERTS,
        (
            alerts
            if store.is_new(ALERTS)
            else build_replacement_upsert(ALERTS, batch.keep(alerts), stale_alerts)
        ),
    )


def start_alert_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = INTERVAL_S,
    rule: CouponRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Maintain at most one coupon-abuse alert per device and minute.

    An alert is emitted as soon as an event satisfies the rule. Late events can still update, raise or
    retract alerts.
    """
    if rule.windows.block_span % MINUTE:
        raise ValueError(
            "the slide must be a multiple of two seconds, so that blocks hold whole minutes"
        )

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        keep_alerts(batch, batch.decode(messages, "event"), rule)

    return start_job(
        JOB, read_topics(spark, source, "event"), process_batch, target, interval_s
    )


def start_wall_clock_alert_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = INTERVAL_S,
    rule: CouponRule = DEFAULT_RULE,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Alert on the last five minutes of arrivals, ignoring event time, and timestamp alerts using `clock`.

    Each batch evaluates all windows starting from the previous batch's last one, so no burst is missed when catching
    up after downtime. Each device has at most one alert per minute of arrival time, and alerts are never retracted.
    """
    windows = rule.windows

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        events = accepted(batch.decode(messages, "event"), "event").withColumn(
            "arrival", F.unix_millis("arrived_at")
        )
        batch.write(RECENT_ARRIVALS, events.withColumn("day", local_day("arrival")))
        prev_high_water_mark, high_water_mark = batch.advance(events)
        (start_ts,) = events.agg(
            F.least(F.min("arrival"), F.lit(prev_high_water_mark))
        ).first()
        if high_water_mark is None:
            return
        first_end, last_end = (
            (ts // windows.slide + 1) * windows.slide
            for ts in (start_ts, high_water_mark)
        )
        stored_events = read_time_spans(
            batch.store,
            RECENT_ARRIVALS,
            "arrival",
            [(first_end - windows.length, last_end)],
        )
        windowed = assign_sliding_windows(events, rule, "arrival").unionByName(
            assign_sliding_windows(stored_events, rule, "arrival")
        )
        alerting_windows = find_alerting_windows(windowed, rule).filter(
            F.col("window_end").between(first_end, last_end)
        )
        alerts = build_window_alerts(
            get_claimer_events(windowed, throttle_alerts(alerting_windows), batch.keep),
            rule,
        )
        alerts = batch.keep(alerts, written=ALL_ROWS)
        batch.write(
            WALL_CLOCK_ALERTS, alerts.withColumn("ts", F.lit(int(clock() * SECOND)))
        )

    return start_job(
        "wall_clock_alerts",
        read_topics(spark, source, "event"),
        process_batch,
        target,
        interval_s,
    )
