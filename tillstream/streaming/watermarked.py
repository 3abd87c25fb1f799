"""Variants of the three stateful jobs that use Spark's state store, with state bounded by a watermark.

The main jobs accept arbitrarily late data at the cost of reading stored tables in every batch. These variants
access only the state for the keys in a batch. The DAU job is still lossless. The others quarantine invalid
messages and any message that could be dropped because of the watermark:

    too_late            an event that arrived more than `lateness` after its event time
    too_early           an event that arrived more than a day before its event time
    behind_watermark    a message that was read after others that had arrived more than `lateness` later

The first two depend only on the message. The last cannot occur when messages are read in arrival order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import DAY, floor_div, local_day
from tillstream.operators.activity import (
    DEVICE_DAY_KEYS,
    LAUNCH_SORT_KEYS,
    first_launches,
)
from tillstream.operators.coupons import (
    DEFAULT_RULE,
    IS_CLAIM,
    VIEW,
    CouponRule,
    coupon_accounts,
)
from tillstream.operators.records import accepted, with_log_date_and_hour, decode
from tillstream.operators.sales import WAIT_LIMIT, line_struct, order_struct
from tillstream.operators.sliding import count_per_window, has_window
from tillstream.schemas import text
from tillstream.sources.store import Table
from tillstream.sources.topics import read_topics
from tillstream.streaming.active_devices import update_first_seen
from tillstream.streaming.runner import ALL_ROWS, MicroBatch, start_job
from tillstream.streaming.sales import upsert_sales
from tillstream.tables import FIRST_LAUNCHES

DROPPED_CONDITION = "reason IN ('too_late', 'too_early', 'behind_watermark')"

CLOSED_ALERT_WINDOWS = Table(
    "closed_alert_windows",
    text("mid") | {"window_end": "bigint", "accounts": "bigint"} | text("alert_date"),
    partition_by=("alert_date",),
)


def _out_of_range_reason(lateness: str) -> Column:
    """Return the rejection reason for an out-of-range event time, or null. The result is independent of batching."""
    is_too_late = F.expr(
        f"ts < greatest(unix_millis(arrived_at - INTERVAL {lateness}), 0)"
    )
    return F.when(is_too_late, "too_late").when(
        F.col("ts") > F.unix_millis("arrived_at") + DAY, "too_early"
    )


def _behind_watermark_reason(
    batch: MicroBatch, messages: DataFrame, timestamp_ms: Column, lateness: str
) -> Column:
    """Return a rejection reason if the watermark may have passed `timestamp_ms` before this batch, or null.

    Also advances the job's high-water mark.
    """
    high_water_mark, _ = batch.advance(messages)
    watermark = F.unix_millis(
        F.timestamp_millis(F.lit(high_water_mark).cast("bigint"))
        - F.expr(f"INTERVAL {lateness}")
    )
    return F.when(timestamp_ms <= watermark, "behind_watermark")


def _with_event_time_watermark(logs: DataFrame, lateness: str) -> DataFrame:
    """Add an event-time watermark that is capped by arrival time.

    A query's watermark is the minimum across its inputs. The second input contributes an arrival-time watermark
    but no rows; without it, a single future-dated log would make all correctly timestamped logs late.
    """
    by_event_time = logs.withColumn(
        "event_time", F.timestamp_millis("ts")
    ).withWatermark("event_time", lateness)
    by_arrival_time = logs.withColumn("event_time", F.col("arrived_at")).withWatermark(
        "event_time", lateness
    )
    return by_event_time.union(by_arrival_time.filter("event_time IS NULL"))


def _start_stateful_job(
    job: str,
    messages: DataFrame,
    results: DataFrame,
    process_batch: Callable[[MicroBatch, DataFrame, DataFrame], None],
    target: str,
    interval_s: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a job that calls `process_batch` with each batch's input messages and stateful operator results."""

    def split_and_process(batch: MicroBatch, df: DataFrame) -> None:
        df = batch.keep(df)
        process_batch(
            batch,
            *(
                df.filter(F.isnotnull(kind)).select(f"{kind}.*")
                for kind in ("message", "result")
            ),
        )

    combined = messages.select(F.struct("*").alias("message")).unionByName(
        results.select(F.struct("*").alias("result")), allowMissingColumns=True
    )
    return start_job(job, combined, split_and_process, target, interval_s, output_mode)


def stream_first_launches(launches: DataFrame, memory: str = "1 day") -> DataFrame:
    """Return an update-mode stream of each device's first launch per day, re-emitted when an earlier one arrives.

    The watermark uses processing time, so no launch is dropped as late. State resets after each `memory`
    window; a device may then be emitted again, and the table keeps the earlier of the two launches.
    """
    earliest_launch = F.min_by(
        F.struct(*FIRST_LAUNCHES.schema, "batch_time"), F.struct(*LAUNCH_SORT_KEYS)
    )
    return (
        with_log_date_and_hour(launches)
        .withColumn("batch_time", F.current_timestamp())
        .withWatermark("batch_time", "1 minute")
        .groupBy(F.window("batch_time", memory), *DEVICE_DAY_KEYS)
        .agg(earliest_launch.alias("launch"), F.max("batch_time").alias("last_seen"))
        .filter("launch.batch_time = last_seen")
        .select(*[f"launch.{name}" for name in FIRST_LAUNCHES.schema])
    )


def stream_alert_windows(
    events: DataFrame,
    lateness: str = "1 minute",
    rule: CouponRule = DEFAULT_RULE,
    group_size: int = 6,
) -> DataFrame:
    """Return an append-mode stream of alerting windows, each emitted once after the watermark passes it.

    Each state row packs `group_size` consecutive windows into a bitmask. With the defaults, an event is
    replicated five or six times instead of thirty, but a window is not emitted until the last in its group closes.
    """
    slide = rule.windows.slide
    overlap = rule.windows.overlap
    step = group_size * slide
    span = (overlap + group_size - 1) * slide
    group_window = F.window(
        "event_time",
        *[f"{duration} milliseconds" for duration in (span, step, -span % step)],
    )
    # Bit 0 is the group's last window, which contains events fewer than `overlap` slides before the group's end.
    slides_from_end = f"int((unix_millis(window.end) - 1 - ts) div {slide})"
    mask = f"shiftleft(1L, least(back + 1, {group_size})) - shiftleft(1L, greatest(back + 1 - {overlap}, 0))"
    return (
        _with_event_time_watermark(
            events.filter(f"{IS_CLAIM} OR evid = '{VIEW}'"), lateness
        )
        .select(group_window, "mid", "uid", "evid", "ts")
        .withColumn("back", F.expr(slides_from_end))
        .withColumn("mask", F.expr(mask))
        .transform(coupon_accounts, "window")
        .filter("claimed != 0")
        .groupBy("window", "mid")
        .agg(
            count_per_window("claimed", size=group_size).alias("claimers"),
            F.expr("bit_or(claimed & viewed) AS viewed"),
        )
        .select("*", F.posexplode("claimers").alias("bit", "accounts"))
        .filter((F.col("accounts") >= rule.min_accounts) & ~has_window("viewed"))
        .selectExpr(
            "mid", f"unix_millis(window.end) - bit * {slide}L AS window_end", "accounts"
        )
    )


def stream_sale_pairs(
    orders: DataFrame,
    lines: DataFrame,
    lateness: str = "10 minutes",
    limit: int = WAIT_LIMIT,
    salts: int = 4,
) -> DataFrame:
    """Return an append-mode stream of lines joined to the order messages that arrived within `limit` of them.

    A stream-stream join scans all buffered rows for a key, so the join key includes an arrival-time bucket.
    An order's lines are salted across `salts` state partitions, and the order is replicated for every salt
    in both buckets that its join window overlaps.
    """

    def get_time_bucket(timestamp_col: str, offset_ms: int = 0) -> Column:
        return floor_div(F.unix_millis(timestamp_col) + offset_ms, 2 * limit)

    salted_orders = (
        order_struct(orders)
        .withColumnRenamed("order_id", "id")
        .withColumn(
            "order_slot",
            F.explode(
                F.array(
                    get_time_bucket("order_arrived_at", -limit),
                    get_time_bucket("order_arrived_at", limit),
                )
            ),
        )
        .withColumn("order_salt", F.expr(f"explode(sequence(0, {salts - 1}))"))
        .withWatermark("order_arrived_at", lateness)
    )
    salted_lines = (
        line_struct(lines)
        .withColumn("line_slot", get_time_bucket("line_arrived_at"))
        .withColumn(
            "line_salt", F.pmod(F.hash("line_offset", "line_pos"), F.lit(salts))
        )
        .withWatermark("line_arrived_at", lateness)
    )
    max_gap = f"INTERVAL {limit} MILLISECONDS"
    join_expr = F.expr(
        "order_id = id AND line_slot = order_slot AND line_salt = order_salt"
        f" AND line_arrived_at >= order_arrived_at - {max_gap} AND line_arrived_at <= order_arrived_at + {max_gap}"
    )
    return salted_lines.join(salted_orders, join_expr).drop(
        "id", "order_slot", "line_slot", "order_salt", "line_salt"
    )


def start_watermarked_dau_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 10,
    memory: str = "1 day",
) -> StreamingQuery:
    """Maintain the first-launch table without reading it."""

    def process_batch(
        batch: MicroBatch, messages: DataFrame, updates: DataFrame
    ) -> None:
        batch.start(batch.decode, messages, "startup")
        update_first_seen(batch, updates)
        batch.write(
            FIRST_LAUNCHES, batch.keep(first_launches(updates), written=ALL_ROWS)
        )

    messages = read_topics(spark, source, "startup")
    updates = stream_first_launches(
        accepted(decode(messages, "startup"), "startup"), memory
    )
    return _start_stateful_job(
        "watermarked_dau",
        messages,
        updates,
        process_batch,
        target,
        interval_s,
        "update",
    )


def start_watermarked_sale_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 5,
    lateness: str = "10 minutes",
    salts: int = 4,
) -> StreamingQuery:
    """Maintain the sales table, buffering pending orders and lines in the state store instead of in tables."""
    topics = ("order", "order_line")

    def process_batch(batch: MicroBatch, messages: DataFrame, pairs: DataFrame) -> None:
        reject_reason = _behind_watermark_reason(
            batch, messages, F.unix_millis("arrived_at"), lateness
        )
        batch.decode(
            messages, *topics, refusal=reject_reason, dropped=DROPPED_CONDITION
        )
        upsert_sales(batch, pairs, batch.store)

    messages = read_topics(spark, source, *topics)
    pairs = stream_sale_pairs(
        *(accepted(decode(messages, topic), topic) for topic in topics),
        lateness,
        salts=salts,
    )
    return _start_stateful_job(
        "watermarked_sales", messages, pairs, process_batch, target, interval_s
    )


def start_watermarked_alert_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 10,
    lateness: str = "1 minute",
    rule: CouponRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Append each alerting window once it is final, for downstream actions that are irreversible."""

    def process_batch(
        batch: MicroBatch, messages: DataFrame, closed_windows: DataFrame
    ) -> None:
        reject_reason = F.coalesce(
            _out_of_range_reason(lateness),
            _behind_watermark_reason(batch, messages, F.col("ts"), lateness),
        )
        batch.decode(
            messages, "event", refusal=reject_reason, dropped=DROPPED_CONDITION
        )
        batch.count(closed_windows, written=ALL_ROWS)
        batch.write(
            CLOSED_ALERT_WINDOWS,
            closed_windows.withColumn("alert_date", local_day("window_end")),
        )

    messages = read_topics(spark, source, "event")
    events = accepted(
        decode(messages, "event", refusal=_out_of_range_reason(lateness)), "event"
    )
    windows = stream_alert_windows(events, lateness, rule)
    return _start_stateful_job(
        "watermarked_alerts", messages, windows, process_batch, target, interval_s
    )
