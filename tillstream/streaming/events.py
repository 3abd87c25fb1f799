"""Streaming jobs over decoded events: deduplication, trending items, roaming accounts and window load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR, MINUTE, floor_div, local_day
from tillstream.operators.claims import (
    LOAD_METRICS,
    claim_spans,
    roaming_accounts,
    trending_items,
    window_load,
    drop_counted_windows,
)
from tillstream.operators.coupons import (
    DEFAULT_RULE,
    IS_CLAIM,
    CouponRule,
    coupon_accounts,
    assign_sliding_windows,
)
from tillstream.operators.keyed import skew_safe_join
from tillstream.operators.records import usable
from tillstream.operators.sliding import SlidingWindows
from tillstream.schemas import EVENT_SCHEMA, text
from tillstream.sources.inputs import stream_files
from tillstream.sources.merging import read_time_spans, compute_time_spans
from tillstream.sources.store import Table
from tillstream.streaming.runner import MicroBatch, start_job


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


CLEAN_EVENTS = Table(
    "clean_events",
    EVENT_SCHEMA | text("log_date"),
    partition_by=("log_date",),
    sort_by=("ts",),
)

ITEM_CLAIMS = Table(
    "item_claims",
    text("itemid", "day") | _bigint_columns("ts", "claims"),
    ("day",),
    sort_by=("ts",),
)
TRENDING_ITEMS = Table(
    "trending_items",
    {
        "window_end": "bigint",
        "rank": "int",
        "itemid": "string",
        "claims": "bigint",
        "day": "string",
    },
    partition_by=("day",),
    key=("window_end", "rank"),
)

CLAIM_SPANS = Table(
    "claim_spans",
    text("uid", "mid") | _bigint_columns("first_ts", "last_ts"),
    key=("uid", "mid"),
)
ROAMING_ACCOUNTS = Table(
    "roaming_accounts",
    text("uid") | _bigint_columns("devices", "first_ts", "flagged_ts", "last_ts"),
    key=("uid",),
)

ACCOUNT_WINDOWS = Table(
    "account_windows",
    text("mid", "uid", "day") | _bigint_columns("block", "active", "claimed"),
    partition_by=("day",),
    sort_by=("block",),
)
WINDOW_LOAD = Table(
    "window_load",
    _bigint_columns("window_end", *LOAD_METRICS) | text("day"),
    ("day",),
    key=("day", "window_end"),
)

TREND_WINDOWS = SlidingWindows(HOUR, 5 * MINUTE)


def _stream_valid_events(spark: SparkSession, source: str) -> DataFrame:
    return usable(stream_files(spark, source, "event_logs"), "event")


def start_dedup_job(
    spark: SparkSession, source: str, target: str, interval_s: float | None = 10
) -> StreamingQuery:
    """Deduplicate events into a table partitioned by day.

    Duplicates have the same `ts`, so only stored events in the batch's time ranges are read.
    """

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        events = batch_df.select(*EVENT_SCHEMA).distinct()
        if not batch.store.is_new(CLEAN_EVENTS):
            events = batch.keep(events)
            stored_events = read_time_spans(
                batch.store, CLEAN_EVENTS, "ts", compute_time_spans(events, "ts")
            )
            events = skew_safe_join(
                events,
                stored_events.select(*EVENT_SCHEMA),
                list(EVENT_SCHEMA),
                "left_anti",
            )
        batch.write(CLEAN_EVENTS, events.withColumn("log_date", local_day("ts")))

    return start_job(
        "event_dedup",
        _stream_valid_events(spark, source),
        process_batch,
        target,
        interval_s,
    )


def start_trending_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 10,
    windows: SlidingWindows = TREND_WINDOWS,
    n: int = 10,
) -> StreamingQuery:
    """Maintain the top `n` items by claim count per sliding window, re-ranking the windows each batch affects.

    Counts only increase, so existing ranks are overwritten and never need to be deleted.
    """

    def process_batch(batch: MicroBatch, claims: DataFrame) -> None:
        pane_start = F.try_multiply(
            floor_div("ts", windows.slide), F.lit(windows.slide)
        )
        counts = batch.keep(
            claims.groupBy("itemid", pane_start.alias("ts")).agg(
                F.count("*").alias("claims")
            )
        )
        batch.write(ITEM_CLAIMS, counts.withColumn("day", local_day("ts")))
        affected = None
        if not batch.store.is_new(ITEM_CLAIMS):
            affected = batch.keep(
                windows.copy_to_windows(counts.select("ts").distinct())
                .select("window")
                .distinct()
            )
            spans = compute_time_spans(counts, "ts", margin=windows.length)
            counts = counts.unionByName(
                read_time_spans(batch.store, ITEM_CLAIMS, "ts", spans).drop("day")
            )
        ranking = trending_items(counts, windows, n, affected)
        batch.write(TRENDING_ITEMS, ranking.withColumn("day", local_day("window_end")))

    stream = (
        _stream_valid_events(spark, source)
        .filter(f"{IS_CLAIM} AND itemid IS NOT NULL")
        .select("itemid", "ts")
    )
    return start_job("trending_items", stream, process_batch, target, interval_s)


def start_roaming_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 10,
    min_devices: int = 3,
) -> StreamingQuery:
    """Track the accounts that have claimed coupons on at least `min_devices` devices."""

    def process_batch(batch: MicroBatch, claims: DataFrame) -> None:
        spans = updated_spans = batch.keep(claim_spans(claims))
        if not batch.store.is_new(CLAIM_SPANS):
            spans = batch.keep(
                claim_spans(spans.unionByName(batch.stored(CLAIM_SPANS, spans, "uid")))
            )
            updated_spans = spans.join(updated_spans, ["uid", "mid"], "left_semi")
        batch.write(CLAIM_SPANS, updated_spans)
        batch.write(ROAMING_ACCOUNTS, roaming_accounts(spans, min_devices))

    stream = _stream_valid_events(spark, source).filter(
        f"{IS_CLAIM} AND uid IS NOT NULL"
    )
    claim_times = stream.selectExpr("uid", "mid", "ts AS first_ts", "ts AS last_ts")
    return start_job("roaming_accounts", claim_times, process_batch, target, interval_s)


def start_window_load_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 10,
    rule: CouponRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Maintain counts of events, accounts and claiming accounts for each window of the alert rule."""

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        events = batch.keep(batch_df)
        block_start = F.try_multiply("block", F.lit(rule.windows.block_span))
        accounts = batch.keep(
            coupon_accounts(assign_sliding_windows(events, rule)).withColumn(
                "day", local_day(block_start)
            )
        )
        if not batch.store.is_new(ACCOUNT_WINDOWS):
            stored_accounts = batch.stored(
                ACCOUNT_WINDOWS, accounts, "day", "block", "mid", "uid"
            )
            accounts = batch.keep(drop_counted_windows(accounts, stored_accounts))
        batch.write(ACCOUNT_WINDOWS, accounts)
        load_deltas = window_load(events, accounts, rule.windows)
        batch.accumulate(
            WINDOW_LOAD, load_deltas.withColumn("day", local_day("window_end"))
        )

    stream = _stream_valid_events(spark, source).select(
        "mid", "uid", "evid", "itemid", "ts"
    )
    return start_job("window_load", stream, process_batch, target, interval_s)
