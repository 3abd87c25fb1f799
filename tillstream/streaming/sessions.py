"""Streaming job that sessionizes each device's launches and events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import DAY, floor_div
from tillstream.operators.records import usable
from tillstream.operators.sessions import (
    COUNT_COLUMNS,
    SESSION_GAP,
    aggregate_account_slots,
    to_activity_intervals,
    interval_merge_aggregates,
    count_accounts,
    assign_session_numbers,
)
from tillstream.schemas import text
from tillstream.sources.inputs import stream_files
from tillstream.sources.merging import read_matching, build_replacement_upsert
from tillstream.sources.store import Store, Table
from tillstream.streaming.runner import MicroBatch, start_job

SESSION = text("mid") | dict.fromkeys(
    ("start_ts", "end_ts", *COUNT_COLUMNS, "accounts"), "bigint"
)

# Both tables are partitioned by the day the activity ends, in days since the epoch.
SESSIONS = Table(
    "sessions",
    SESSION | {"end_day": "bigint"},
    partition_by=("end_day",),
    key=("mid", "start_ts"),
)
SESSION_ACCOUNTS = Table(
    "session_accounts",
    text("mid", "uid") | {"slot": "bigint", "end_day": "bigint"},
    partition_by=("end_day",),
    sort_by=("mid",),
)


def _with_end_day(df: DataFrame) -> DataFrame:
    return df.withColumn("end_day", floor_div("end_ts", DAY))


def _read_recent_device_rows(
    store: Store, table: Table, df: DataFrame, lookback_ms: int
) -> DataFrame:
    """Read stored rows for the devices in `df`, pruning partitions before its earliest start minus `lookback_ms`."""
    min_start_ts = None if store.is_new(table) else df.agg(F.min("start_ts")).first()[0]
    if min_start_ts is None:
        return store.read(table, [])
    days = [
        day
        for day in store.partitions(table)
        if int(day) >= (min_start_ts - lookback_ms) // DAY
    ]
    return read_matching(store, table, df.select("mid"), days)


def start_session_job(
    spark: SparkSession,
    launches_source: str,
    events_source: str,
    target: str,
    interval_s: float | None = 10,
    gap: int = SESSION_GAP,
) -> StreamingQuery:
    """Maintain sessions per device. New activity extends sessions within `gap` of it and may merge adjacent ones."""

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        slots = batch.keep(aggregate_account_slots(batch_df, gap))
        accounts = _with_end_day(slots.filter("uid IS NOT NULL")).select(
            *SESSION_ACCOUNTS.schema
        )
        batch.write(SESSION_ACCOUNTS, accounts)

        incoming = (
            slots.groupBy("mid", "slot")
            .agg(*interval_merge_aggregates())
            .withColumn("is_new", F.lit(True))
        )
        intervals = incoming.unionByName(
            _read_recent_device_rows(batch.store, SESSIONS, slots, gap),
            allowMissingColumns=True,
        )
        is_affected = F.max("is_new").over(Window.partitionBy("mid", "session"))
        affected = batch.keep(
            assign_session_numbers(intervals, gap)
            .withColumn("touched", is_affected)
            .filter("touched")
        )

        sessions = affected.groupBy("mid", "session").agg(*interval_merge_aggregates())
        accounts = accounts.unionByName(
            _read_recent_device_rows(batch.store, SESSION_ACCOUNTS, affected, 0)
        )
        upserts = _with_end_day(count_accounts(sessions, accounts, gap))
        if not batch.store.is_new(SESSIONS):
            upserts = build_replacement_upsert(
                SESSIONS, batch.keep(upserts), affected.filter("is_new IS NULL")
            )
        batch.write(SESSIONS, upserts)

    stream = to_activity_intervals(
        usable(stream_files(spark, launches_source, "startup_logs"), "startup"),
        usable(stream_files(spark, events_source, "event_logs"), "event"),
    )
    return start_job("sessions", stream, process_batch, target, interval_s)
