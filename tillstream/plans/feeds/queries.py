"""Queries that ingest and audit the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import local_day
from tillstream.jobs.archive import (
    archive_logs,
    quarantine_messages,
    replay_archive,
    replay_summary,
)
from tillstream.operators.changes import audit_change_feed
from tillstream.operators.logs import profile_log_fields, profile_lateness
from tillstream.sources.inputs import read_table, get_table_path
from tillstream.sources.store import Store
from tillstream.sources.topics import PUBLISHED_MESSAGES
from tillstream.streaming.day_close import summarize_days, start_day_close_job
from tillstream.streaming.events import CLEAN_EVENTS, start_dedup_job
from tillstream.streaming.health import MONITORED_JOBS, build_health_report
from tillstream.streaming.ingest import start_change_ingest, start_log_ingest
from tillstream.streaming.mirror import read_mirrored_rows, start_mirror_job
from tillstream.streaming.replay import replay, replay_in_order
from tillstream.streaming.runner import AVAILABLE_NOW


def log_ingest_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Timestamp, route and archive all posted logs, and return the launch and event topic messages."""
    ts = F.unix_millis("arrived_at")
    store = replay(spark, start_log_ingest, data_dir, "log_posts", target=target)
    return store.read(PUBLISHED_MESSAGES).select(
        F.col("msg_offset").alias("post_id"),
        "topic",
        ts.alias("ts"),
        local_day(ts).alias("log_date"),
        F.col("key").alias("mid"),
        F.col("payload").alias("message"),
    )


def change_ingest_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the full change log and return the messages published to the order, order line and user topics."""
    store = replay(
        spark, start_change_ingest, data_dir, "change_entries", target=target
    )
    return store.read(PUBLISHED_MESSAGES).selectExpr(
        "msg_offset AS seq",
        "row_pos",
        "topic",
        "key AS record_id",
        "size(json_object_keys(payload)) AS field_count",
        "payload AS message",
    )


def change_table_mirror(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current rows of every shop table, applying the updates and deletes that the topics omit."""
    return read_mirrored_rows(
        replay(spark, start_mirror_job, data_dir, "change_entries", target=target)
    )


def event_dedup_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, dropping redelivered and resent events."""
    store = replay(spark, start_dedup_job, data_dir, "event_logs", target=target)
    return store.read(CLEAN_EVENTS).drop("log_date")


def log_archive_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive posted logs as text, recover them from the archive alone, and return a reconciliation summary."""
    store = Store(spark, target)
    archive_logs(store, read_table(spark, data_dir, "log_posts"))
    replay_archive(store)
    return replay_summary(store)


def message_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid messages from the five topics and return each with its rejection reason."""
    return quarantine_messages(
        Store(spark, target), read_table(spark, data_dir, "topic_messages")
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change log entries that are forwarded to topics, filtered out or duplicated."""
    return audit_change_feed(read_table(spark, data_dir, "change_entries"))


def log_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in app logs, including fields that the schemas drop."""
    return profile_log_fields(read_table(spark, data_dir, "log_posts"))


def log_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the launches and events that would be dropped at each allowed-lateness threshold."""
    launches, events = (
        read_table(spark, data_dir, table).select(
            F.lit(topic).alias("topic"), "arrived_at", "ts"
        )
        for topic, table in (("startup", "startup_logs"), ("event", "event_logs"))
    )
    return profile_lateness(launches.unionByName(events))


def day_close_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Finalize each day 24 hours after it ends, and summarize its results and its accepted and late messages."""
    return summarize_days(
        replay_in_order(spark, start_day_close_job, data_dir, target=target)
    )


def stream_health_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the five topic jobs concurrently and report how well each keeps up with its batch interval."""
    store = Store(spark, target)
    source = get_table_path(data_dir, "topic_messages")
    for query in [
        job.start(spark, source, store.path, AVAILABLE_NOW)
        for job in MONITORED_JOBS.values()
    ]:
        query.awaitTermination()
    return build_health_report(store, source)
