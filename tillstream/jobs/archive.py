"""Replay launches and events from the log archive, and quarantine invalid messages."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import safe_partition_name
from tillstream.operators.logs import route_logs, add_receive_timestamps
from tillstream.operators.records import (
    with_log_date_and_hour,
    decode,
    reject_reason,
    read_json,
    record_fields,
    select_rejects,
)
from tillstream.parallel import Background
from tillstream.schemas import EVENT_SCHEMA, LAUNCH_SCHEMA, TOPIC_SCHEMAS, text
from tillstream.sources.store import Store, Table
from tillstream.tables import LOG_ARCHIVE

REPLAYED_LAUNCHES = Table(
    "replayed_launches",
    LAUNCH_SCHEMA | text("log_date", "log_hour"),
    partition_by=("log_date",),
)
REPLAYED_EVENTS = Table(
    "replayed_events",
    EVENT_SCHEMA | text("log_date", "log_hour"),
    partition_by=("log_date",),
)
REPLAYED = {"startup": REPLAYED_LAUNCHES, "event": REPLAYED_EVENTS}
QUARANTINE = Table(
    "quarantine",
    {"topic": "string", "msg_offset": "bigint"} | text("reason", "payload", "source"),
    partition_by=("source", "reason"),
)


def archive_logs(store: Store, raw_logs: DataFrame) -> None:
    """Overwrite the archive with the parseable logs, each as one JSON line with its receive timestamp."""
    store.reload(LOG_ARCHIVE, add_receive_timestamps(raw_logs).filter("reason IS NULL"))


def replay_archive(store: Store, days: Collection[str] | None = None) -> None:
    """Decode the archive for the given days (default: all) and overwrite those partitions of the replayed tables."""
    parsed = read_json(
        store.read(LOG_ARCHIVE, days), "payload", LAUNCH_SCHEMA | EVENT_SCHEMA
    )
    logs = (
        with_log_date_and_hour(
            parsed.withColumns(record_fields(LAUNCH_SCHEMA | EVENT_SCHEMA))
        )
        .drop("payload", "record")
        .persist()
    )
    try:
        with Background(store.spark) as background:
            for topic, table in REPLAYED.items():
                background.start(
                    store.reload,
                    table,
                    logs.filter(route_logs(F.col("type")) == topic),
                    days,
                )
    finally:
        logs.unpersist()


def replay_summary(store: Store) -> DataFrame:
    """Summarize replayed logs by day and topic: total and valid rows, distinct valid devices and timestamp range."""
    launches, events = (
        store.read(table).withColumns(
            {"topic": F.lit(topic), "ok": F.isnull(reject_reason(topic))}
        )
        for topic, table in REPLAYED.items()
    )
    return (
        launches.unionByName(events, allowMissingColumns=True)
        .groupBy("log_date", "topic")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("ok").alias("usable"),
            F.expr("count(DISTINCT if(ok, mid, NULL))").alias("devices"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def quarantine_messages(store: Store, messages: DataFrame) -> DataFrame:
    """Validate messages from all topics in one pass, then store and return the rejects."""
    rejects = select_rejects(decode(messages, *TOPIC_SCHEMAS))
    return store.reload(
        QUARANTINE, rejects.withColumn("source", safe_partition_name(F.col("topic")))
    ).drop("source")
