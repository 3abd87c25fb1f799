"""Ingestion jobs that publish app log posts and the database change log to the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.changes import (
    SHOP_TABLE_PATTERN,
    deduplicate_entries,
    flatten_changes,
    route_changes,
)
from tillstream.operators.logs import add_receive_timestamps
from tillstream.sources.inputs import stream_files
from tillstream.sources.topics import open_topics
from tillstream.streaming.runner import ALL_ROWS, MicroBatch, start_job
from tillstream.tables import LOG_ARCHIVE, get_dedup_table


def start_log_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 5,
    topics: str | None = None,
) -> StreamingQuery:
    """Add receive timestamps to log posts, publish them to the launch or event topic, and archive them.

    The archive and rejected records are stored under `target`, as are the topics unless `topics` is set.
    """
    destination = open_topics(topics or target)

    def process_batch(batch: MicroBatch, posts: DataFrame) -> None:
        messages = batch.screen(
            add_receive_timestamps(posts), written="reason IS NULL"
        ).filter("reason IS NULL")
        batch.start(destination.publish, messages, batch.store.label)
        # The archive is only read to recover from data loss, so it is not worth compacting.
        batch.start(batch.store.write, LOG_ARCHIVE, messages)

    return start_job(
        "log_ingest",
        stream_files(spark, source, "log_posts"),
        process_batch,
        target,
        interval_s,
    )


def deduplicate_change_entries(batch: MicroBatch, entries: DataFrame) -> DataFrame:
    """Deduplicate change entries within the batch and against all earlier batches; record and return the new ones."""
    dedup_table = get_dedup_table(batch.job)
    unseen = batch.keep(deduplicate_entries(entries), entries=ALL_ROWS)
    if not batch.store.is_new(dedup_table):
        unseen = batch.keep(
            unseen.join(batch.stored(dedup_table, unseen, "seq"), "seq", "left_anti"),
            entries=ALL_ROWS,
        )
    batch.write(dedup_table, unseen)
    return unseen


def start_change_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 5,
    pattern: str = SHOP_TABLE_PATTERN,
    topics: str | None = None,
) -> StreamingQuery:
    """Publish order and order line inserts, and account inserts and updates, from the change log as JSON messages.

    Only tables whose `database.table` name matches `pattern` are included.
    """
    destination = open_topics(topics or target)

    def process_batch(batch: MicroBatch, entries: DataFrame) -> None:
        batch.start(
            destination.publish,
            flatten_changes(deduplicate_change_entries(batch, entries)),
            batch.store.label,
        )

    routed_entries = route_changes(
        stream_files(spark, source, "change_entries"), pattern
    )
    return start_job("change_ingest", routed_entries, process_batch, target, interval_s)
