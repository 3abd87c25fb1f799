"""Streaming job that tracks daily active devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.activity import drop_seen_devices
from tillstream.operators.records import accepted, with_log_date_and_hour
from tillstream.sources.merging import stored_versions
from tillstream.sources.topics import read_topics
from tillstream.streaming.runner import ALL_ROWS, MicroBatch, start_job
from tillstream.tables import FIRST_LAUNCHES, FIRST_SEEN

JOB, INTERVAL_S = "dau", 10


def update_first_seen(batch: MicroBatch, launches: DataFrame) -> None:
    """Asynchronously upsert new devices and those whose first-seen date changes due to a late launch."""
    batch.start(batch.merge, FIRST_SEEN, launches.filter("log_date IS NOT NULL"))


def keep_first_launches(batch: MicroBatch, decoded: DataFrame) -> None:
    """Merge the batch's decoded launch events into the first-launch and first-seen tables."""
    launches = with_log_date_and_hour(accepted(decoded, "startup"))
    update_first_seen(batch, launches)
    stored_launches = batch.keep(stored_versions(batch.store, FIRST_LAUNCHES, launches))
    batch.merge(FIRST_LAUNCHES, launches, stored_launches, kept=ALL_ROWS)
    batch.count(drop_seen_devices(launches, stored_launches), unseen=ALL_ROWS)


def start_dau_job(
    spark: SparkSession, source: str, target: str, interval_s: float | None = INTERVAL_S
) -> StreamingQuery:
    """Maintain the first launch per device and day. A late-arriving launch with an earlier timestamp replaces it."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        keep_first_launches(batch, batch.decode(messages, "startup"))

    return start_job(
        JOB, read_topics(spark, source, "startup"), process_batch, target, interval_s
    )
