"""Streaming job that maintains the users table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.keyed import latest
from tillstream.operators.records import accepted
from tillstream.sources.topics import read_topics
from tillstream.streaming.runner import ALL_ROWS, MicroBatch, start_job
from tillstream.tables import USERS

JOB, INTERVAL_S = "users", 5


def _upsert_users(batch: MicroBatch, messages: DataFrame) -> None:
    # Readers select the version with the highest offset, so there is no need to read the table before writing.
    users = latest(accepted(batch.decode(messages, "user"), "user"), ["id"])
    batch.write(USERS, batch.keep(users, written=ALL_ROWS))


def start_user_job(
    spark: SparkSession, source: str, target: str, interval_s: float | None = INTERVAL_S
) -> StreamingQuery:
    """Upsert the latest public fields of each account. Accounts never expire."""
    return start_job(
        JOB, read_topics(spark, source, "user"), _upsert_users, target, interval_s
    )
