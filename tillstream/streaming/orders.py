"""Streaming job that maintains the orders table used for revenue (GMV) metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.records import accepted, normalize_orders
from tillstream.sources.topics import read_topics
from tillstream.streaming.runner import ALL_ROWS, MicroBatch, start_job
from tillstream.tables import ORDERS

JOB, INTERVAL_S = "gmv", 10


def _upsert_orders(batch: MicroBatch, messages: DataFrame) -> None:
    orders = normalize_orders(accepted(batch.decode(messages, "order"), "order"))
    batch.merge(ORDERS, orders, written=ALL_ROWS)


def start_gmv_job(
    spark: SparkSession, source: str, target: str, interval_s: float | None = INTERVAL_S
) -> StreamingQuery:
    """Upsert the latest valid version of each order, with its phone number masked, partitioned by creation date."""
    return start_job(
        JOB, read_topics(spark, source, "order"), _upsert_orders, target, interval_s
    )
