"""Helpers for replaying historical data through streaming jobs."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.captures import ORDERED_FILES, order_capture
from tillstream.sources.inputs import get_table_path
from tillstream.sources.store import Store
from tillstream.streaming.chains import run_chain
from tillstream.streaming.runner import AVAILABLE_NOW


def replay(
    spark: SparkSession,
    start_fn: Callable[..., StreamingQuery],
    data_dir: str,
    *tables: str,
    target: str | None = None,
) -> Store:
    """Stream input tables through a job and return its store once all input is processed.

    Given the `target` of an earlier run, the job resumes from its checkpoint and reads only new files.
    """
    store = Store(spark, target)
    start_fn(
        spark,
        *[get_table_path(data_dir, table) for table in tables],
        store.path,
        AVAILABLE_NOW,
    ).awaitTermination()
    return store


def replay_in_order(
    spark: SparkSession,
    start_fn: Callable[..., StreamingQuery],
    data_dir: str,
    *topics: str,
    target: str | None = None,
    to_the_end: bool = False,
) -> Store:
    """Stream the given topics (all by default) through a job in message arrival order.

    Time-dependent jobs then see messages in the same order as in a live run. See `order_capture` for `to_the_end`.
    """
    store = Store(spark, target)
    ordered_path = f"{store.path}/replays/{start_fn.__name__}.parquet"
    order_capture(
        spark,
        get_table_path(data_dir, "topic_messages"),
        ordered_path,
        topics,
        to_the_end,
    )
    start_fn(
        spark, f"{ordered_path}/{ORDERED_FILES}", store.path, AVAILABLE_NOW
    ).awaitTermination()
    return store


def replay_chain(
    spark: SparkSession,
    chain: str,
    data_dir: str,
    table: str,
    target: str | None = None,
) -> Store:
    """Stream a raw input table through all stages of a job chain and return their shared store."""
    store = Store(spark, target)
    run_chain(spark, chain, get_table_path(data_dir, table), store.path)
    return store
