"""Streaming job that enriches each order with buyer attributes as of its arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import (
    DAY,
    SECOND,
    batch_start,
    local_day,
    order_day_hour,
)
from tillstream.functions.people import age_years
from tillstream.operators.records import usable
from tillstream.operators.temporal import asof_join_max
from tillstream.schemas import text
from tillstream.sources.inputs import stream_files
from tillstream.sources.merging import read_matching
from tillstream.sources.store import Store, Table
from tillstream.streaming.runner import ALL_ROWS, MicroBatch, start_job

JOB, INTERVAL_S = "buyers", 5
# Orders join to user versions that arrived in the same time bucket or an earlier one.
ARRIVAL_BUCKET_SIZE = 5 * SECOND

_ORDER = {"msg_offset": "bigint", "batch_start": "bigint"} | text(
    "order_id", "user_id", "dt"
)
_BUYER = {"user_offset": "bigint"} | text("user_gender", "user_level", "birthday")

# Retain the full history so that orders processed late still get the correct point-in-time version.
BUYER_VERSIONS = Table(
    "buyer_versions",
    text("user_id") | {"batch_start": "bigint"} | _BUYER,
    sort_by=("user_id",),
)
ORDER_BUYERS = Table(
    "order_buyers",
    _ORDER
    | {"user_offset": "bigint", "user_gender": "string", "user_age": "int"}
    | text("user_level", "arrival_date"),
    partition_by=("arrival_date",),
    key=("user_id", "msg_offset"),
    version=("user_offset",),
)


def with_buyers(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each order to the latest user version from the same or an earlier arrival bucket."""
    buyers = versions.select("user_id", "batch_start", F.struct(*_BUYER).alias("buyer"))
    joined = asof_join_max(
        orders, buyers, ["user_id"], "batch_start", "buyer", piece_width=DAY
    ).select("*", "buyer.*")
    return joined.withColumns(
        {
            "user_age": age_years("birthday", "dt"),
            "arrival_date": local_day("batch_start"),
        }
    )


def _find_orders_with_late_buyers(store: Store, versions: DataFrame) -> DataFrame:
    """Return stored orders that may need re-enrichment because these user versions were processed late."""
    min_batch_start, min_day = versions.agg(
        F.min("batch_start"), local_day(F.min("batch_start"))
    ).first()
    if min_batch_start is None or store.is_new(ORDER_BUYERS):
        return store.read(ORDER_BUYERS, [])
    days = [day for day in store.partitions(ORDER_BUYERS) if day >= min_day]
    return read_matching(store, ORDER_BUYERS, versions.select("user_id"), days).filter(
        F.col("batch_start") >= min_batch_start
    )


def _enrich_orders_with_buyers(batch: MicroBatch, rows: DataFrame) -> None:
    rows = batch.keep(
        rows.distinct(), orders="order_id IS NOT NULL", users="order_id IS NULL"
    )
    versions = rows.filter("order_id IS NULL").select(*BUYER_VERSIONS.schema)
    batch.write(BUYER_VERSIONS, versions)
    new_orders = rows.filter("order_id IS NOT NULL")
    stale_orders = _find_orders_with_late_buyers(batch.store, versions)
    orders = batch.keep(
        new_orders.select(*_ORDER).union(stale_orders.select(*_ORDER)).distinct(),
        written=ALL_ROWS,
    )
    batch.write(
        ORDER_BUYERS,
        with_buyers(
            orders, versions.union(batch.stored(BUYER_VERSIONS, orders, "user_id"))
        ),
    )


def start_buyer_job(
    spark: SparkSession,
    orders_source: str,
    users_source: str,
    target: str,
    interval_s: float | None = INTERVAL_S,
) -> StreamingQuery:
    """Enrich every order message with the buyer's gender, age and level as of its arrival time.

    Each batch looks up only the buyers it needs. User updates that arrive after an order never change it, but
    earlier updates that are processed late do, so the result is independent of processing order.
    """
    arrival_bucket = batch_start("arrived_at", ARRIVAL_BUCKET_SIZE).alias("batch_start")
    orders = usable(stream_files(spark, orders_source, "order_info"), "order").select(
        "msg_offset",
        arrival_bucket,
        F.expr("id AS order_id"),
        "user_id",
        order_day_hour("create_time")["create_date"].alias("dt"),
    )
    users = usable(stream_files(spark, users_source, "user_info"), "user").select(
        arrival_bucket,
        F.expr("id AS user_id"),
        F.expr("msg_offset AS user_offset"),
        F.expr("gender AS user_gender"),
        "user_level",
        "birthday",
    )
    return start_job(
        JOB,
        orders.unionByName(users, allowMissingColumns=True),
        _enrich_orders_with_buyers,
        target,
        interval_s,
    )
