"""Table maintenance: merge late-arriving launches, repair stale buyer fields and compact orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import local_day
from tillstream.functions.numbers import sum_amounts
from tillstream.operators.activity import get_first_launch_dates, first_launches
from tillstream.operators.keyed import latest
from tillstream.operators.sales import correct_stale_buyer_fields
from tillstream.schemas import POSITION, text
from tillstream.sources.merging import (
    select_winning_rows,
    stored_versions,
    with_partition_move_tombstones,
)
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store, Table
from tillstream.tables import FIRST_LAUNCHES, FIRST_SEEN, ORDERS, SALES

# Append-only order table: holds every version of each order, partitioned by arrival date.
APPENDED_ORDERS = Table(
    "appended_orders",
    ORDERS.schema | text("arrival_date"),
    partition_by=("arrival_date",),
)


def merge_launches(store: Store, launches: DataFrame) -> None:
    """Upsert launches into the first-launch and first-seen tables. Reads only matching keys and writes only changes."""
    candidates = materialize(first_launches(launches))
    existing = stored_versions(store, FIRST_LAUNCHES, candidates)
    store.write(
        FIRST_LAUNCHES, select_winning_rows(FIRST_LAUNCHES, candidates, existing)
    )
    first_dates = get_first_launch_dates(candidates)
    first_seen_upserts = select_winning_rows(
        FIRST_SEEN, first_dates, stored_versions(store, FIRST_SEEN, first_dates)
    )
    store.write(
        FIRST_SEEN, with_partition_move_tombstones(FIRST_SEEN, first_seen_upserts)
    )


def launch_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each first launch after a merge as 'inserted', 'replaced' or 'unchanged'."""
    baseline = before.selectExpr(
        "log_date", "mid", "msg_offset AS base_offset", "ts AS base_ts"
    )
    change_type = (
        F.when(F.isnull("base_offset"), "inserted")
        .when(F.col("base_offset") != F.col("msg_offset"), "replaced")
        .otherwise("unchanged")
    )
    return after.join(baseline, list(FIRST_LAUNCHES.key), "left").select(
        "log_date",
        "mid",
        "msg_offset",
        "ts",
        "log_hour",
        change_type.alias("change"),
        "base_ts",
    )


def repair_buyers(store: Store, users: DataFrame) -> DataFrame:
    """Update stale buyer fields in stored sales and return the old and new values with the reason for each change."""
    repairs = materialize(correct_stale_buyer_fields(store.read(SALES), users))
    store.write(SALES, repairs)
    return repairs.selectExpr(
        "order_detail_id",
        "dt",
        "user_id",
        "if(old.buyer_known, 'changed', 'was_unknown') AS reason",
        *[f"old.user_{field} AS old_{field}" for field in ("gender", "level", "age")],
        *[f"user_{field} AS new_{field}" for field in ("gender", "level", "age")],
    )


def append_orders(store: Store, orders: DataFrame) -> None:
    """Write normalized order messages to the append-only order table."""
    store.write(
        APPENDED_ORDERS,
        orders.withColumn("arrival_date", local_day(F.unix_millis("arrived_at"))),
    )


def compact_orders(source: Store, destination: Store) -> DataFrame:
    """Deduplicate the append-only orders into `destination` and return per-day compaction statistics.

    The source is not modified. Raises if the compacted table does not contain exactly the latest
    version of each source order.
    """
    before = source.read(APPENDED_ORDERS)
    after = destination.reload(ORDERS, latest(before, ["id"]))
    if _count_mismatched_orders(before, after):
        raise RuntimeError(
            f"the orders in {destination.path} differ from those in {source.path}"
        )
    is_same_date = F.col("create_date") == F.col("kept_date")
    return (
        before.groupBy("id", "create_date")
        .agg(F.count("*").alias("versions"))
        .join(after.selectExpr("id", "create_date AS kept_date", "total_amount"), "id")
        .groupBy("create_date")
        .agg(
            F.sum("versions").alias("rows_before"),
            F.count_if(is_same_date).alias("rows_after"),
            F.count_if(~is_same_date).alias("moved_away"),
            sum_amounts(F.when(is_same_date, F.col("total_amount"))).alias("gmv"),
        )
    )


def _count_mismatched_orders(before: DataFrame, after: DataFrame) -> int:
    """Count missing, extra, duplicated or changed orders by comparing a hash of all their columns."""
    row_hash = F.xxhash64(F.to_json(F.struct(*ORDERS.schema)))
    expected = before.groupBy("id").agg(
        F.max_by(row_hash, F.struct(*POSITION)).alias("expected")
    )
    actual = after.groupBy("id").agg(
        F.max(row_hash).alias("found"), F.count("*").alias("copies")
    )
    return (
        expected.join(actual, "id", "full")
        .filter("NOT expected <=> found OR copies > 1")
        .count()
    )
