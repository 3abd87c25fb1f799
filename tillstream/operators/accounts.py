"""Build each account's profile and the change history of its public fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_amounts
from tillstream.operators.coupons import IS_CLAIM
from tillstream.operators.ordered import (
    RANGE_PARTITION_COL,
    with_preceding_max,
    assign_range_partitions,
    with_running_sum,
)
from tillstream.schemas import USER_SCHEMA
from tillstream.sources.scratch import materialize


def user_history(user_messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of an account's messages with unchanged public fields."""
    fields = F.struct(*[name for name in USER_SCHEMA if name != "id"]).alias("fields")
    messages = user_messages.select("id", "msg_offset", "arrived_at", fields).distinct()
    messages = assign_range_partitions(messages, ["id"], ["msg_offset"])
    window_kwargs = {
        "keys": ["id"],
        "piece": RANGE_PARTITION_COL,
        "order": ["msg_offset"],
    }

    with_previous = with_preceding_max(
        messages,
        **window_kwargs,
        value=F.struct("msg_offset", "fields"),
        name="previous"
    )
    is_new_version = F.expr("int(previous IS NULL OR NOT previous.fields <=> fields)")
    flagged_messages = materialize(
        with_previous.withColumn("starts", is_new_version).drop("previous")
    )
    versions = (
        with_running_sum(
            flagged_messages, **window_kwargs, value=F.col("starts"), name="version"
        )
        .groupBy("id", F.expr("int(version) AS version"), "fields")
        .agg(
            F.min_by("arrived_at", "msg_offset").alias("valid_from"),
            F.count("*").alias("messages"),
        )
    )
    version_ends = versions.selectExpr(
        "id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(version_ends, ["id", "version"], "left").select(
        "id", "version", "fields.*", "valid_from", "valid_to", "messages"
    )


def summarize_orders_by_user(orders: DataFrame) -> DataFrame:
    """Return the order count, GMV and last order date for each `user_id`, including null."""
    return orders.groupBy("user_id").agg(
        F.count("*").alias("order_count"),
        sum_amounts("total_amount").alias("gmv"),
        F.max(F.to_date("create_date")).cast("string").alias("last_order_date"),
    )


def build_buyer_profiles(
    users: DataFrame, launches: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per current user with launch, coupon claim and order metrics, each aggregated before the join."""
    user_id = F.col("uid").alias("user_id")
    activity = (
        launches.filter("uid IS NOT NULL")
        .groupBy(user_id)
        .agg(
            F.count_distinct("mid").alias("devices"),
            F.count_distinct("log_date").alias("active_days"),
        )
    )
    claims = (
        events.filter(IS_CLAIM)
        .groupBy(user_id)
        .agg(F.count_distinct("msg_offset").alias("coupon_claims"))
    )
    return (
        users.selectExpr("id AS user_id", "user_level", "gender")
        .join(activity, "user_id", "left")
        .join(claims, "user_id", "left")
        .join(summarize_orders_by_user(orders), "user_id", "left")
        .fillna(0)
    )
