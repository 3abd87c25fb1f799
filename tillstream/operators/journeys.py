"""User journey analytics: purchase funnels, coupon conversion and page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, local_time_to_millis, local_day
from tillstream.operators.coupons import IS_CLAIM, VIEW
from tillstream.operators.keyed import skew_safe_join, with_group_aggregates
from tillstream.operators.temporal import interval_join_exists

ADD_TO_CART = "addCart"
ACCOUNT_ITEM_KEYS = ["uid", "itemid"]

_KEYS_NOT_NULL = "uid IS NOT NULL AND itemid IS NOT NULL"


def _extract_purchases(sales: DataFrame) -> DataFrame:
    return sales.select(
        F.expr("user_id AS uid"),
        F.expr("sku_id AS itemid"),
        local_time_to_millis("create_time").alias("ts"),
    ).filter(_KEYS_NOT_NULL)


def build_item_funnel(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Count accounts per item at each stage of the ordered funnel: view, add to cart, purchase."""
    actions = events.filter(_KEYS_NOT_NULL)
    views = (
        actions.filter(F.col("evid") == VIEW)
        .groupBy(*ACCOUNT_ITEM_KEYS)
        .agg(F.min("ts").alias("viewed_ts"))
    )
    cart_adds = (
        skew_safe_join(
            actions.filter(F.col("evid") == ADD_TO_CART),
            views,
            ACCOUNT_ITEM_KEYS,
            "inner",
        )
        .filter("ts > viewed_ts")
        .groupBy(*ACCOUNT_ITEM_KEYS)
        .agg(F.min("ts").alias("carted_ts"))
    )
    purchases = (
        _extract_purchases(sales)
        .groupBy(*ACCOUNT_ITEM_KEYS)
        .agg(F.max("ts").alias("bought_ts"))
    )
    return (
        views.join(cart_adds, ACCOUNT_ITEM_KEYS, "left")
        .join(purchases, ACCOUNT_ITEM_KEYS, "left")
        .groupBy("itemid")
        .agg(
            F.count("viewed_ts").alias("viewed"),
            F.count("carted_ts").alias("carted"),
            F.expr("count_if(bought_ts > carted_ts)").alias("bought"),
        )
    )


def compute_coupon_conversion(
    events: DataFrame, sales: DataFrame, attribution_window: int = DAY
) -> DataFrame:
    """Compute the coupon conversion rate per day and item.

    Only an account's first claim per day and item counts. It converts if a purchase follows within
    `attribution_window`.
    """
    first_claims = (
        events.filter(f"{IS_CLAIM} AND {_KEYS_NOT_NULL}")
        .groupBy(*ACCOUNT_ITEM_KEYS, local_day("ts").alias("claim_date"))
        .agg(F.min("ts").alias("ts"))
    )
    return (
        interval_join_exists(
            first_claims,
            _extract_purchases(sales),
            ACCOUNT_ITEM_KEYS,
            "ts",
            0,
            attribution_window,
            "converted",
        )
        .groupBy("claim_date", "itemid")
        .agg(F.count("*").alias("claims"), F.count_if("converted").alias("converted"))
        .withColumn("rate", F.expr("converted / claims"))
    )


def page_moves(events: DataFrame) -> DataFrame:
    """Keep the events whose current and next page IDs are both non-null."""
    return events.filter("pgid IS NOT NULL AND npgid IS NOT NULL")


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions per page pair, with each pair's share of all transitions from the source page."""
    transitions = (
        page_moves(events)
        .groupBy("pgid", "npgid")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("mid").alias("devices"),
            F.expr(f"count_if({IS_CLAIM})").alias("coupon_moves"),
        )
    )
    return (
        with_group_aggregates(transitions, ["pgid"], F.sum("moves").alias("page_moves"))
        .withColumn("share", F.expr("moves / page_moves"))
        .drop("page_moves")
    )
