"""Queries for page navigation, funnels and purchase conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import journeys
from tillstream.operators.graphs import page_rank
from tillstream.sources.history import History


def item_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts at each step of the view, add-to-cart and purchase funnel, per item."""
    history = History(spark, data_dir)
    return journeys.build_item_funnel(history.events(), history.sales())


def coupon_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coupon claims that converted to a purchase within 24 hours, per day and item."""
    history = History(spark, data_dir)
    return journeys.compute_coupon_conversion(history.events(), history.sales())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, with each one's share of the transitions from its source page."""
    return journeys.count_page_transitions(History(spark, data_dir).events())


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the observed page transitions, to within 0.1%."""
    transitions = journeys.page_moves(History(spark, data_dir).events())
    edges = transitions.groupBy(
        F.expr("pgid AS source"), F.expr("npgid AS target")
    ).agg(F.count("*").alias("weight"))
    return page_rank(edges).selectExpr(
        "node AS page",
        "rank AS importance",
        "weight_in AS moves_in",
        "weight_out AS moves_out",
    )
