"""Queries for the order table and revenue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.maintenance import append_orders, compact_orders
from tillstream.models.revenue_forecast import forecast_week
from tillstream.operators import revenue
from tillstream.operators.records import normalize_orders
from tillstream.plans import HOLDOUT_START
from tillstream.schemas import POSITION
from tillstream.sources.history import History
from tillstream.sources.inputs import read_table
from tillstream.sources.store import Store
from tillstream.streaming.orders import start_gmv_job
from tillstream.streaming.replay import replay, replay_chain
from tillstream.tables import ORDERS


def gmv_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replay the order topic and return the latest valid version of each order, with phone numbers masked."""
    orders = replay(
        spark, start_gmv_job, data_dir, "topic_messages", target=target
    ).read(ORDERS)
    return orders.withColumn("total_amount", F.col("total_amount").cast("double")).drop(
        *POSITION
    )


def changes_to_hourly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute hourly revenue end to end, from the change log through the order topic and the order table."""
    store = replay_chain(spark, "revenue", data_dir, "change_entries", target)
    return revenue.aggregate_hourly_gmv(store.read(ORDERS))


def gmv_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and revenue by hour."""
    return revenue.aggregate_hourly_gmv(History(spark, data_dir).orders())


def order_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all order versions as received, compact to one row per order, and return a daily reconciliation."""
    staging_store = Store(spark)
    append_orders(
        staging_store, normalize_orders(History(spark, data_dir).order_messages())
    )
    return compact_orders(staging_store, Store(spark))


def phone_mask_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per day for which phone number masking succeeds or fails."""
    return revenue.audit_phone_masking(History(spark, data_dir).raw_orders())


def revenue_pace_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's cumulative revenue by hour with the same hour of the previous day."""
    return revenue.compute_day_over_day_pace(History(spark, data_dir).orders())


def revenue_by_province_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, orders and buyers by day, province and payment method, with subtotals."""
    return revenue.roll_up_revenue(
        History(spark, data_dir).orders(), "create_date", "province_id", "payment_way"
    )


def revenue_by_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue booked at order creation with revenue after subsequent updates and deletes."""
    return revenue.revenue_by_status(read_table(spark, data_dir, "change_entries"))


def revenue_by_launch_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily revenue to the channel and OS of the buyer's last launch before each order."""
    history = History(spark, data_dir)
    return revenue.revenue_by_last_launch(history.orders(), history.launches())


def order_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to its root order, with the count and revenue of all orders sharing that root."""
    return revenue.resolve_order_families(History(spark, data_dir).orders())


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts per day and payment method."""
    return revenue.estimate_amount_quantiles(
        History(spark, data_dir).orders(), "create_date", "payment_way"
    )


def hourly_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    start: str = HOLDOUT_START,
    target: str | None = None,
) -> DataFrame:
    """Forecast hourly revenue for the week beginning on `start` and return it alongside the actuals."""
    return forecast_week(Store(spark, target), History(spark, data_dir).orders(), start)
