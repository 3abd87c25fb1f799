"""Queries for the user dimension, buyer profiles and buyer segments."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import erasure
from tillstream.models.segments import segment_buyers
from tillstream.operators import accounts
from tillstream.schemas import USER_SCHEMA
from tillstream.sources.history import History
from tillstream.sources.store import Store
from tillstream.streaming.buyers import ORDER_BUYERS, start_buyer_job
from tillstream.streaming.replay import replay
from tillstream.streaming.users import start_user_job
from tillstream.tables import USER_HISTORY, USERS


def user_dimension_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the user topic and return the latest values of each account's five public fields."""
    return (
        replay(spark, start_user_job, data_dir, "topic_messages", target=target)
        .read(USERS)
        .select(*USER_SCHEMA)
    )


def buyer_lookup_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich each order message with the buyer's gender, age and level as of the message's arrival time."""
    store = replay(
        spark, start_buyer_job, data_dir, "order_info", "user_info", target=target
    )
    return store.read(ORDER_BUYERS).drop("arrival_date")


def account_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users, orders and sales from the change log, erase deleted accounts, and return the remaining records."""
    store = Store(spark)
    entries = History(spark, data_dir).table("change_entries")
    erasure.load_from_changes(store, entries)
    erasure.erase_accounts(store, erasure.deleted_accounts(entries))
    return erasure.remaining_records(store)


def user_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each account's public fields, with a validity period per version."""
    versions = accounts.user_history(History(spark, data_dir).user_messages())
    return Store(spark, target).reload(USER_HISTORY, versions)


def buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per known account, covering its level, devices, active days, coupon claims and orders."""
    history = History(spark, data_dir)
    return accounts.build_buyer_profiles(
        history.users(), history.launches(), history.events(), history.orders()
    )


def buyer_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group buyers into five segments by order recency, frequency and monetary value (RFM)."""
    return segment_buyers(Store(spark, target), History(spark, data_dir).orders())
