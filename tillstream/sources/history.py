"""Read valid and current records from the historical input tables for reporting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.keyed import latest
from tillstream.operators.records import (
    with_log_date_and_hour,
    normalize_orders,
    usable,
)
from tillstream.operators.sales import enrich_sales, project_sales
from tillstream.sources.inputs import read_table, get_table_path


@dataclass(frozen=True)
class History:
    """Reader for the input tables under `data_dir`. A current record is the latest valid version of its ID."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return get_table_path(self.data_dir, table)

    def table(self, table: str) -> DataFrame:
        """Read an input table without filtering or deduplication."""
        return read_table(self.spark, self.data_dir, table)

    def launches(self) -> DataFrame:
        """Return valid launches with their log date and hour, including duplicates."""
        return with_log_date_and_hour(usable(self.table("startup_logs"), "startup"))

    def events(self) -> DataFrame:
        """Return valid events, including duplicates."""
        return usable(self.table("event_logs"), "event")

    def order_messages(self) -> DataFrame:
        """Return every valid version of each order."""
        return usable(self.table("order_info"), "order")

    def line_messages(self) -> DataFrame:
        """Return every valid version of each order line."""
        return usable(self.table("order_detail"), "order_line")

    def user_messages(self) -> DataFrame:
        """Return every valid version of each user."""
        return usable(self.table("user_info"), "user")

    def raw_orders(self) -> DataFrame:
        """Return current orders without normalization."""
        return latest(self.order_messages(), ["id"])

    def orders(self) -> DataFrame:
        """Return current orders with date, hour, decimal amount and masked phone number."""
        return normalize_orders(self.raw_orders())

    def lines(self) -> DataFrame:
        """Return current order lines."""
        return latest(self.line_messages(), ["id"])

    def users(self) -> DataFrame:
        """Return current user records."""
        return latest(self.user_messages(), ["id"])

    def sales(self) -> DataFrame:
        """Return current order lines joined to their current orders."""
        return project_sales(self.raw_orders(), self.lines())

    def sales_with_buyers(self) -> DataFrame:
        """Return sales enriched with gender, age and level from the buyer's current record."""
        return enrich_sales(self.sales(), self.users())
