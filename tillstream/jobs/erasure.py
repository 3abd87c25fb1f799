"""Erase deleted accounts' personal data from the user, order and sale tables without changing revenue."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.changes import extract_changed_records
from tillstream.operators.keyed import latest, skew_safe_join
from tillstream.operators.records import normalize_orders, usable
from tillstream.operators.sales import enrich_sales, project_sales
from tillstream.parallel import Background
from tillstream.schemas import ORDER_SCHEMA, ORDER_LINE_SCHEMA, USER_SCHEMA, text
from tillstream.sources.scratch import materialize
from tillstream.sources.store import Store, Table
from tillstream.tables import ORDERS, SALES, USERS

# Audit log of anonymized records. It does not store the account they belonged to.
ERASED_RECORDS = Table("erased_records", text("kind", "id"), key=("id", "kind"))


class RetainedTable(NamedTuple):
    """A table retained for accounting, with its record `kind`, `amount` column and `personal` (PII) columns."""

    kind: str
    table: Table
    amount: str
    personal: tuple[str, ...]


BOOKED = (
    RetainedTable(
        "order",
        ORDERS,
        "total_amount",
        ("user_id", "consignee", "consignee_tel", "delivery_address", "order_comment"),
    ),
    RetainedTable(
        "sale", SALES, "sku_price", ("user_id", "user_gender", "user_age", "user_level")
    ),
)


def load_from_changes(store: Store, entries: DataFrame) -> None:
    """Load the user, order and sale tables from the change log, joining lines to orders with no time bound."""
    users = usable(
        extract_changed_records(entries, "user_info", USER_SCHEMA, "INSERT", "UPDATE"),
        "user",
    )
    orders = usable(
        extract_changed_records(entries, "order_info", ORDER_SCHEMA, "INSERT"), "order"
    )
    lines = usable(
        extract_changed_records(entries, "order_detail", ORDER_LINE_SCHEMA, "INSERT"),
        "order_line",
    )
    with Background(store.spark) as background:
        users_future = background.start(store.reload, USERS, latest(users, ["id"]))
        background.start(store.reload, ORDERS, normalize_orders(latest(orders, ["id"])))
        store.reload(
            SALES,
            enrich_sales(
                project_sales(latest(orders, ["id"]), latest(lines, ["id"])),
                users_future.result(),
            ),
        )


def deleted_accounts(entries: DataFrame) -> DataFrame:
    """Return the `id` of each account whose latest change event is a DELETE."""
    changes = usable(
        extract_changed_records(
            entries, "user_info", text("id"), "INSERT", "UPDATE", "DELETE"
        ),
        "user",
    )
    return latest(changes, ["id"]).filter("event_type = 'DELETE'").select("id")


def _reconcile_daily_totals(
    booked: RetainedTable, before: DataFrame, after: DataFrame
) -> None:
    """Raise if any day's row count or total amount differs between `before` and `after`."""
    signed_before, signed_after = (
        df.selectExpr(
            f"{booked.table.partition_by[0]} AS day",
            f"{sign} AS records",
            f"{sign} * {booked.amount} AS amount",
        )
        for sign, df in ((-1, before), (1, after))
    )
    diffs = (
        signed_before.union(signed_after)
        .groupBy("day")
        .agg(F.expr("sum(records) != 0 OR sum(amount) != 0 AS changed"))
    )
    if mismatch := diffs.filter("changed").first():
        raise RuntimeError(
            f"erasing would change the {booked.table.name} of {mismatch.day}"
        )


def _erase_records(store: Store, booked: RetainedTable, accounts: DataFrame) -> None:
    if store.ever_held(booked.table, accounts.toDF("user_id")):
        records = store.read(booked.table)
        flagged = skew_safe_join(
            records, accounts.selectExpr("id AS user_id", "true AS erased"), ["user_id"]
        )
        anonymized = flagged.withColumns(
            {name: F.when(F.isnull("erased"), F.col(name)) for name in booked.personal}
        )
        store.rewrite(
            booked.table, anonymized, partial(_reconcile_daily_totals, booked, records)
        )


def erase_accounts(store: Store, accounts: DataFrame) -> None:
    """Delete the users with these `id`s and null out the PII columns of their orders and sales.

    Jobs that write to these tables must be stopped while this runs. Any table containing one of the accounts, even
    in an outdated row version, is rewritten and validated before commit; a rerun writes nothing. Old directories
    are deleted if `store` itself wrote them, and are otherwise left as `superseded`.
    """
    accounts = materialize(accounts.select("id").filter("id IS NOT NULL").distinct())
    keys_per_table = [
        skew_safe_join(
            store.read(table), accounts.toDF("user_id"), ["user_id"], "left_semi"
        ).select(F.lit(kind), *table.key)
        for kind, table, _, _ in BOOKED
    ]
    if not (erased_keys := reduce(DataFrame.union, keys_per_table)).isEmpty():
        store.write(ERASED_RECORDS, erased_keys.toDF("kind", "id"))
    with Background(store.spark) as background:
        for retained_table in BOOKED:
            background.start(_erase_records, store, retained_table, accounts)
        if store.ever_held(USERS, accounts):
            store.rewrite(USERS, store.read(USERS).join(accounts, "id", "left_anti"))


def remaining_records(store: Store) -> DataFrame:
    """Return every stored user, order and sale with its identifying columns and an `erased` flag."""
    table_dfs = [
        store.read(USERS).selectExpr("'user' AS kind", "id", "id AS user_id", "gender"),
        store.read(ORDERS).selectExpr(
            "'order' AS kind",
            "id",
            "user_id",
            "consignee",
            "delivery_address",
            "create_date AS dt",
            "total_amount AS amount",
        ),
        store.read(SALES).selectExpr(
            "'sale' AS kind",
            "order_detail_id AS id",
            "user_id",
            "user_gender AS gender",
            "dt",
            "sku_price AS amount",
        ),
    ]
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    erased_keys = store.read(ERASED_RECORDS).withColumn("erased", F.lit(True))
    return records.join(erased_keys, ["kind", "id"], "left").selectExpr(
        "kind",
        "id",
        "erased IS TRUE AS erased",
        *records.columns[2:-1],
        "double(amount) AS amount",
    )
