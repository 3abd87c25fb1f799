"""Change data capture (CDC): route change log entries to topics and extract their changed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.evaluation import evaluate_once
from tillstream.functions.json_text import deduplicate_by_name
from tillstream.operators.keyed import first_row_per_key
from tillstream.schemas import Schema

SHOP_DATABASE = "shop"
SHOP_TABLE_PATTERN = rf"{SHOP_DATABASE}\.[^.]*"

# Maps (table, event type) to a topic. Orders and order lines are insert-only; updates are not published.
ROUTES = {
    ("order_info", "INSERT"): "order",
    ("order_detail", "INSERT"): "order_line",
    ("user_info", "INSERT"): "user",
    ("user_info", "UPDATE"): "user",
}


def resolve_change_topic(pattern: str = SHOP_TABLE_PATTERN) -> Column:
    """Return an entry's topic if it has a route and `database.table` fully matches `pattern`, else null."""
    is_subscribed = F.concat("db_name", F.lit("."), "table_name").rlike(
        rf"\A(?:{pattern})\z"
    )
    routes = [
        F.when(
            (F.col("table_name") == table) & (F.col("event_type") == event_type), topic
        )
        for (table, event_type), topic in ROUTES.items()
    ]
    return F.when(
        (F.col("entry_type") == "ROWDATA") & is_subscribed, F.coalesce(*routes)
    )


def route_changes(entries: DataFrame, pattern: str = SHOP_TABLE_PATTERN) -> DataFrame:
    """Add each entry's destination `topic` and drop entries that have none."""
    return entries.withColumn("topic", resolve_change_topic(pattern)).filter(
        "topic IS NOT NULL"
    )


def filter_row_changes(entries: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Keep the row-level insert, update and delete entries for tables in `database`."""
    return entries.filter(F.col("db_name") == database).filter(
        "entry_type = 'ROWDATA' AND table_name IS NOT NULL AND event_type IN ('INSERT', 'UPDATE', 'DELETE')"
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by `seq`, keeping the one with the earliest `logged_at`."""
    return first_row_per_key(entries, ["seq"], ["logged_at"])


def explode_changed_rows(entries: DataFrame) -> DataFrame:
    """Explode row images into `row_pos`, `image` and `fields`, a map of the image's non-null values."""
    non_null_cells = F.filter(
        deduplicate_by_name(F.col("_cells"), "name"),
        lambda cell: cell["value"].isNotNull(),
    )
    return (
        entries.select("*", F.posexplode("row_images").alias("row_pos", "image"))
        .filter("image IS NOT NULL")
        .withColumn("_cells", F.filter("image", lambda cell: cell["name"].isNotNull()))
        .withColumn("fields", evaluate_once(F.map_from_entries(non_null_cells)))
        .drop("row_images", "_cells")
    )


def extract_changed_records(
    entries: DataFrame, table: str, schema: Schema, *event_types: str
) -> DataFrame:
    """Extract a shop table's changed rows for the given event types, as records with their log position."""
    changes = filter_row_changes(entries).filter(
        (F.col("table_name") == table) & F.col("event_type").isin(*event_types)
    )
    field_exprs = [f"fields['{name}'] AS {name}" for name in schema]
    return explode_changed_rows(changes).selectExpr(
        "seq AS msg_offset",
        "row_pos",
        "logged_at AS arrived_at",
        "event_type",
        *field_exprs,
    )


def flatten_changes(routed_entries: DataFrame) -> DataFrame:
    """Flatten routed entries into one JSON message per changed row, with its log sequence and row position."""
    return explode_changed_rows(routed_entries).selectExpr(
        "topic",
        "seq AS msg_offset",
        "row_pos",
        "logged_at AS arrived_at",
        "fields['id'] AS key",
        "to_json(fields) AS payload",
    )


def audit_change_feed(
    entries: DataFrame, pattern: str = SHOP_TABLE_PATTERN
) -> DataFrame:
    """Report the topic and the delivery, distinct entry and changed row counts per table, entry type and event type."""
    group_cols = ["db_name", "table_name", "entry_type", "event_type"]
    return (
        entries.groupBy(*group_cols, "seq")
        .agg(
            F.count("*").alias("deliveries"),
            F.max(F.zeroifnull(F.array_size(F.array_compact("row_images")))).alias(
                "images"
            ),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("entries"),
            F.sum("images").alias("images"),
            F.max("seq").alias("last_seq"),
        )
        .select(
            *group_cols,
            resolve_change_topic(pattern).alias("topic"),
            "deliveries",
            "entries",
            "images",
            "last_seq",
        )
    )
