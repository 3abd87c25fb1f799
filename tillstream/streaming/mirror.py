"""Change data capture (CDC) job that mirrors every table in the shop database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import safe_partition_name
from tillstream.operators.changes import (
    SHOP_DATABASE,
    explode_changed_rows,
    filter_row_changes,
)
from tillstream.schemas import ROW_IMAGE, text
from tillstream.sources.inputs import stream_files
from tillstream.sources.store import Store, Table
from tillstream.streaming.ingest import deduplicate_change_entries
from tillstream.streaming.runner import MicroBatch, start_job

LAST_CHANGE = {
    "seq": "bigint",
    "row_pos": "int",
    "event_type": "string",
    "image": ROW_IMAGE,
}

# DELETEs are retained as tombstones so that an older, late-arriving change cannot restore a deleted row.
MIRROR = Table(
    "mirror",
    text("table", "table_name", "id") | LAST_CHANGE | {"change_count": "bigint"},
    partition_by=("table",),
    key=("table", "id", "table_name"),
)


def _merge_changes(batch: MicroBatch, entries: DataFrame) -> None:
    changes = (
        explode_changed_rows(deduplicate_change_entries(batch, entries))
        .withColumns(
            {
                "id": F.col("fields")["id"],
                "table": safe_partition_name(F.col("table_name")),
                "change_count": F.lit(1),
            }
        )
        .filter("id IS NOT NULL")
        .select(*MIRROR.schema)
    )
    merged = (
        changes.unionByName(batch.stored(MIRROR, changes))
        .groupBy(*MIRROR.key)
        .agg(
            F.max_by(F.struct(*LAST_CHANGE), F.struct("seq", "row_pos")).alias("last"),
            F.sum("change_count").alias("change_count"),
        )
    )
    batch.write(MIRROR, merged.select("*", "last.*"))


def start_mirror_job(
    spark: SparkSession,
    source: str,
    target: str,
    interval_s: float | None = 5,
    database: str = SHOP_DATABASE,
) -> StreamingQuery:
    """Merge a database's inserts, updates and deletes into the mirror, partitioned by source table."""
    entries = filter_row_changes(
        stream_files(spark, source, "change_entries"), database
    )
    return start_job("mirror", entries, _merge_changes, target, interval_s)


def read_mirrored_rows(store: Store) -> DataFrame:
    """Return the non-deleted rows of the mirrored tables, each with its latest change and change count."""
    active_rows = store.read(MIRROR).filter("event_type != 'DELETE'")
    return active_rows.select(
        "table_name", "id", "seq", "event_type", "image", "change_count"
    )
