"""Incremental merge helpers: read only the stored rows affected by incoming data and build upserts."""

import heapq
from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import hour_bucket, local_days
from tillstream.operators.keyed import first_row_per_key, skew_safe_join
from tillstream.sources.store import TOMBSTONE_COLUMN, Store, Table

# An inclusive (start, end) time range.
Span = tuple[int, int]

# Maximum number of spans pushed down to a scan; above this, spans are merged across the smallest gaps.
MAX_SPANS = 32
# Maximum number of keys pushed down to a scan, in IN lists short enough for Parquet to check each value.
MAX_PUSHED_KEYS, KEYS_PER_LIST = 2048, 64


def compute_time_spans(rows: DataFrame, time_col: str, margin: int = 0) -> list[Span]:
    """Return ascending time spans that cover every row's timestamp plus or minus `margin`.

    Rows are aggregated by hour before collecting, so the result size is bounded by the time range, not the row count.
    """
    bounds = rows.groupBy(hour_bucket(time_col)).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    spans = []
    for min_ts, max_ts in sorted(bounds.select("first", "last").dropna().collect()):
        start = min_ts - margin
        if spans and start <= spans[-1][1] + 1:
            start = spans.pop()[0]
        spans.append((start, max_ts + margin))
    return spans


def read_time_spans(
    store: Store,
    table: Table,
    time_col: str,
    spans: list[Span],
    matching: DataFrame | None = None,
) -> DataFrame:
    """Read the rows within `spans` from a table partitioned by the date of `time_col`. May return extra rows."""
    days = {day for span in spans for day in local_days(*span)}
    if len(spans) > MAX_SPANS:
        splits = sorted(
            heapq.nlargest(
                MAX_SPANS - 1,
                range(1, len(spans)),
                lambda i: spans[i][0] - spans[i - 1][1],
            )
        )
        spans = [
            (spans[lo][0], spans[hi - 1][1])
            for lo, hi in pairwise([0, *splits, len(spans)])
        ]
    predicate = " OR ".join(
        f"({time_col} >= {start} AND {time_col} <= {end})" for start, end in spans
    )
    return store.read(table, days, matching).filter(predicate or "false")


def _to_sql_literal(key: str | int) -> str:
    if isinstance(key, int):
        return f"{key}L"
    return (
        f"'{key}'"
        if key.replace("_", "").isalnum()
        else f"CAST(X'{key.encode().hex()}' AS STRING)"
    )


def read_matching(
    store: Store,
    table: Table,
    lookup_df: DataFrame,
    partitions: Collection | None = None,
) -> DataFrame:
    """Read the stored rows that match a row of `lookup_df`, optionally limited to `partitions`.

    The values of the first non-partition column in `lookup_df` are pushed down to the scan. It must be a string or
    integer column, and the table should be sorted by it. Parquet then skips non-matching files and pages, so the scan
    scales with `lookup_df`, not the table. Above `MAX_PUSHED_KEYS` values, a range filter and a join are used instead.
    """
    column = next(name for name in lookup_df.columns if name not in table.partition_by)
    values = [
        key for (key,) in lookup_df.select(column).distinct().take(MAX_PUSHED_KEYS + 1)
    ]
    if len(values) > MAX_PUSHED_KEYS:
        min_key, max_key = lookup_df.agg(F.min(column), F.max(column)).first()
        return store.read(
            table,
            partitions,
            lookup_df,
            F.col(column).between(min_key, max_key) | F.isnull(column),
        )
    keys = [_to_sql_literal(key) for key in values if key is not None]
    in_lists = [
        f"`{column}` IN ({', '.join(keys[i : i + KEYS_PER_LIST])})"
        for i in range(0, len(keys), KEYS_PER_LIST)
    ]
    predicate = F.expr(
        " OR ".join([*in_lists, f"`{column}` IS NULL" if None in values else "false"])
    )
    return store.read(
        table, partitions, lookup_df if len(lookup_df.columns) > 1 else None, predicate
    )


def lookup_stored_rows(
    store: Store, table: Table, rows: DataFrame, *columns: str
) -> DataFrame:
    """Return the stored rows that match `rows` on `columns`, which default to the table's key.

    Partitions are pruned if the lookup columns include the partition column.
    """
    if store.is_new(table):
        return store.read(table)
    lookup_df = rows.select(*columns or table.key)
    partitions = None
    if table.partition_by and table.partition_by[0] in lookup_df.columns:
        partitions = [
            value
            for (value,) in lookup_df.select(table.partition_by[0]).distinct().collect()
        ]
    return read_matching(store, table, lookup_df, partitions)


def stored_versions(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Return the stored partition and version of each key in `rows`, without reading the other columns."""
    return lookup_stored_rows(store, table, rows).select(
        *dict.fromkeys([*table.place, *table.version])
    )


def select_winning_rows(
    table: Table, rows: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Deduplicate `rows` by key and keep those that are new or supersede the stored row, added as `previous`."""
    deduped_df = first_row_per_key(
        rows.select(*table.schema), table.key, table.precedence()
    )
    previous_df = stored_df.select(
        *table.key, F.struct(*stored_df.columns).alias("previous")
    )
    new_version = F.struct(*table.version)
    old_version = F.struct(
        *[F.col("previous")[name].alias(name) for name in table.version]
    )
    return skew_safe_join(deduped_df, previous_df, table.key).filter(
        F.isnull("previous")
        | (
            new_version < old_version
            if table.lowest_wins
            else new_version > old_version
        )
    )


def with_partition_move_tombstones(table: Table, updates_df: DataFrame) -> DataFrame:
    """Add a tombstone in the old partition for each updated row that moved to another partition.

    This lets readers get correct results from a single date partition without checking the others.
    """
    partition_col = table.partition_by[0]
    old_value = F.col("previous")[partition_col]
    is_tombstone = F.explode(
        F.when(old_value != F.col(partition_col), F.lit([False, True])).otherwise(
            F.lit([False])
        )
    )
    target_partition = F.when(F.col(TOMBSTONE_COLUMN), old_value).otherwise(
        F.col(partition_col)
    )
    return updates_df.withColumn(TOMBSTONE_COLUMN, is_tombstone).withColumn(
        partition_col, target_partition
    )


def with_tombstones(rows: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Build an upsert containing `rows` plus tombstones for the keys in `deletes_df`."""
    return rows.unionByName(
        deletes_df.withColumn(TOMBSTONE_COLUMN, F.lit(True)), allowMissingColumns=True
    )


def build_replacement_upsert(
    table: Table, rows: DataFrame, stale_df: DataFrame
) -> DataFrame:
    """Build an upsert that replaces `stale_df` with `rows`, deleting stale rows that have no replacement."""
    deletes_df = skew_safe_join(
        stale_df.select(*table.place),
        rows.select(*table.place),
        table.place,
        "left_anti",
    )
    return with_tombstones(rows, deletes_df)
