"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only built-in Spark functions.

Each row has a hexadecimal sort key. Each pass computes the exact byte and row counts below every candidate
boundary across all partitions. If a splitter's nearest boundary is too far from its target, the next pass refines
its candidates. Once all splitters are within tolerance, the rows are shuffled once.

A shard consists of several key ranges, so the sort is not limited to one task per shard. The cumulative row count
below each range gives every row its position in the shard without another shuffle.
"""

import bisect
import itertools
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.steps import WorkingTables, unique_column_name

# Maximum number of histogram bins collected per pass, or 16 per range if that is larger.
MAX_PROBES = 1 << 14
_KEY_DIGITS = 32


class Boundary(NamedTuple):
    """A key prefix with the cumulative byte and row counts below it."""

    prefix: str
    size: int
    rows: int


def sort_key(row_id: Column, text: Column) -> Column:
    """Concatenate the text hash and id hash, giving a pseudorandom order in which equal texts are adjacent."""
    return F.concat(
        *(
            F.lpad(F.hex(F.xxhash64(value)), _KEY_DIGITS // 2, "0")
            for value in (text, row_id)
        )
    )


def _refine_ranges(
    keys_df: DataFrame, range_starts: set[Boundary], parent_digits: int, digits: int
) -> list[tuple[Boundary, Boundary]]:
    """Split the ranges at `range_starts` by longer key prefixes and return each subrange's start and end."""
    start_by_prefix = {start.prefix: start for start in range_starts}
    in_range_df = keys_df.filter(
        F.substring("key", 1, parent_digits).isin(*start_by_prefix)
    )
    histogram = (
        in_range_df.groupBy(F.substring("key", 1, digits))
        .agg(F.sum("size"), F.count("*"))
        .collect()
    )
    subranges = []
    for parent, children in itertools.groupby(
        sorted(histogram), lambda row: row[0][:parent_digits]
    ):
        _, size, n_rows = start_by_prefix[parent]
        for prefix, bin_size, bin_rows in children:
            # "G" sorts after every hex digit, so the end is an upper bound for all keys with this prefix.
            subranges.append(
                (
                    Boundary(prefix, size, n_rows),
                    Boundary(f"{prefix}G", size + bin_size, n_rows + bin_rows),
                )
            )
            _, size, n_rows = subranges[-1][1]
    return subranges


def find_splitters(keys_df: DataFrame, tolerances: list[float]) -> list[Boundary]:
    """Find the boundaries that split (`key`, `size`) rows into `len(tolerances) + 1` ranges of equal byte size.

    Each splitter is within its tolerance (a fraction of total bytes) of its target, or as close as a single key allows.
    """
    splitters = [Boundary("", 0, 0)] * len(tolerances)
    pending = dict(enumerate(splitters))
    parent_digits = 0
    total_bytes = None
    while pending and parent_digits < _KEY_DIGITS:
        range_starts = set(pending.values())
        digits = parent_digits + max(
            1, int(math.log(MAX_PROBES / len(range_starts), 16))
        )
        if not (
            subranges := _refine_ranges(keys_df, range_starts, parent_digits, digits)
        ):
            break
        total_bytes = total_bytes or subranges[-1][1].size
        parent_digits = digits
        for i in list(pending):
            target = total_bytes * (i + 1) // (len(tolerances) + 1)
            subrange = subranges[
                bisect.bisect_right(
                    subranges, target, key=lambda subrange: subrange[0].size
                )
                - 1
            ]
            splitters[i], pending[i] = (
                min(subrange, key=lambda boundary: abs(boundary.size - target)),
                subrange[0],
            )
            if (
                abs(splitters[i].size - target) <= tolerances[i] * total_bytes
                or subrange[1].rows - subrange[0].rows == 1
            ):
                del pending[i]
    return splitters


def _array_literal(values, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single string, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _find_range_index(key: Column, starts: list[str]) -> Column:
    """Binary-search the sorted `starts` for the index of the last value less than or equal to `key`."""
    bounds = _array_literal(starts, "string")
    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    return F.aggregate(
        _array_literal(steps, "int"),
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds, index + step) <= key, index + step
        ).otherwise(index),
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.005,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus 1), `shard` and `slot` (consecutive 0-based position in the shard).

    Both boundaries of a shard are within `tolerance` times the mean shard size of their targets, unless a single
    row or its duplicates prevent it. Equal texts stay in the same shard unless that would exceed the tolerance.

    Null text has size 1, and a null id is treated like any other id. Duplicate rows are all kept, in adjacent
    slots. Small inputs may leave some shards empty. Existing columns with the output names are replaced.
    """
    if n_shards < 1 or not 0 <= tolerance < 0.5:
        raise ValueError("n_shards must be positive and tolerance from 0 to below 0.5")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    key_col = unique_column_name(docs, "_key")
    range_col = unique_column_name(docs, "_range")
    keyed_df = docs.withColumns(
        {
            key_col: sort_key(F.col(id_col), text),
            "size": F.octet_length(text).cast("bigint") + 1,
        }
    )

    ranges_per_shard = math.ceil(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )
    # Ranges within a shard only need to be roughly balanced.
    tolerances = [
        (0.25 / ranges_per_shard if i % ranges_per_shard else tolerance) / n_shards
        for i in range(1, n_shards * ranges_per_shard)
    ]
    with WorkingTables(docs) as tables:
        key_sizes_df = tables.write(
            keyed_df.select(F.col(key_col).alias("key"), "size")
        )
        starts = [Boundary("", 0, 0), *find_splitters(key_sizes_df, tolerances)]
    shard_starts, starts = starts[::ranges_per_shard], sorted(set(starts))
    shards = [bisect.bisect_right(shard_starts, start) - 1 for start in starts]
    slot_offsets = [
        start.rows - shard_starts[shard].rows for start, shard in zip(starts, shards)
    ]

    row_index = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    return (
        keyed_df.withColumn(
            range_col,
            _find_range_index(F.col(key_col), [start.prefix for start in starts]),
        )
        .withColumn("shard", F.get(_array_literal(shards, "int"), F.col(range_col)))
        .withColumn(
            "slot",
            F.get(_array_literal(slot_offsets, "bigint"), F.col(range_col)) + row_index,
        )
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new `path` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
