"""Result tables stored as plain directories of Parquet files.

    <store>/<table>/increment=<number>/<partition>=<value>/part-*.parquet

Each write adds one directory (an increment) and commits it with a single rename, so readers never see
partial writes and a writer can safely fail at any point. Keyed tables are merge-on-read: upserts append
rows and readers deduplicate by key. Each table allows a single writer; only compaction may run concurrently.
"""

import functools
import os.path
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.keyed import first_row_per_key, skew_safe_join
from tillstream.schemas import Schema, to_ddl
from tillstream.sources.files import Folder
from tillstream.sources.scratch import NO_SUCCESS_FILE, new_scratch_path

# Marks an upserted row as a tombstone that deletes its key.
TOMBSTONE_COLUMN = "_removed"

INCREMENT_PREFIX = "increment="
BATCH_LABEL = "batch"

# An increment contains an empty marker directory with this prefix for each partition it overwrites.
_REPLACES_PREFIX = "_replaces."
_WHOLE_TABLE = "all"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    Rows with the same `key` resolve to the highest `version` (the lowest with `lowest_wins`), with ties
    going to the latest write. Files are sorted by `sort_by`, defaulting to the key, to enable data skipping
    on lookups. If `clustered` is false, rows are written with their existing partitioning, without a shuffle.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    lowest_wins: bool = False
    sort_by: tuple[str, ...] = ()
    clustered: bool = True
    format: str = "parquet"

    @property
    def place(self) -> list[str]:
        """The merge key: the partition and key columns that match an upserted row to a stored row."""
        return list(dict.fromkeys(self.partition_by + self.key))

    def precedence(self) -> list[Column]:
        """Return the sort order that ranks the highest-precedence version of a key first."""
        return [
            F.asc(name) if self.lowest_wins else F.desc(name) for name in self.version
        ]

    def partition_folder(self, value: object) -> str:
        """Return the directory name for a value of the first partition column."""
        return f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"

    def file_options(self) -> dict[str, str]:
        """Return Parquet options that reduce lookup I/O: small pages and a Bloom filter on the sort column."""
        column = next(
            (
                name
                for name in self.sort_by or self.key
                if name not in self.partition_by
            ),
            None,
        )
        if column is None:
            return {}
        return {
            "parquet.page.row.count.limit": "1000",
            f"parquet.bloom.filter.enabled#{column}": str(
                self.schema[column] == "string"
            ),
            "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.bloom.filter.candidates.number#{column}": "12",
        }


class Store:
    """Reads and writes tables under `path`, which defaults to a new shared scratch directory.

    A store opened with a `label` makes one idempotent write per table: reads see the snapshot from
    before that write, and the write is skipped if an earlier attempt already committed it.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, label: str | None = None
    ):
        self.spark = spark
        self.path = (path or new_scratch_path(spark, "tables")).rstrip("/")
        self.label = label
        self._listed: dict[str, list[str]] = {}
        self._written: dict[str, list[str]] = defaultdict(list)

    def is_new(self, table: Table) -> bool:
        """Return whether the table has no visible writes yet."""
        return not self._readable(table)

    def partitions(self, table: Table) -> set[str]:
        """Return the non-null values of the first partition column that have rows."""
        return {
            name.partition("=")[2] for name in self._paths(table, self._readable(table))
        } - {_NULL_PARTITION}

    def folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        """Return the active data directories of the given partitions. The list changes whenever the data does."""
        return sorted(
            path
            for paths in self._paths(table, self._readable(table), partitions).values()
            for path in paths
        )

    def read(
        self,
        table: Table,
        partitions: Collection | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame.

        Only the given `partitions` are scanned. Rows are semi-joined with `matching` and filtered by
        `where`. Both are applied before the deduplication shuffle, so on a keyed table they may only
        reference columns that are functionally dependent on the key.
        """
        df = self._rows(
            table,
            self._paths(table, self._readable(table), partitions),
            matching,
            where,
        )
        return (
            df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE") if table.key else df
        ).select(*table.schema)

    def ever_held(self, table: Table, matching: DataFrame) -> bool:
        """Return whether any row version in the active directories, current or stale, matches a row of `matching`."""
        unkeyed_table = replace(table, key=())
        return not self.read(unkeyed_table, matching=matching).isEmpty()

    def write(self, table: Table, df: DataFrame) -> None:
        """Append rows, or upsert them if the table has a key.

        Keys in an upsert must be unique per partition; rows with `_removed` set delete their key.
        """
        self._add(table, df)

    def reload(
        self, table: Table, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Overwrite the given partitions (default: the whole table) with their rows in `df` and read them back."""
        if partitions is None:
            self._add(table, df, replaces=[_WHOLE_TABLE])
        else:
            df = df.filter(F.col(table.partition_by[0]).isin(list(partitions)))
            self._add(table, df, replaces=map(table.partition_folder, partitions))
        return self.read(table, partitions)

    def compact(self, table: Table) -> None:
        """Compact each partition that spans multiple increments into a single directory.

        The output sorts immediately after the last increment it includes, so concurrent writes are safe.
        """
        increments = _get_finalized_increments(self._list(table))
        fragmented = {
            name: paths
            for name, paths in self._paths(table, increments).items()
            if len(paths) > 1
        }
        if fragmented:
            df = self._rows(table, fragmented)
            sort_cols = table.sort_by or table.key
            df = (
                df.repartitionByRange(*table.partition_by, *sort_cols)
                if sort_cols
                else _rebalance(table, df)
            )
            self._folder(table).rename(
                self._draft(table, df, fragmented), f"{increments[-1]}.compacted"
            )

    def superseded(self, table: Table) -> list[str]:
        """Return the directories that new readers no longer use, in the order the owner should delete them."""
        root = self._folder(table).path
        increments = self._list(table)
        snapshots = (
            self._paths(table, increments),
            self._paths(table, _get_finalized_increments(increments)),
        )
        active = {
            path
            for snapshot in snapshots
            for paths in snapshot.values()
            for path in paths
        }
        obsolete = []
        for increment, names in self._contents(table, increments[:-1]).items():
            increment_dir = f"{root}/{increment}"
            data_dirs = {
                f"{increment_dir}/{name}"
                for name in names
                if not name.startswith(_REPLACES_PREFIX)
            }
            obsolete += (
                sorted(data_dirs - active)
                if active & {increment_dir, *data_dirs}
                else [increment_dir]
            )
        return obsolete

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `df` if the staged data passes `check`, then delete this instance's older writes.

        Data written by other runs is never deleted; it is reported by `superseded`.
        """
        folder = self._folder(table)
        own_increments = list(self._written[table.name])
        staging_dir = self._draft(table, _rebalance(table, df), [_WHOLE_TABLE])
        if check:
            check(
                self.spark.read.load(
                    f"{folder.path}/{staging_dir}", table.format, to_ddl(table.schema)
                )
            )
        self._publish(table, staging_dir)
        for name in own_increments:
            folder.remove(name)

    def size(self, table: Table) -> int:
        """Return the total size of the table's active data files in bytes."""
        if not (folders := self.folders(table)):
            return 0
        files = self.spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
        return files.agg(F.zeroifnull(F.sum("length"))).first()[0]

    def _folder(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self.path}/{table.name}")

    def _list(self, table: Table) -> list[str]:
        return sorted(
            name
            for name in self._folder(table).names()
            if name.startswith(INCREMENT_PREFIX)
        )

    def _known(self, table: Table) -> list[str]:
        """Return the table's increments, oldest first. A labelled store caches the listing for consistent reads."""
        if self.label is None or table.name not in self._listed:
            self._listed[table.name] = self._list(table)
        return self._listed[table.name]

    def _readable(self, table: Table) -> list[str]:
        return list(
            takewhile(lambda name: _parse_label(name) != self.label, self._known(table))
        )

    def _contents(self, table: Table, increments: list[str]) -> dict[str, set[str]]:
        """Map each increment to its partitions and overwrite markers. A single glob lists all uncached increments."""
        cache = _get_listing_cache(f"{self.path}/{table.name}")
        if new_entries := {
            increment: set() for increment in increments if increment not in cache
        }:
            patterns = ",".join(
                [
                    f"{_REPLACES_PREFIX}*",
                    *(f"{column}=*" for column in table.partition_by[:1]),
                ]
            )
            for increment, name in self._folder(table).glob(
                f"{os.path.commonprefix(list(new_entries))}*/{{{patterns}}}"
            ):
                new_entries.get(increment, set()).add(name)
            cache |= new_entries
        return {increment: cache[increment] for increment in increments}

    def _paths(
        self, table: Table, increments: list[str], partitions: Collection | None = None
    ) -> dict[str, list[str]]:
        """Map each requested partition to its data directories, starting from its last overwrite."""
        requested = (
            None if partitions is None else set(map(table.partition_folder, partitions))
        )
        root = f"{self.path}/{table.name}"
        paths = defaultdict(list)
        for increment, names in self._contents(table, increments).items():
            overwrite_markers = {
                name for name in names if name.startswith(_REPLACES_PREFIX)
            }
            if _REPLACES_PREFIX + _WHOLE_TABLE in overwrite_markers:
                paths.clear()
            for name in overwrite_markers:
                paths.pop(name.removeprefix(_REPLACES_PREFIX), None)
            for name in names - overwrite_markers:
                paths[name].append(f"{root}/{increment}/{name}")
            if not table.partition_by:
                paths[_WHOLE_TABLE].append(f"{root}/{increment}")
        return {
            name: data_dirs
            for name, data_dirs in paths.items()
            if requested is None or name in requested
        }

    def _rows(
        self,
        table: Table,
        partition_paths: dict[str, list[str]],
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the given partition directories and deduplicate by key, retaining tombstones."""
        schema = (
            table.schema
            | ({TOMBSTONE_COLUMN: "boolean"} if table.key else {})
            | {"increment": "string"}
        )

        def scan(paths: list[str]) -> DataFrame:
            if not paths:
                columns = ", ".join(
                    f"CAST(NULL AS {data_type}) AS `{name}`"
                    for name, data_type in schema.items()
                )
                return self.spark.sql(f"SELECT {columns} WHERE false")
            df = self.spark.read.load(
                paths,
                table.format,
                to_ddl(schema),
                basePath=f"{self.path}/{table.name}",
            )
            df = df if where is None else df.filter(where)
            return (
                df
                if matching is None
                else skew_safe_join(
                    df, matching.distinct(), matching.columns, "left_semi"
                )
            )

        # Only partitions that span multiple increments need the deduplication shuffle.
        direct_paths, dedup_paths = [], []
        for paths in partition_paths.values():
            (dedup_paths if table.key and len(paths) > 1 else direct_paths).extend(
                paths
            )
        if not dedup_paths:
            return scan(direct_paths)
        deduplicated = first_row_per_key(
            scan(dedup_paths), table.place, [*table.precedence(), F.desc("increment")]
        )
        return (
            scan(direct_paths).unionByName(deduplicated)
            if direct_paths
            else deduplicated
        )

    def _draft(self, table: Table, df: DataFrame, replaces: Iterable[str]) -> str:
        """Write `df` to a new staging directory that readers ignore, and return its name."""
        columns = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.schema.items()
        ]
        df = df.selectExpr(
            *columns, *([TOMBSTONE_COLUMN] if TOMBSTONE_COLUMN in df.columns else [])
        )
        if sort_cols := dict.fromkeys(
            table.partition_by + (table.sort_by or table.key)
        ):
            df = df.sortWithinPartitions(*sort_cols)
        folder = self._folder(table)
        staging_dir = f"draft-{uuid.uuid4().hex}"
        writer = df.write.options(**table.file_options(), **NO_SUCCESS_FILE)
        writer.save(
            f"{folder.path}/{staging_dir}",
            table.format,
            partitionBy=list(table.partition_by),
        )
        for name in replaces:
            folder.make(f"{staging_dir}/{_REPLACES_PREFIX}{name}")
        return staging_dir

    def _publish(self, table: Table, staging_dir: str) -> None:
        """Commit a staging directory as the table's next increment."""
        numbers = [
            int(name.removeprefix(INCREMENT_PREFIX).partition("-")[0])
            for name in self._list(table)
        ]
        name = f"{INCREMENT_PREFIX}{max(numbers, default=-1) + 1:010d}-{self.label or f'load.{uuid.uuid4().hex[:8]}'}"
        self._folder(table).rename(staging_dir, name)
        self._written[table.name].append(name)

    def _add(self, table: Table, df: DataFrame, replaces: Iterable[str] = ()) -> None:
        if self.label is None or self.label not in map(
            _parse_label, self._known(table)
        ):
            self._publish(
                table,
                self._draft(
                    table, _rebalance(table, df) if table.clustered else df, replaces
                ),
            )


def _parse_label(increment: str) -> str:
    return increment.partition("-")[2]


def _get_finalized_increments(increments: list[str]) -> list[str]:
    """Exclude the last increment if a streaming job wrote it, since its batch may still be replayed."""
    return (
        increments[:-1]
        if increments and _parse_label(increments[-1]).startswith(BATCH_LABEL)
        else increments
    )


@functools.lru_cache(256)
def _get_listing_cache(table_folder: str) -> dict[str, set[str]]:
    """Return the table's per-process listing cache. Safe because increments are immutable and uniquely named."""
    return {}


def _rebalance(table: Table, df: DataFrame) -> DataFrame:
    """Coalesce small partitions into fewer files and split skewed partitions across tasks."""
    return df.hint("rebalance", *table.partition_by)
